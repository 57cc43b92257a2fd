"""Department files become a corpus, and their profiles stand next to saved ones."""

from __future__ import annotations

import gzip
import json

import pytest
from pyspark.sql import Row

from review_insights.plans.loading import department_files_report
from review_insights.schemas import PRODUCTS, REVIEWS
from review_insights.sources.tables import Corpus

# Lines made up for this test; those of BAD are deliberately unreadable.
GOOD = [
    {"reviewerID": "A1", "asin": "0001", "overall": 5.0, "summary": "a | b", "helpful": [1, 2], "unixReviewTime": 86400},
    {"reviewerID": "A1", "asin": "0001", "overall": 5.0, "summary": "", "reviewText": "line\r\nbreak"},
    {"reviewerID": "A2", "asin": "0001", "overall": 1.0},
]
BAD = ["{'overall': 5.0}", '{"overall": "5.0"}', '{"overall": 5.0} more', '{"overall": 5.', "[1]", '{"overall": "NaN"}']
PRODUCT = "{'asin': '0001', 'title': 'It is \"new\"', 'categories': [['Home', 'Fans']], 'price': 3.5}"
HEADER = "dataset_name,1,2,3,4,5,number_of_reviews,reviews_per_product,reviews_per_reviewer"


@pytest.fixture
def report(spark, tmp_path):
    files, saved = tmp_path / "files", tmp_path / "saved"
    files.mkdir()
    saved.mkdir()
    with gzip.open(files / "reviews_Home_Goods_5.json.gz", "wt", newline="") as out:
        out.write("\n".join([json.dumps(line) for line in GOOD] + BAD + [" "]) + "\n")
    with gzip.open(files / "meta_Home_Goods.json.gz", "wt") as out:
        out.write(f"{PRODUCT}\n{{'asin': \n")
    (saved / "spark.csv").write_text(f'{HEADER}\n" Toys, ""old""",0.0491,0.29,,0.0,1.0,12,1.1,0.1\n')
    (saved / "sql.csv").write_text(f'{HEADER}\n" Toys, ""old""",0.0491,0.29,,0.0,1.0,12,1.1,0.1\n')
    return department_files_report(spark, str(files), str(saved), str(tmp_path / "out")), tmp_path / "out"


def test_report_holds_fresh_and_saved_rows(report):
    rows = sorted(report[0].collect(), key=lambda r: r.dataset_name)
    saved = (' Toys, "old"', "4%", "28%", None, "0%", "100%", 12, 1.1, 0.1)
    assert [tuple(r) for r in rows] == [saved, saved, ("Home Goods", "33%", "0%", "0%", "0%", "66%", 3, 3.0, 1.5)]


def test_matrix_has_the_saved_header(report):
    (first, *_) = [f for f in (report[1] / "matrix").glob("*.csv") if f.stat().st_size]
    assert first.read_text().splitlines()[0] == HEADER


def test_corpus_has_the_columns_and_values_of_the_files(spark, report):
    corpus = Corpus(spark, str(report[1] / "corpus"))
    stored = spark.read.parquet(str(report[1] / "corpus" / "reviews.parquet"))
    assert stored.columns == REVIEWS.fieldNames()
    assert {r.source_file for r in stored.collect()} == {"reviews_Home_Goods_5.json.gz"}
    assert {(r.summary, r.reviewText) for r in stored.collect()} == {
        ("a | b", None),
        ("", "line\r\nbreak"),
        (None, None),
    }
    (product,) = corpus.products.collect()
    assert list(product.asDict()) == PRODUCTS.fieldNames()
    assert (product.asin, product.title, product.categories) == ("0001", 'It is "new"', [["Home", "Fans"]])


def test_unreadable_lines_keep_text_and_file(spark, report):
    bad = spark.read.parquet(str(report[1] / "corpus" / "quarantine.parquet")).collect()
    expected = [Row("reviews_Home_Goods_5.json.gz", line) for line in BAD] + [Row("meta_Home_Goods.json.gz", "{'asin': ")]
    assert sorted(map(tuple, bad)) == sorted(map(tuple, expected))
