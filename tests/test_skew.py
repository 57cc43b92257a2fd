"""Jobs stay exact when one product, or one reviewer, holds a third of all reviews.

Each skewed corpus is derived here from the small test corpus: the busiest
product's (or reviewer's) rows are repeated, with shifted review times, until
they make up a third of the table. It is made up for the test.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from review_insights.operators import catalog, text, trust
from review_insights.plans import jobs
from review_insights.sources.tables import Corpus

from corpus_checks import TABLES, bag, duck


@pytest.fixture(scope="module", params=["asin", "reviewerID"])
def skewed_dir(spark, sf_small, request):
    key = request.param
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in TABLES:
        if t != "reviews":
            shutil.copy(os.path.join(sf_small, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    reviews = Corpus(spark, sf_small).reviews
    total = reviews.count()
    hot = reviews.groupBy(key).count().orderBy(F.col("count").desc(), F.col(key)).first()[key]
    hot_rows = reviews.where(F.col(key) == hot)
    copies = max(1, (total // 2) // max(hot_rows.count(), 1))
    extra = hot_rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).withColumn(
        "unixReviewTime", F.col("unixReviewTime") + F.col("copy") * 86400
    ).drop("copy")
    skewed = reviews.unionByName(extra)
    skewed.coalesce(1).write.parquet(os.path.join(folder, "reviews.parquet"))
    return folder, key


def test_hot_key_holds_a_third(spark, skewed_dir):
    folder, key = skewed_dir
    reviews = Corpus(spark, folder).reviews
    top = reviews.groupBy(key).count().agg(F.max("count")).first()[0]
    assert top * 3 >= reviews.count()


def test_phrases_of_large_and_small_products(spark, skewed_dir, monkeypatch):
    """Phrases are counted exactly on both sides of the limit, also for repeated rows and missing texts."""
    monkeypatch.setattr(text, "REVIEWS_AT_ONCE", 5)
    folder, _ = skewed_dir
    odd = {"asin": ["A"] * 9 + ["B"] * 3 + ["C"], "overall": [1.0, 1.0, 5.0, 2.0, 5.0, None, 5.0, 5.0, 3.0, 2.0, 5.0, None, 4.0]}
    bodies = ["Too  loud", "too loud", None, "", "too", "too loud", "not too loud too loud", " TOO\tloud ", "too loud"] + ["so so so", "so so", "so so"] + ["so so"]
    reviews = spark.createDataFrame(list(zip(*odd.values(), bodies, strict=True)), "asin string, overall double, reviewText string")
    requests = spark.createDataFrame([("A",), ("A",), ("B",), ("C",), ("D",), (None,)], "asin string")
    found = {(r["asin"], r["phrase"]): (r["n_reviews"], r["n_complaints"]) for r in text.complaint_phrases(reviews, requests).collect()}
    assert found == {("A", "too loud"): (4, 2), ("A", "not too"): (1, 0), ("A", "loud too"): (1, 0), ("B", "so so"): (2, 1)}
    assert bag(jobs.complaint_phrases(spark, folder).collect()) == bag(duck(folder).sql(text.COMPLAINT_PHRASES_SQL).fetchall())
