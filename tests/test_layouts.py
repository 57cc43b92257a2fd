"""Stored layouts: joins by product without a shuffle, and look-ups that skip most of a table."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from review_insights.operators import scorecard
from review_insights.sources import layouts
from review_insights.sources.tables import Corpus


def test_scorecard_of_stored_tables_moves_no_rows(spark, sf_small, tmp_path):
    c = Corpus(spark, sf_small)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        scored = layouts.save_by_product(scorecard.scored_reviews(c.reviews), str(tmp_path / "reviews"), 4)
        listed = layouts.save_by_product(scorecard.listed_products(c.products), str(tmp_path / "products"), 4)
        cards = scorecard.product_scorecard(scored, listed)
        plan = cards._jdf.queryExecution().executedPlan().toString()
        assert "Join" in plan and "Exchange" not in plan
        assert sum(r.n_reviews for r in cards.collect()) == c.reviews.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_lookups_skip_most_of_the_table(spark, sf_mid, tmp_path):
    reviews, path = Corpus(spark, sf_mid).reviews, str(tmp_path / "lookups")
    stored = layouts.save_for_lookups(reviews, path, files=64)
    assert stored.exceptAll(reviews).count() == reviews.exceptAll(stored).count() == 0
    groups = []
    for file in glob.glob(f"{path}/*.parquet"):
        data = pq.ParquetFile(file).metadata
        for g in range(data.num_row_groups):
            columns = (data.row_group(g).column(i) for i in range(data.num_columns))
            groups.append({c.path_in_schema: c.statistics for c in columns if c.statistics and c.statistics.has_min_max})
    rows = reviews.select("reviewerID", "overall", "unixReviewTime").where("overall = 2").limit(20).collect()
    for column, most in (("reviewerID", 0.45), ("overall", 0.6), ("unixReviewTime", 0.45)):
        read = [sum(g[column].min <= r[column] <= g[column].max for g in groups if column in g) for r in rows]
        assert 0 < sum(read) / len(read) < most * len(groups), column


def test_range_numbers_by_binary_search(spark):
    """As many comparisons as the search has steps, and none by a function called for each bound."""
    number = layouts._range_number(F.col("id"), [2, 2, 5, 9, 11])
    found = spark.range(13).select("id", number.alias("n"))
    assert [r.n for r in found.orderBy("id").collect()] == [sum(b < i for b in (2, 2, 5, 9, 11)) for i in range(13)]
    assert "lambda" not in found._jdf.queryExecution().optimizedPlan().toString()
