"""Sources and sinks: ingest with quarantine, delimited round trip, the durable
review table and the idempotent merge."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from review_insights.sources import delimited, ingest, review_table
from review_insights.sources.tables import Corpus
from review_insights.streaming import jobs as streams


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_raw_feed_quarantine(spark, odd_dir):
    feed = Corpus(spark, odd_dir).raw_feed
    stored = ingest.ingest_raw_feed(feed, fresh())
    good, bad = ingest.parse_review_lines(feed)
    review_lines = feed.where(F.col("file_name").startswith("reviews_") & (F.trim("line") != ""))
    assert stored.count() + bad.count() == review_lines.count()
    assert same(stored, good.select(*stored.columns))
    assert bad.where(F.col("line").contains('"overall": "')).count() > 0


def test_delimited_round_trip_keeps_empty_and_null(spark, odd_dir):
    reviews = Corpus(spark, odd_dir).reviews
    path = fresh()
    delimited.export_delimited(reviews, path)
    back = delimited.read_delimited(spark, path)
    assert same(back, delimited.sanitized(reviews))
    assert back.where(F.col("summary") == "").count() == reviews.where(F.col("summary") == "").count()
    assert back.where(F.col("summary").isNull()).count() == reviews.where(F.col("summary").isNull()).count()


def test_review_table_rerun_replaces(spark, sf_small):
    reviews = Corpus(spark, sf_small).reviews
    first = review_table.save_review_table(reviews, "test_reviews_table", fresh())
    again = review_table.save_review_table(reviews, "test_reviews_table", fresh())
    assert first.count() == again.count() == reviews.count()
    assert same(again, review_table.canonical_reviews(reviews))


def test_review_table_is_clustered_by_product(spark, sf_mid):
    reviews = Corpus(spark, sf_mid).reviews
    table = review_table.save_review_table(reviews, "test_clustered_reviews", fresh())
    ranges = (
        table.withColumn("file", F.input_file_name())
        .groupBy("dataset", "file")
        .agg(F.min("asin").alias("lo"), F.max("asin").alias("hi"))
        .orderBy("dataset", "lo", "hi")
        .collect()
    )
    by_dataset: dict = {}
    for r in ranges:
        by_dataset.setdefault(r.dataset, []).append((r.lo, r.hi))
    for spans in by_dataset.values():
        for (lo1, hi1), (lo2, hi2) in zip(spans, spans[1:]):
            assert hi1 <= lo2
    one = table.where(F.col("asin") == ranges[0].lo)
    text = one._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(asin), EqualTo(asin," in text


def test_each_file_of_the_review_table_is_sorted_by_product(spark, sf_mid):
    path = fresh()
    review_table.save_review_table(Corpus(spark, sf_mid).reviews, "test_sorted_reviews", path)
    files = [os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
    assert files
    for file in files:
        products = [r.asin for r in spark.read.parquet(file).select("asin").coalesce(1).collect()]
        assert products == sorted(products)


def test_failed_write_leaves_the_old_review_table(spark, sf_small):
    reviews = Corpus(spark, sf_small).reviews
    review_table.save_review_table(reviews, "test_kept_reviews", fresh())
    broken = reviews.withColumn("overall", F.raise_error(F.lit("made to fail")).cast("double"))
    with pytest.raises(Exception, match="made to fail"):
        review_table.save_review_table(broken, "test_kept_reviews", fresh())
    assert spark.table("test_kept_reviews").count() == reviews.count()


def test_only_strict_review_lines_are_loaded(spark):
    # Made-up feed lines: one good, then single quotes, text behind the object, a quoted NaN, a cut line, an array, stray brackets.
    lines = [
        '{"asin": "1", "overall": 5.0}',
        "{'asin': '2', 'overall': 5.0}",
        '{"asin": "3", "overall": 5.0} {"asin": "x"}',
        '{"asin": "4", "overall": "NaN"}',
        '{"asin": "5", "overall": 5.0',
        '[{"asin": "6", "overall": 5.0}]',
        *('{"asin": "7", "overall": 5.0}' + end for end in ("]", "}", "]}", "}]")),
    ]
    feed = spark.createDataFrame(
        [(i, "reviews_Made_Up_5.json.gz", line) for i, line in enumerate(lines)], "line_id long, file_name string, line string"
    )
    good, bad = ingest.parse_review_lines(feed)
    assert [r.line_id for r in good.collect()] == [0]
    assert sorted(r.line_id for r in bad.collect()) == list(range(1, 10))
    landing, state = fresh(), fresh()
    feed.write.parquet(landing)
    assert [r.line_id for r in streams.raw_feed_stream(spark, landing, state).collect()] == [0]
    assert spark.read.parquet(f"{state}/quarantine").count() == 9


def test_merge_stream_survives_restarts_and_repeats(spark, sf_small):
    reviews = Corpus(spark, sf_small).reviews
    landing, state = fresh(), fresh()
    halves = reviews.randomSplit([0.5, 0.5], seed=1)
    halves[0].write.parquet(landing)
    streams.merge_stream(spark, landing, state)
    halves[0].union(halves[1]).write.mode("append").parquet(landing)
    assert same(streams.merge_stream(spark, landing, state), reviews.distinct())
    assert same(streams.merge_stream(spark, landing, state), reviews.distinct())
