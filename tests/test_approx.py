"""Approximate aggregates stay inside their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from review_insights.functions import token_count, tokens
from review_insights.operators import profile, text
from review_insights.sources.tables import Corpus


def test_distinct_estimates_within_five_percent(spark, sf_mid):
    reviews = Corpus(spark, sf_mid).reviews
    est = profile.approx_corpus_cardinalities(reviews)
    exact = profile.with_department(reviews).groupBy("dataset_name").agg(
        F.count_distinct("reviewerID").alias("r"), F.count_distinct("asin").alias("p")
    )
    for row in est.join(exact, "dataset_name").collect():
        assert abs(row.est_reviewers - row.r) <= 0.05 * row.r
        assert abs(row.est_products - row.p) <= 0.05 * row.p


def test_length_quantiles_within_one_percent_of_rank(spark, sf_mid):
    reviews = profile.with_department(Corpus(spark, sf_mid).reviews).withColumn("len", token_count("reviewText"))
    q = {r.dataset_name: r for r in profile.approx_review_length_quantiles(Corpus(spark, sf_mid).reviews).collect()}
    for dept in q:
        lengths = sorted(r.len for r in reviews.where(F.col("dataset_name") == dept).select("len").collect())
        n = len(lengths)
        for p, value in ((0.5, q[dept].p50), (0.9, q[dept].p90), (0.99, q[dept].p99)):
            target = p * n
            lo = sum(1 for x in lengths if x < value)
            hi = sum(1 for x in lengths if x <= value)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_complaint_word_counts_bounds(spark, sf_mid):
    reviews = Corpus(spark, sf_mid).reviews
    words = reviews.where(F.col("overall").isin(1.0, 2.0)).select(F.explode(tokens("reviewText")).alias("word"))
    exact = {r.word: r.c for r in words.groupBy("word").agg(F.count(F.lit(1)).alias("c")).collect()}
    total = sum(exact.values())
    got = {r.word: r.est_count for r in text.approx_complaint_word_counts(reviews).collect()}
    for w, c in exact.items():
        if c > 0.002 * total:
            assert w in got
        if c < 0.0005 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.001 * total
