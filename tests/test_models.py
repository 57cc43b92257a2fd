"""Fitted models: held-out quality and the acceptance laws of their outputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from review_insights.operators import recommend, sentiment, text
from review_insights.plans import jobs
from review_insights.sources.tables import Corpus


@pytest.fixture(scope="module")
def reviews(spark, sf_mid):
    return Corpus(spark, sf_mid).reviews


@pytest.fixture(scope="module")
def balanced_fit(reviews):
    return sentiment.balanced_model(reviews)


def test_held_out_auc(balanced_fit):
    model, corpus, _ = balanced_fit
    from review_insights.operators.sampling import test_part

    assert sentiment.roc_auc(sentiment.score(model, test_part(corpus))) >= 0.85


def test_word_lexicon_orders_polar_words(balanced_fit):
    model, corpus, _ = balanced_fit
    lex = sentiment.word_lexicon(model, corpus)
    assert lex.count() == lex.select("word").distinct().count()
    words = corpus.select("label", F.explode(text.tokens("summary")).alias("word"))
    sides = words.groupBy("word").agg(F.min("label").alias("lo"), F.max("label").alias("hi"))
    joined = lex.join(sides, "word")
    neg_only = joined.where("hi = 0").agg(F.avg("neg_prob")).first()[0]
    pos_only = joined.where("lo = 1").agg(F.avg("neg_prob")).first()[0]
    assert neg_only > pos_only


def test_summary_scores_separate_stars(spark, sf_mid):
    scores = jobs.summary_scores(spark, sf_mid)
    means = {r.overall: r.m for r in scores.groupBy("overall").agg(F.avg("pos_prob").alias("m")).collect()}
    assert means[5.0] > means[1.0]


def test_sentiment_report_baselines_are_exact(spark, sf_mid):
    report = {r.metric: r.value for r in jobs.sentiment_report(spark, sf_mid).collect()}
    (base,) = jobs.positive_baseline(spark, sf_mid).collect()
    assert report["baseline_balanced"] == pytest.approx(base.accuracy_balanced)
    assert report["baseline_unbalanced"] == pytest.approx(base.accuracy_unbalanced)
    assert report["test_auc"] >= 0.85


def test_product_digest_sides(spark, sf_mid):
    digest = jobs.product_digest(spark, sf_mid)
    for row in digest.groupBy("asin").agg(
        F.max(F.when(F.col("side") == "neg", F.col("pos_prob"))).alias("neg_max"),
        F.min(F.when(F.col("side") == "pos", F.col("pos_prob"))).alias("pos_min"),
        F.count_distinct("summary").alias("n"),
    ).collect():
        if row.n >= 10:
            assert row.neg_max <= row.pos_min
    weights = digest.where(F.abs(F.col("weight") - F.when(F.col("side") == "pos", F.col("pos_prob")).otherwise(1 - F.col("pos_prob"))) > 1e-12)
    assert weights.count() == 0


def test_preference_model_beats_balanced_baseline(spark, reviews):
    report, factors = recommend.recommender_report(reviews)
    metrics = {r.metric: r.value for r in report.collect()}
    assert metrics["model_rmse"] < metrics["baseline_balanced_rmse"]
    assert metrics["n_test_scored"] > 0
    kinds = {r.kind: r.c for r in factors.groupBy("kind").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert set(kinds) == {"reviewer", "product"}
    (err,) = recommend.prediction_rmse(reviews, factors).collect()
    assert err.model_rmse < err.baseline_rmse


def test_id_index_is_dense(spark, reviews):
    idx = recommend.id_index(reviews)
    for row in idx.groupBy("kind").agg(
        F.min("idx").alias("lo"), F.max("idx").alias("hi"), F.count(F.lit(1)).alias("n"), F.count_distinct("idx").alias("d")
    ).collect():
        assert row.lo == 0 and row.hi == row.n - 1 and row.d == row.n


def test_baselines_without_a_test_part(spark):
    train = spark.createDataFrame([(1,), (1,), (0,)], "label int")
    (row,) = recommend._baselines(train, train.limit(0)).collect()
    assert row.mean_unbalanced == pytest.approx(2 / 3) and row.rmse_balanced is None
