"""Jobs that fit, save and reuse models, and the products they recommend."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from review_insights.operators import catalog, recommend
from review_insights.plans import jobs
from review_insights.sources.tables import Corpus

from corpus_checks import bag, duck


def test_recommendations_of_many_blocks_equal_their_sql(spark, sf_mid):
    c = Corpus(spark, sf_mid)
    found = recommend.reviewer_recommendations(c.reviews, c.taste_factors, reviewer_block=150, product_block=40)
    expected = duck(sf_mid).sql(recommend.REVIEWER_RECOMMENDATIONS_SQL)
    assert bag(found.collect(), 5) == bag(expected.fetchall(), 5)


def test_reviewers_who_know_every_product_get_none(spark):
    factors = spark.createDataFrame(
        [("r1", "reviewer", [1.0]), ("r2", "reviewer", [1.0]), ("p1", "product", [2.0]), ("p2", "product", [2.0])],
        "subject_id string, kind string, features array<float>",
    )
    reviews = spark.createDataFrame([("r1", "p1"), ("r1", "p2"), ("r1", None), (None, "p1")], "reviewerID string, asin string")
    found = recommend.reviewer_recommendations(reviews, factors)
    assert sorted(map(tuple, found.collect())) == [("r2", "p1", 2.0, 1), ("r2", "p2", 2.0, 2)]


def test_tuning_chooses_the_lowest_error_and_beats_the_mean(spark, sf_mid):
    reviews = Corpus(spark, sf_mid).reviews
    report, factors = recommend.tune_preferences(reviews, settings=[(4, 0.3), (4, 0.03)], max_iter=8)
    rows = report.collect()
    (chosen,) = [r for r in rows if r.chosen]
    assert chosen.validation_rmse == min(r.validation_rmse for r in rows)
    assert [r.test_rmse is None for r in rows] == [not r.chosen for r in rows]
    assert chosen.test_rmse < recommend.mean_baseline(reviews).first()["rmse_balanced"]
    assert factors.select(F.size("features")).distinct().collect()[0][0] == chosen["rank"]


def test_saved_sentiment_model_scores_like_the_fit(spark, sf_mid, tmp_path):
    folder = str(tmp_path / "model")
    first = jobs.incoming_review_sentiment(spark, sf_mid, save_to=folder)
    again = jobs.incoming_review_sentiment(spark, sf_mid, saved_model=folder)
    assert bag(first.collect(), 12) == bag(again.collect(), 12)
    means = dict(first.groupBy("overall").agg(F.avg("pos_prob")).collect())
    assert means[5.0] > means[1.0]


@pytest.mark.parametrize("corpus", ["sf_small", "odd_dir"])
def test_streamed_requests_are_answered_once(spark, request, corpus, tmp_path):
    from review_insights.streaming import jobs as streams

    data_dir, state = request.getfixturevalue(corpus), str(tmp_path / "state")
    source = f"{data_dir}/complaint_requests.parquet"
    first = streams.complaint_alternatives_stream(spark, source, data_dir, state).collect()
    again = streams.complaint_alternatives_stream(spark, source, data_dir, state).collect()
    batch = jobs.complaint_alternatives(spark, data_dir).collect()
    assert bag(first, 5) == bag(again, 5) == bag(batch, 5)
