"""Operators on the hand-computed fixture, one expected value per decision."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from review_insights.functions import tokens
from review_insights.operators import catalog, profile, sampling, text, trust
from review_insights.sources.tables import Corpus

import fixture_rows as fx


@pytest.fixture(scope="module")
def reviews(spark):
    return fx.reviews(spark)


@pytest.fixture(scope="module")
def products(spark):
    return fx.products(spark)


def test_trust_is_sum_of_helpfulness(reviews):
    got = {r.reviewerID: round(r.trust, 9) for r in trust.reviewer_trust(reviews).collect()}
    assert got == {"u1": 1.25, "u2": 0.25, "u3": 0.9, "u4": 1.3, "u5": 1.0}


def test_threshold_is_strict(reviews):
    got = {r.reviewerID for r in trust.trusted_reviewers(trust.reviewer_trust(reviews)).collect()}
    assert got == {"u1", "u4"}


def test_top_product_and_trusted_opinions(reviews, spark):
    top = trust.top_product(reviews).collect()
    assert [(r.asin, r.n_reviews) for r in top] == [("p1", 4)]
    ops = trust.trusted_opinions_top_product(reviews).orderBy("side", "rank").collect()
    assert [(r.side, r.rank, r.reviewerID) for r in ops] == [("bad", 1, "u4"), ("bad", 2, "u1")]


def test_profile(reviews):
    (row,) = profile.dataset_profile(reviews).collect()
    assert row.dataset_name == "Home and Kitchen"
    assert row.n_reviews == 10
    assert row.reviews_per_product == 2.5 and row.reviews_per_reviewer == 2.0
    assert [row[f"share_{k}"] for k in range(1, 6)] == [0.1, 0.1, 0.1, 0.1, 0.6]


def test_sentiment_corpus_cleaning(reviews):
    corpus = text.sentiment_corpus(reviews)
    rows = {r.summary for r in corpus.collect()}
    assert corpus.count() == 7
    assert "Dont buy" in rows and "Caf grade" in rows and "" not in rows


def test_balance_and_baselines(reviews):
    corpus = text.sentiment_corpus(reviews)
    (b,) = sampling.class_balance(corpus).collect()
    assert (b.positives, b.negatives, b.k) == (5, 2, 2)
    assert sampling.balance(corpus).count() == 9
    (base,) = sampling.positive_baseline(corpus).collect()
    assert base.accuracy_unbalanced == pytest.approx(5 / 7) and base.accuracy_balanced == pytest.approx(5 / 9)
    prefs = sampling.preference_labels(reviews)
    (p,) = sampling.class_balance(prefs).collect()
    assert (p.positives, p.negatives, p.k) == (8, 2, 4)
    assert sampling.balance(prefs).count() == 16


def test_balance_without_negatives_keeps_rows(reviews):
    positives = text.sentiment_corpus(reviews).where("label = 1")
    (b,) = sampling.class_balance(positives).collect()
    assert b.negatives == 0 and b.k == 1
    assert sampling.balance(positives).count() == positives.count()


def test_word_cohort_matches_whole_tokens(reviews, spark):
    got = sorted(r.reviewerID for r in text.word_cohort(reviews, fx.requests(spark)).collect())
    assert got == ["u1", "u3", "u4"]
    padded = sorted(r.reviewerID for r in text.word_cohort(reviews, fx.requests(spark, "  NOISY ")).collect())
    assert padded == got
    assert text.word_cohort(reviews, fx.requests(spark, "too loud")).count() == 0


def test_category_peers(reviews, products, spark):
    peers = catalog.category_peers(reviews, products, fx.requests(spark))
    assert sorted(r.peer_asin for r in peers.collect()) == ["p1", "p2"]


def test_leaves_of_odd_paths(products):
    got = {r.asin: r.category for r in catalog.product_categories(products).collect()}
    assert got["p4"] == "Kettles" and got["p6"] is None and got["p7"] is None and got["p2"] == "Fans"


def test_cohort_equals_a_join_of_all_tokens(spark, odd_dir):
    c = Corpus(spark, odd_dir)
    found = text.cohort_rows(c.reviews, c.complaint_requests)
    keys = text.normalized_requests(c.complaint_requests).select("asin", "w").distinct()
    words = c.reviews.select("asin", "reviewerID", F.explode(F.array_distinct(tokens("reviewText"))).alias("w"))
    joined = words.join(keys, ["asin", "w"]).select(*found.columns)
    assert found.count() > 0
    assert found.exceptAll(joined).count() == 0 and joined.exceptAll(found).count() == 0
