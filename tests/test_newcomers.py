"""Factors of new reviewers, and the interval of a model comparison, against plain NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from review_insights.operators import certainty, newcomers
from review_insights.sources.tables import Corpus


@pytest.mark.parametrize("at_once", [2048, 3])
def test_factors_equal_a_least_squares_solution(at_once, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(newcomers, "ROWS_AT_ONCE", at_once)
    rng = np.random.default_rng(1)
    ids = sorted(rng.choice(list("abcde"), 60, p=[0.6, 0.1, 0.1, 0.1, 0.1]))
    f, w = rng.standard_normal((60, 4)), rng.integers(1, 5, 60).astype(float)
    liked = w * rng.integers(0, 2, 60)
    rows = pa.record_batch({"id": ids, "f": pa.array(list(f)), "w": w, "l": liked})
    found = {}
    for batch in newcomers.solve_factors(iter([rows.slice(0, 25), rows.slice(25)]), 0.1):
        found |= dict(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
    assert set(found) == set(ids)
    for name, x in found.items():
        own = np.array(ids) == name
        a, weights = f[own], w[own]
        assert x == pytest.approx(np.linalg.solve(a.T * weights @ a + 0.1 * weights.sum() * np.eye(4), a.T @ liked[own]))


def test_recommendations_for_new_reviewers(spark, odd_dir):
    c = Corpus(spark, odd_dir)
    reviews, saved = c.reviews.collect(), c.taste_factors.collect()
    products = {r.subject_id: np.array(r.features, float) for r in saved if r.kind == "product"}
    known = {r.subject_id for r in saved if r.kind == "reviewer"}
    rated = [r for r in reviews if r.overall is not None]
    good = sum(r.overall not in (1, 2) for r in rated)
    heavier = max(1, good // (len(rated) - good))
    found = newcomers.new_reviewer_factors(c.reviews, c.taste_factors)
    rows = newcomers.recommend_to_newcomers(c.reviews, c.taste_factors, found).collect()
    expected = {}
    for name in {r.reviewerID for r in rated} - known:
        own = [r for r in rated if r.reviewerID == name and r.asin in products]
        if own:
            a = np.array([products[r.asin] for r in own])
            y = np.array([float(r.overall not in (1, 2)) for r in own])
            w = np.where(y == 1, 1.0, heavier)
            x = np.linalg.solve(a.T * w @ a + 0.1 * w.sum() * np.eye(a.shape[1]), a.T @ (w * y))
            seen = {r.asin for r in reviews if r.reviewerID == name}
            ranked = sorted((-float(f @ x), p) for p, f in products.items() if p not in seen)[:10]
            expected |= {(name, n): (p, -s) for n, (s, p) in enumerate(ranked, 1)}
    assert {(r.reviewerID, r.rank): r.asin for r in rows} == {k: p for k, (p, _) in expected.items()}
    assert all(r.score == pytest.approx(expected[r.reviewerID, r.rank][1]) for r in rows)


@pytest.mark.parametrize("few", [10_000, 0], ids=["exact draws", "Poisson draws"])
def test_interval_agrees_with_plain_resampling(spark, monkeypatch, few):
    monkeypatch.setattr(certainty, "FEW_ROWS", few)
    rng = np.random.default_rng(2)
    a, b = np.round(rng.gamma(1.0, 0.2, 800), 2), np.round(rng.gamma(2.0, 0.1, 800), 2)
    scored = spark.createDataFrame(list(zip(a.tolist(), b.tolist())), "a double, b double")
    row = certainty.error_difference(scored).first()
    drawn = rng.integers(0, 800, (20_000, 800))
    low, high = np.quantile(np.sqrt(b[drawn].mean(axis=1)) - np.sqrt(a[drawn].mean(axis=1)), [0.025, 0.975])
    assert row.n_scored == 800 and row.difference == pytest.approx(np.sqrt(b.mean()) - np.sqrt(a.mean()))
    assert abs(row.low - low) < 0.1 * (high - low) and abs(row.high - high) < 0.1 * (high - low)
    again = certainty.error_difference(scored.orderBy(F.rand(1)).repartition(5)).first()
    assert tuple(again) == pytest.approx(tuple(row), abs=1e-11)
    assert tuple(certainty.error_difference(scored.limit(0)).first()) == (0, None, None, None)
