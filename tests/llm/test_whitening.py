"""Whitening against NumPy's eigenvectors, and on odd vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from review_insights.llm import queries, whitening


@pytest.mark.parametrize(
    "matrix",
    [
        np.diag([1.0, 2, 3, 4]),
        np.diag([5.0, 5, 5, 1]),
        np.diag([-1.0, 0, 1]),
        np.diag([1e6, *[1e-3] * 9]),
        np.array([[1, 0.5], [0.5, 1]]),
        np.ones((6, 6)),
        np.cov(np.random.default_rng(1).standard_normal((40, 20))),
    ],
    ids=["diagonal", "repeated", "around zero", "one strong", "two", "rank one", "half rank"],
)
def test_components_are_eigenvectors(matrix):
    size = len(matrix)
    found = whitening.strongest_components(matrix, size)
    values = np.diag(found.T @ matrix @ found)
    scale = np.abs(matrix).max()
    assert np.allclose(found.T @ found, np.eye(size), atol=1e-13)
    assert np.allclose(matrix @ found, found * values, atol=1e-13 * scale)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-13 * scale)
    assert np.allclose(whitening.strongest_components(matrix, 1)[:, 0] @ matrix @ found[:, 0], values[0])


def test_query_equals_a_plain_calculation(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()
    usable = {r.vec_id: r.embedding for r in rows if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)}
    steps = {i: np.floor(256 * np.array(v, float)).astype(int) for i, v in usable.items()}
    distinct = np.unique(list(steps.values()), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    variances, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    found = queries.whitened_embeddings(spark, odd_dir).collect()
    assert sorted((r.vec_id, r.component) for r in found) == sorted((i, c) for i in steps for c in range(1, 5))
    for r in found:
        x = steps[r.vec_id]
        place = (x - sums / n) @ vectors[:, -r.component] / np.sqrt(variances[-r.component])
        assert (r.n, r.deviation) == (n, int(((n * x - sums) ** 2).sum()))
        assert abs(r.whitened) == pytest.approx(abs(place), abs=1e-9)
        assert r.explained == pytest.approx(variances[-r.component] / variances.sum()) and r.identity_error < 1e-9


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [3.0]), (3, [0.0, 5.0]), (4, None), (5, [None, 1.0]), (6, [float("nan")]), (7, []), (None, [2.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, whitened array<double>")
    fitted, error = whitening.fit_whitening(vectors, "whitened")
    assert fitted.count == 5 and fitted.components.shape == (2, 2) and error < 1e-12
    placed = vectors.select("vec_id", fitted.whitened("whitened").alias("w")).collect()
    assert [r.w is None for r in placed] == [r[0] in (4, 5, 6) for r in rows]
    for few in (vectors.limit(0), vectors.where("vec_id = 1"), vectors.where("vec_id = 7")):
        fitted, error = whitening.fit_whitening(few, "whitened")
        assert fitted.components.shape[1] == 0 and error == 0
        assert all(r.w == [] for r in few.select(fitted.whitened(F.col("whitened")).alias("w")).collect())
