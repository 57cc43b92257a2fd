"""How certain a comparison of two models is: an interval for the difference of their errors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_insights.functions import dot
from review_insights.operators.recommend import _baselines, factors_of, preference_split
from review_insights.workspace import cut_lineage, ensure_package_on_workers

#: Repeated draws; the ends of the interval are then off by about a fiftieth of its width.
DRAWS = 3000
#: Up to so many different rows are drawn exactly, by one task.
FEW_ROWS = 10_000
#: Rows that get their weights at once.
ROWS_AT_ONCE = 256


def _resampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums (weight, first error, second error) of every draw over rows (seed, n, a, b).

    A row's number in a draw has a Poisson distribution and depends on its seed only. For many rows
    that is as good as a draw of a fixed size, and rows may lie in any task.
    """
    sums = np.zeros((DRAWS, 3))
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            seeds, n, a, b = (batch.column(i).slice(at, ROWS_AT_ONCE).to_numpy() for i in range(4))
            weights = np.array([np.random.default_rng(int(s) & (1 << 63) - 1).poisson(m, DRAWS) for s, m in zip(seeds, n, strict=True)])
            sums += weights.T @ np.stack([np.ones(len(a)), a, b], axis=1)
    columns = [pa.array(np.arange(DRAWS)), *(pa.array(sums[:, i]) for i in range(3))]
    yield pa.RecordBatch.from_arrays(columns, ["draw", "n", "a", "b"])


def error_difference(scored: DataFrame) -> DataFrame:
    """One row: ``n_scored``, the root mean squared error of ``b`` minus that of ``a``, and its 95 % interval.

    ``scored`` has the squared errors ``a`` and ``b`` of two models for each row. The interval holds the middle
    95 % of the differences when as many rows are drawn from these again and again, with replacement. The
    draws depend on the rows' values alone, so the same rows give the same interval in any order.
    """
    spark = scored.sparkSession
    ensure_package_on_workers(spark)
    rows = cut_lineage(scored.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))
    distinct, n = rows.agg(F.count(F.lit(1)), F.sum("n")).first()
    kinds = "n_scored long, difference double, low double, high double"
    if not distinct:
        return spark.createDataFrame([(0, None, None, None)], kinds)
    if distinct <= FEW_ROWS:
        found = np.array(sorted((r.a, r.b, r.n) for r in rows.collect()))
        drawn = np.random.default_rng(0)
        sums = np.array([drawn.multinomial(n, found[:, 2] / n) @ found[:, :2] for _ in range(DRAWS)]) / n
        mean = found[:, 2] @ found[:, :2] / n
    else:
        seeded = rows.select(F.xxhash64("a", "b"), "n", "a", "b")
        added = seeded.mapInArrow(_resampled, "draw long, n double, a double, b double").groupBy("draw")
        added = added.agg(*[F.sum(c).alias(c) for c in "nab"]).orderBy("draw").collect()
        sums = np.array([(r.a / r.n, r.b / r.n) for r in added])
        mean = np.array(rows.agg(F.sum(F.col("a") * F.col("n")) / n, F.sum(F.col("b") * F.col("n")) / n).first())
    differences = np.sqrt(sums[:, 1]) - np.sqrt(sums[:, 0])
    low, high = np.quantile(differences, [0.025, 0.975])
    difference = float(np.sqrt(mean[1]) - np.sqrt(mean[0]))
    return spark.createDataFrame([(n, difference, round(float(low), 12), round(float(high), 12))], kinds)


def model_comparison_interval(reviews: DataFrame, factors: DataFrame) -> DataFrame:
    """Does the saved preference model beat the balanced constant on held-out rows? Above zero, it does."""
    train, test = preference_split(reviews)
    constant = _baselines(train, test).first()["mean_balanced"]
    rf = factors_of(factors, "reviewer", "reviewerID").withColumnRenamed("features", "rf")
    pf = factors_of(factors, "product", "asin").withColumnRenamed("features", "pf")
    scored = test.join(rf, "reviewerID").join(pf, "asin")
    errors = [F.pow(dot("rf", "pf") - F.col("label"), F.lit(2)).alias("a"), F.pow(F.lit(constant) - F.col("label"), F.lit(2)).alias("b")]
    return error_difference(scored.select(*errors))
