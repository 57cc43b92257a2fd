"""Preferences of reviewers whom the saved model has never seen, without a new fit.

Products keep their factors. A new reviewer's factors are the weighted, regularized least-squares
solution for their own labels. Each reviewer needs one small matrix, which is added up row by row, so a
reviewer with very many reviews takes no more memory than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_insights.functions import binary_label
from review_insights.operators.recommend import factors_of, reviewer_recommendations
from review_insights.workspace import ensure_package_on_workers

#: Products that one task holds while it adds up matrices.
ROWS_AT_ONCE = 2048


def solve_factors(batches: Iterator[pa.RecordBatch], regularization: float) -> Iterator[pa.RecordBatch]:
    """Factors of each reviewer from rows (reviewerID, features, weight, liked), sorted by reviewer.

    ``weight`` is the sum of the weights of equal rows, ``liked`` that of the liked ones.
    """
    open_id, matrix, target, total = None, None, None, 0.0

    def solved(ids: list[str], matrices: np.ndarray, targets: np.ndarray, totals: np.ndarray) -> pa.RecordBatch:
        matrices = matrices + regularization * totals[:, None, None] * np.eye(matrices.shape[1])
        factors = np.linalg.solve(matrices, targets[:, :, None])[:, :, 0]
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(list(factors), pa.list_(pa.float64()))], ["subject_id", "features"])

    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = batch.slice(at, ROWS_AT_ONCE)
            ids = np.array(rows.column(0).to_pylist(), object)
            f = np.array(rows.column(1).to_pylist(), float)
            w, liked = (rows.column(i).to_numpy() for i in (2, 3))
            new = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            matrices = np.add.reduceat(w[:, None, None] * f[:, :, None] * f[:, None, :], new)
            targets, totals = np.add.reduceat(liked[:, None] * f, new), np.add.reduceat(w, new)
            names = ids[new].tolist()
            if open_id == names[0]:
                matrices[0] += matrix
                targets[0] += target
                totals[0] += total
            elif open_id is not None:
                yield solved([open_id], matrix[None], target[None], np.array([total]))
            if len(names) > 1:
                yield solved(names[:-1], matrices[:-1], targets[:-1], totals[:-1])
            open_id, matrix, target, total = names[-1], matrices[-1], targets[-1], totals[-1]
    if open_id is not None:
        yield solved([open_id], matrix[None], target[None], np.array([total]))


def new_reviewer_factors(reviews: DataFrame, factors: DataFrame, regularization: float = 0.1) -> DataFrame:
    """Factors (``subject_id``, ``kind``, ``features``) of reviewers without any, from their rated reviews of known products.

    Dislikes weigh as much more as there are fewer of them. The penalty on a reviewer's factors grows
    with the total weight of their rows. Reviewers without a usable row get none.
    """
    ensure_package_on_workers(reviews.sparkSession)
    liked = binary_label("overall")
    ones, zeros = reviews.agg(F.count_if(liked == 1), F.count_if(liked == 0)).first()
    heavier = max(1, ones // zeros) if zeros else 1
    known = factors_of(factors, "reviewer", "reviewerID")
    rated = reviews.where(F.col("overall").isNotNull()).join(known, "reviewerID", "left_anti")
    rated = rated.groupBy("reviewerID", "asin").agg(
        F.sum(F.when(liked == 1, 1.0).otherwise(float(heavier))).alias("weight"), F.sum(liked.cast("double")).alias("liked")
    )
    rows = rated.join(factors_of(factors, "product", "asin"), "asin").select("reviewerID", "features", "weight", "liked")
    rows = rows.repartition("reviewerID").sortWithinPartitions("reviewerID")
    solved = rows.mapInArrow(lambda batches: solve_factors(batches, regularization), "subject_id string, features array<double>")
    return solved.select("subject_id", F.lit("reviewer").alias("kind"), "features")


def recommend_to_newcomers(reviews: DataFrame, factors: DataFrame, newcomers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best products for each of the ``newcomers`` (their factors) among those they haven't reviewed."""
    products = factors.where(F.col("kind") == "product").select("subject_id", "kind", F.col("features").cast("array<double>"))
    theirs = reviews.join(newcomers.select(F.col("subject_id").alias("reviewerID")), "reviewerID", "left_semi")
    return reviewer_recommendations(theirs, newcomers.unionByName(products), k)
