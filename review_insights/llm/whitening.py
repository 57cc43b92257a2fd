"""Whitening of embeddings: uncorrelated components of equal variance, strongest first.

The covariance is summed up by Spark, in one matrix for each task. Its eigenvectors come from
spectral divide and conquer: the polar factor of the shifted covariance (QDWH, dynamically weighted
Halley steps) tells the eigenvectors above the shift from those below, and each part is split again
until single components are left. All rows are then projected on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from review_insights.workspace import ensure_package_on_workers, new_folder

#: Variances below this share of the total are rounding errors.
LEAST_SHARE = 1e-12


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: its eigenvalues are the signs of the matrix's."""
    size = len(matrix)
    x, low = matrix / np.linalg.norm(matrix), np.finfo(float).eps / 8
    while 1 - low > 1e-15:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))[0]
        x = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        x, low = (x + x.T) / 2, min(1.0, low * (a + b * square) / (1 + c * square))
    return x


def _split(matrix: np.ndarray, spread: float) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first columns, their number is returned too, span the larger eigenvalues."""
    size = len(matrix)
    random = np.random.default_rng(size)
    # There are always eigenvalues on both sides of such a shift, but it may hit one of them.
    shifts = [np.median(np.diag(matrix)), *np.trace(matrix) / size + spread / np.sqrt(size) * random.uniform(-1, 1, 50)]
    best = (np.inf, np.eye(size), 1)
    for shift in shifts:
        moved = matrix - shift * np.eye(size)
        if not moved.any():
            continue
        sign = polar_factor(moved)
        above, error = round((np.trace(sign) + size) / 2), np.abs(sign @ sign - np.eye(size)).max()
        if 0 < above < size and error < best[0]:
            best = (error, sign, above)
            if error < 1e-12 * size:
                break
    _, sign, above = best
    basis = random.standard_normal((size, size))
    for _ in range(2):
        upper = (basis + sign @ basis)[:, :above]
        basis = np.linalg.qr(np.hstack([upper, (basis - sign @ basis)[:, above:]]))[0]
    return basis, above


def strongest_components(matrix: np.ndarray, count: int) -> np.ndarray:
    """Unit eigenvectors of a symmetric matrix for its ``count`` largest eigenvalues, as columns in falling order."""
    size = len(matrix)
    spread = np.linalg.norm(matrix - np.trace(matrix) / size * np.eye(size)) / np.sqrt(size)
    if spread <= np.finfo(float).eps * np.linalg.norm(matrix):
        return np.eye(size)[:, :count]
    basis, above = _split(matrix, spread)
    parts = [basis[:, :above], basis[:, above:]]
    found = []
    for part in parts:
        if count > 0:
            inner = part.T @ matrix @ part
            found.append(part @ strongest_components((inner + inner.T) / 2, min(count, part.shape[1])))
            count -= part.shape[1]
    return np.hstack(found)


def usable(vector: Column | str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def _rows(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of a matrix, shorter ones filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (lengths == size).all():
        return values.reshape(len(vectors), size)
    rows = np.zeros((len(vectors), size), values.dtype)
    rows[np.arange(size) < lengths[:, None]] = values
    return rows


def _added(rows: DataFrame) -> np.ndarray:
    """The sums of vectors with the same number ``i``, as rows of a matrix; one row for each number gets here."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, values in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[i] = sums.get(i, 0) + values.values.to_numpy()
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array(list(sums.values()))], ["i", "v"])

    found = rows.repartition("i").mapInArrow(add, rows.schema).toArrow().sort_by("i")
    return found["v"].combine_chunks().flatten().to_numpy().reshape(len(found), -1)


@dataclass
class Whitening:
    """``count`` distinct vectors with these ``sums``; ``components`` are columns with ``variances``."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def whitened(self, vector: Column | str) -> Column:
        """The vector's place on each component, as an array; null for a vector that isn't ``usable``."""
        mean, scaled = self.sums / max(self.count, 1), self.components / np.sqrt(self.variances)

        def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                known = vectors.drop_null()
                places = iter((_rows(known, len(mean)) - mean) @ scaled)
                yield pa.array([next(places) if v else None for v in vectors.is_valid().to_pylist()], pa.list_(pa.float64()))

        return F.arrow_udf(project, "array<double>")(F.when(usable(vector), F.col(vector) if isinstance(vector, str) else vector))


def covariance(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and covariance of a saved table of vectors in its only column; nothing may be missing in them."""
    name = vectors.columns[0]
    count, size = vectors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size(name)), F.lit(0))).first()
    if not count or not size:
        return count, np.zeros(size), np.zeros((size, size))
    whole = vectors.schema[name].dataType.elementType.simpleString() not in ("float", "double")
    kind = "bigint" if whole else "double"
    arrow = pa.list_(pa.int64() if whole else pa.float64())
    read = vectors.select(F.col(name).cast(f"array<{kind}>"))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((_rows(batch.column(0), size).sum(axis=0) for batch in batches), np.zeros(size, np.int64 if whole else float))
        yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([total], arrow)], ["i", "v"])

    total = _added(read.mapInArrow(sums, f"i int, v array<{kind}>"))[0]
    mean = total / count

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centred = (_rows(batch.column(0), size) - mean for batch in batches)
        matrix = reduce(lambda found, rows: found + rows.T @ rows, centred, np.zeros((size, size)))
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(matrix), pa.list_(pa.float64()))], ["i", "v"])

    return count, total, _added(read.mapInArrow(products, "i int, v array<double>")) / count


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 4) -> tuple[Whitening, float]:
    """Whitening fitted on the distinct vectors of ``column``, and how far it is off.

    The second value is the largest difference between the whitened vectors' measured
    covariance and the identity. Repeated vectors count once, those that aren't ``usable`` not at all.
    Shorter vectors are filled up with zeros. There are fewer components if the vectors vary in
    fewer directions, and none for an empty table or equal vectors.
    """
    spark = vectors.sparkSession
    ensure_package_on_workers(spark)
    folder = new_folder(spark, "distinct-vectors")
    vectors.select(column).where(usable(column)).distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)
    count, sums, matrix = covariance(distinct)
    found = strongest_components(matrix, min(components, len(matrix))) if matrix.any() else np.zeros((len(matrix), 0))
    variances = np.einsum("ij,ij->j", found, matrix @ found)
    order = np.argsort(-variances)
    order = order[variances[order] > LEAST_SHARE * np.trace(matrix)]
    fitted = Whitening(count, sums, found[:, order], variances[order], float(np.trace(matrix)))
    if not len(order):
        return fitted, 0.0
    measured = covariance(distinct.select(fitted.whitened(column).alias("w")))[2]
    return fitted, float(np.abs(measured - np.eye(len(order))).max())
