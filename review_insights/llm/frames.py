"""Helpers that the operators of this package share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, _parse_datatype_string

from review_insights.workspace import cut_lineage


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front for as long as ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def per_row(start: Callable[[], Callable], returns: str) -> Callable[..., Column]:
    """An Arrow function of columns from a Python function of one row.

    ``start`` runs once in each task and gives the function, so that models and
    tables are unpacked once. Spark evaluates the column once, also below a filter.
    """
    kind: DataType = _parse_datatype_string(returns)
    arrow = to_arrow_type(kind)

    def one(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = start()
        for values in batches:
            yield pa.array([function(v.as_py()) for v in values], arrow)

    def many(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        function = start()
        for columns in batches:
            rows = zip(*columns, strict=True)
            yield pa.array([function(*(v.as_py() for v in row)) for row in rows], arrow)

    def column(*inputs: Column | str) -> Column:
        body = one if len(inputs) == 1 else many
        body.__annotations__ = {
            "batches": Iterator[pa.Array] if len(inputs) == 1 else Iterator[tuple[pa.Array, ...]],
            "return": Iterator[pa.Array],
        }
        return F.arrow_udf(body, kind).asNondeterministic()(*inputs)

    return column


def with_row_numbers(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` sorted by ``order``, with gapless row numbers from 0 in column ``name``.

    Rows are range-partitioned and numbered inside their partition; the running
    total of the partitions' sizes, one row for each partition, makes the numbers
    global. The sorted rows are saved once, so pass only the columns needed.
    """
    part, place, before = (unused_name(df, c) for c in ("part", "place", "before"))
    placed = df.orderBy(*order).withColumns(
        {
            part: F.spark_partition_id(),
            place: F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1),
        }
    )
    placed = cut_lineage(placed)
    return placed.join(F.broadcast(running_totals(placed, part, F.count(F.lit(1)), before)), part).select(
        *df.columns, (F.col(before) + F.col(place)).alias(name)
    )


def running_totals(df: DataFrame, part: str, total: Column, name: str) -> DataFrame:
    """For each value of ``part``, one for each partition of a sorted table, the total of all before it."""
    sizes = df.groupBy(part).agg(total.alias(name))
    up_to = F.expr(f"sum(`{name}`) over (order by `{part}`)")
    return sizes.select(part, (up_to - F.col(name)).alias(name))


def small_enough(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """A saved table, to be sent to all tasks in a join if it has few rows; otherwise Spark chooses."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def bit_table(hashes: DataFrame, most_bits: int = 1 << 28) -> np.ndarray:
    """A table, small enough to be sent to all tasks, in which ``marked`` finds every value of a saved column.

    It also finds a few others, and more of them once there are too many values for ``most_bits``:
    use it to leave out most of what isn't needed, not to decide.
    """
    value = F.col(hashes.columns[0])
    bits = min(most_bits, 1 << max(12, (16 * hashes.count()).bit_length()))
    place, bit = F.shiftright(value.bitwiseAND(F.lit(bits - 1)), 6), F.expr(f"shiftleft(1L, cast({hashes.columns[0]} & 63 as int))")
    rows = hashes.groupBy(place.alias("place")).agg(F.bit_or(bit).alias("bit")).toArrow()
    table = np.zeros(bits // 64, np.uint64)
    table[rows["place"].to_numpy()] = rows["bit"].to_numpy().view(np.uint64)
    return table


def marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of these unsigned values may be in the table; no value that is in it is missed."""
    place = hashes & np.uint64(64 * len(table) - 1)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def join_few(rows: DataFrame, few: DataFrame, on: list[str], changed: dict[str, Column] | None = None) -> DataFrame:
    """A left join with a saved table that has the keys of few ``rows``: only rows that may find a match move.

    Missing keys are equal to each other. The result has the columns of ``rows`` and the others of ``few``.
    Columns in ``changed`` are computed for the rows that move and stay as they are in all others.
    """
    sent = rows.sparkSession.sparkContext.broadcast(bit_table(few.select(F.xxhash64(*on).alias("hash"))))

    def may_match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for hashes in batches:
            yield pa.array(marked(sent.value, hashes.to_numpy(zero_copy_only=False).view(np.uint64)))

    moves = unused_name(rows, "moves")
    told = rows.withColumn(moves, F.arrow_udf(may_match, "boolean")(F.xxhash64(*on)))
    added = [c for c in few.columns if c not in on]
    keys = {c: unused_name(rows, f"{c}_of_few") for c in on}
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(k)) for c, k in keys.items()])
    moved = told.where(moves).join(few.withColumnsRenamed(keys), same, "left").select(*rows.columns, *added)
    moved = moved.withColumns(changed or {})
    return moved.unionByName(told.where(~F.col(moves)).select(*rows.columns, *[F.lit(None).cast(few.schema[c].dataType).alias(c) for c in added]))
