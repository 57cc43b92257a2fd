"""Shards of equal row counts from a reproducible shuffle.

Rows get global numbers in a fixed order. A Feistel network, keyed by the seed,
permutes the numbers; where it leaves the range of row numbers, it is applied
again until it comes back (cycle walking), so it stays a permutation. A row's
shard and slot follow from its new number by arithmetic alone: any row can be
found without reading the others. All steps are built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from review_insights.llm.frames import with_row_numbers

ROUNDS = 6
#: A step leaves the range with a chance below one half, so a row never needs as many.
MOST_STEPS = 200


def _feistel(number: Column, low_bits: int, high_bits: int, seed: int) -> Column:
    """A keyed permutation of the numbers below 2 ** (low_bits + high_bits)."""
    low_mask, high_mask = (1 << low_bits) - 1, (1 << high_bits) - 1
    pair = F.struct(
        F.shiftrightunsigned(number, low_bits).alias("high"), number.bitwiseAND(F.lit(low_mask)).alias("low")
    )

    def turn(halves: Column, key: Column) -> Column:
        high, low = halves["high"], halves["low"]
        high = high.bitwiseXOR(F.xxhash64(F.lit(seed), key, F.lit("high"), low).bitwiseAND(F.lit(high_mask)))
        return F.struct(high.alias("high"), low.alias("low"))

    def back(halves: Column, key: Column) -> Column:
        high, low = halves["high"], halves["low"]
        low = low.bitwiseXOR(F.xxhash64(F.lit(seed), key, F.lit("low"), high).bitwiseAND(F.lit(low_mask)))
        return F.struct(high.alias("high"), low.alias("low"))

    keys = F.sequence(F.lit(1), F.lit(ROUNDS // 2))
    return F.aggregate(
        keys,
        pair,
        lambda halves, key: back(turn(halves, key), key),
        lambda halves: F.shiftleft(halves["high"], low_bits).bitwiseOR(halves["low"]),
    )


def permuted(number: Column, total: int, seed: int = 0) -> Column:
    """The place of row ``number`` (0 to total - 1) in a shuffle of ``total`` rows."""
    bits = max(2, (max(total, 1) - 1).bit_length())
    low, high = bits // 2, bits - bits // 2
    size = F.lit(total)
    walked = F.aggregate(
        F.sequence(F.lit(2), F.lit(MOST_STEPS)),
        _feistel(number.cast("long"), low, high, seed),
        lambda place, _: F.when(place < size, place).otherwise(_feistel(place, low, high, seed)),
    )
    return F.when(walked < size, walked).otherwise(F.raise_error(F.lit("no place found for a row")).cast("long"))


def shard_rows(df: DataFrame, order: list[Column], shards: int = 8, seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    ``order`` numbers the rows before the shuffle; rows that it leaves equal may
    change places between runs, so end it with all that tells rows apart. Shard
    sizes differ by one row at most, however the values are spread. The result is
    saved once on the way, so pass keys rather than texts and join them afterwards.
    Columns named ``shard`` or ``slot`` are replaced.
    """
    numbered = with_row_numbers(df.drop("shard", "slot"), order, "slot")
    place = permuted(F.col("slot"), numbered.count(), seed)
    return (
        numbered.withColumn("slot", place)
        .withColumn("shard", F.pmod("slot", F.lit(shards)).cast("int"))
        .withColumn("slot", F.expr(f"slot div {int(shards)}"))
    )
