"""Stored copies of the reviews and products, laid out for the way they are read."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranges that reviewers and times are cut into, as a power of two.
CURVE_BITS = 6


def save_by_product(table: DataFrame, path: str, buckets: int | None = None) -> DataFrame:
    """Store ``table`` in ``path`` by the hash of ``asin`` and return it as a table of the session's catalog.

    Later joins and totals by product on tables with as many ``buckets``, by default the session's
    shuffle partitions, move no rows. One task reads each bucket, so keep texts out of the table.
    """
    spark = table.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"by_product_{uuid.uuid4().hex[:12]}"
    writer = table.repartition(buckets, "asin").write.bucketBy(buckets, "asin").sortBy("asin")
    writer.option("path", path).saveAsTable(name)
    return spark.table(name)


def _range_number(value: Column, bounds: list, below: int = 0) -> Column:
    """How many of the ascending ``bounds`` are below ``value``, by binary search; ``below`` more are known to be."""
    if not bounds:
        return F.lit(below)
    half = len(bounds) // 2
    upper = _range_number(value, bounds[half + 1 :], below + half + 1)
    return F.when(value > F.lit(bounds[half]), upper).otherwise(_range_number(value, bounds[:half], below))


def save_for_lookups(reviews: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Store reviews so that a look-up by reviewer, by rating or by time reads only a part of them.

    Rows are sorted along a Z-order curve through the three columns: neighbouring rows are
    alike in all of them, so the minimum and maximum of most row groups rule a look-up out. A Bloom
    filter on the reviewer rules out more. ``files`` is how many to write, by default as Spark chooses.
    """
    # The first seven characters as a number sort like the ids themselves.
    reviewer = F.conv(F.rpad(F.hex(F.substring(F.col("reviewerID").cast("binary"), 1, 7)), 14, "0"), 16, 10).cast("long")
    steps = [k / (1 << CURVE_BITS) for k in range(1, 1 << CURVE_BITS)]
    ids, times = reviews.agg(F.percentile_approx(reviewer, steps), F.percentile_approx("unixReviewTime", steps)).first()
    # Stars are spread over the same number of ranges.
    stars = (F.coalesce("overall", F.lit(0.0)) * ((1 << CURVE_BITS) // 6)).cast("int")
    places = {
        "_reviewer": _range_number(F.col("_number"), ids or []),
        "_stars": stars,
        "_time": _range_number(F.col("unixReviewTime"), times or []),
    }
    bits = [
        F.shiftleft(F.shiftright(F.col(place), bit).bitwiseAND(F.lit(1)), 3 * bit + nth)
        for bit in range(CURVE_BITS)
        for nth, place in enumerate(places)
    ]
    curve = reduce(lambda a, b: a.bitwiseOR(b), bits)
    keys = ["_curve", "reviewerID", "unixReviewTime"]
    placed = reviews.withColumn("_number", reviewer).withColumns(places).withColumn("_curve", curve).drop("_number", *places)
    spread = placed.repartitionByRange(files, *keys) if files else placed.repartitionByRange(*keys)
    writer = spread.sortWithinPartitions(*keys).drop("_curve").write
    writer.option("parquet.bloom.filter.enabled#reviewerID", "true").parquet(path)
    return reviews.sparkSession.read.schema(reviews.schema).parquet(path)
