"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_insights.workspace import cut_lineage


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b), the smallest node that links lead to.

    Returns ``node`` and ``root``. Links are contracted in turns: every node hands
    its larger neighbours to its smallest one, then its smaller neighbours. The
    number of turns grows with the logarithm of a group's size. Minima are
    aggregated before the shuffle, so a node with very many links is no hot spot.
    """
    # Links always point from a larger node to a smaller one.
    current = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        current = larger.distinct()
        least = current.groupBy("a").agg(F.min("b").alias("m"))
        smaller = current.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        current = cut_lineage(smaller.distinct())
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
