"""Mixtures of sources with chosen weights.

Weights are the sources' shares of all tokens to the power of an exponent: 1 keeps the
shares, 0 makes all sources equal. The exponent is bisected to the flattest mixture that a
target entropy and a limit on repetition allow. Each source then runs through as
many passes over its documents, in a new order each, as its weight asks for; the last
pass stops where its budget of tokens is spent.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from review_insights.llm.frames import small_enough, unused_name
from review_insights.workspace import cut_lineage

#: Parts of a source whose tokens are added up to find where its last pass ends.
PARTS = 1024
#: Halvings of the exponent's range that one pass over the sources decides.
HALVINGS = 6


def word_count(text: str) -> Column:
    """Words of a text, told by its spaces, and one for its end; cheap, and never 0."""
    value = F.coalesce(F.col(text), F.lit(""))
    return (F.length(value) - F.length(F.replace(value, F.lit(" "))) + 1).cast("long")


def _bisect(shares: DataFrame, measure: Callable[[float], Column], low_enough: Callable[[float], bool]) -> float:
    """The smallest exponent from 0 to 1 whose ``measure`` is low enough; it must fall as the exponent grows."""
    low, high = 0.0, 1.0
    for _ in range(4):
        steps = [low + (high - low) * i / 2**HALVINGS for i in range(2**HALVINGS + 1)]
        found = shares.agg(*[measure(step).alias(f"m{i}") for i, step in enumerate(steps)]).first()
        if found[0] is None or low_enough(found[0]):  # None: there are no sources
            return steps[0]
        first, last = 0, 2**HALVINGS
        while last - first > 1:
            middle = (first + last) // 2
            first, last = (first, middle) if low_enough(found[middle]) else (middle, last)
        low, high = steps[first], steps[last]
    return high


def mixing_exponent(shares: DataFrame, most_repeats: float | None, entropy: float | None) -> float:
    """The exponent for ``shares`` (column ``share``, one row for each source).

    ``entropy`` is the target, as a part of that of equal weights. ``most_repeats`` limits
    how much more often the rarest source may be read than the most common one. If the
    limits disagree, the one nearer to the given shares holds.
    """
    share = F.col("share")
    exponents = [0.0]
    if most_repeats:
        spread = lambda a: F.max(F.pow(share, F.lit(a - 1))) / F.min(F.pow(share, F.lit(a - 1)))
        exponents.append(_bisect(shares, spread, lambda found: found <= most_repeats * (1 + 1e-9)))
    if entropy is not None:
        total = lambda a: F.sum(F.pow(share, F.lit(a)))
        spread = lambda a: F.log(total(a)) - F.sum(F.pow(share, F.lit(a)) * F.log(share)) * a / total(a)
        wanted = entropy * math.log(max(1, shares.count()))
        exponents.append(_bisect(shares, spread, lambda found: found <= wanted + 1e-9))
    return max(exponents)


def mix_sources(
    docs: DataFrame,
    source: str = "source",
    text: str = "text",
    tokens: Column | None = None,
    most_repeats: float | None = 4.0,
    entropy: float | None = None,
    budget: int | None = None,
    blocks: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """The mixture: rows of ``docs``, each as often as the weight of its source asks for.

    Without a ``budget`` of tokens, the source read least is read once, so every
    document occurs. Added are ``weight`` (of the source), ``copy`` (0 for the first) and
    ``mix_block``, from 0 to ``blocks`` - 1: read block after block, the
    mixture has the target weights all along. Documents without a source form one of their own.
    Rows that are equal in text and all else are treated alike. Columns of these names are replaced.
    """
    docs = docs.drop("weight", "copy", "mix_block")
    name, size, part, rank = (unused_name(docs, c) for c in ("mixed_source", "tokens", "part", "rank"))
    place = F.xxhash64(F.lit(seed), *[F.col(c) for c in docs.columns])
    sized = docs.withColumns(
        {
            name: F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")),
            size: word_count(text) if tokens is None else tokens,
            part: F.pmod(place, F.lit(PARTS)).cast("int"),
            rank: F.pmod(F.shiftright(place, 16), F.lit(1 << 30)) / float(1 << 30),
        }
    )
    parts = cut_lineage(sized.groupBy(name, part).agg(F.sum(size).alias("n")))
    totals = parts.groupBy(name).agg(F.sum("n").alias("total"))
    whole = totals.agg(F.sum("total")).first()[0] or 1
    shares = cut_lineage(totals.select(name, "total", (F.col("total") / F.lit(whole)).alias("share")))
    exponent = mixing_exponent(shares, most_repeats, entropy)
    power = F.pow("share", F.lit(exponent))
    norm, least = shares.agg(F.sum(power), F.min(F.col("share") ** F.lit(exponent - 1))).first()
    passes = F.pow("share", F.lit(exponent - 1)) * (1 / (least or 1) if budget is None else budget / whole / (norm or 1))
    quotas = shares.select(name, "total", (power / F.lit(norm or 1.0)).alias("weight"), F.round(passes, 9).alias("passes"))
    # The part of each source in which the last, incomplete pass ends, and how much of it still belongs to the pass.
    before = F.expr(f"sum(n) over (partition by `{name}` order by `{part}`) - n")
    rest = (F.col("passes") - F.floor("passes")) * F.col("total")
    ends = (
        parts.withColumn("before", before)
        .join(quotas, name)
        .where((F.col("before") <= rest))
        .groupBy(name, "weight", "passes")
        .agg(F.max_by(F.struct(F.col(part).alias("last"), ((rest - F.col("before")) / F.col("n")).alias("share")), part).alias("end"))
    )
    ends = small_enough(cut_lineage(ends))
    in_last = (F.col(part) < F.col("end.last")) | ((F.col(part) == F.col("end.last")) & (F.col(rank) < F.col("end.share")))
    times = F.floor("passes").cast("int") + F.when(in_last, 1).otherwise(0)
    again = F.pmod(F.xxhash64(F.lit(seed), "copy", place), F.lit(1 << 30)) / float(1 << 30)
    spot = F.when(F.col("copy") < F.floor("passes"), again).otherwise((F.col(part) + F.col(rank)) / PARTS)
    return (
        sized.join(ends, name)
        .withColumn("copy", F.explode(F.when(times > 0, F.sequence(F.lit(0), times - 1)).otherwise(F.array().cast("array<int>"))))
        .withColumn("mix_block", F.least(F.floor((F.col("copy") + spot) / F.col("passes") * blocks), F.lit(blocks - 1)).cast("int"))
        .select(*docs.columns, "weight", "copy", "mix_block")
    )
