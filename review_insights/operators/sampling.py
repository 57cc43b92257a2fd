"""Seeded splits, class balance and replication of the minority class.

Splits hash each row's own values, so a row lands in the same part however the
data is partitioned or re-read. Replication is an ``explode`` over a per-row
copy count: one scan, whatever the factor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_insights.functions import binary_label, unit_hash
from review_insights.operators.text import CORPUS_SQL

SENTIMENT_SEED = 5436
PREFERENCE_SEED = 1800009193
SPLIT_KEYS = ("reviewerID", "asin", "unixReviewTime")


def with_unit(df: DataFrame, seed: int, keys=SPLIT_KEYS) -> DataFrame:
    return df.withColumn("u", unit_hash(seed, *keys))


def hash_split(df: DataFrame, seed: int = SENTIMENT_SEED, train_fraction: float = 0.8) -> DataFrame:
    """Add ``u`` and ``part`` (``train`` when u < train_fraction, else ``test``)."""
    return with_unit(df, seed).withColumn(
        "part", F.when(F.col("u") < train_fraction, F.lit("train")).otherwise(F.lit("test"))
    )


def train_part(df: DataFrame, seed: int = SENTIMENT_SEED, upper: float = 0.8) -> DataFrame:
    return with_unit(df, seed).where(F.col("u") < upper).drop("u")


def test_part(df: DataFrame, seed: int = SENTIMENT_SEED, lower: float = 0.8) -> DataFrame:
    return with_unit(df, seed).where(F.col("u") >= lower).drop("u")


def class_balance(labeled: DataFrame) -> DataFrame:
    """One row: positives, negatives and ``k = max(1, floor(positives / negatives))``
    (1 when there are no negatives)."""
    counts = labeled.agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
    k = F.greatest(F.lit(1), F.coalesce(F.floor(F.try_divide(F.col("positives"), F.col("negatives"))), F.lit(1)))
    return counts.withColumn("k", k.cast("long"))


def replicate(df: DataFrame, copies) -> DataFrame:
    """Each row ``copies`` times (at least once), numbered by ``copy`` = 1..n."""
    n = F.greatest(F.lit(1), copies.cast("int"))
    return df.withColumn("copy", F.explode(F.sequence(F.lit(1), n)))


def balance(train: DataFrame) -> DataFrame:
    """Positives once and every negative ``k`` times, with a ``copy`` number."""
    k = class_balance(train).select("k").withColumn("_one", F.lit(1))
    joined = train.withColumn("_one", F.lit(1)).join(F.broadcast(k), "_one").drop("_one")
    copies = F.when(F.col("label") == 0, F.col("k")).otherwise(F.lit(1))
    return replicate(joined, copies).drop("k")


def positive_baseline(train: DataFrame) -> DataFrame:
    """Accuracy of always answering positive, after and before balancing."""
    b = class_balance(train)
    pos, neg, k = F.col("positives"), F.col("negatives"), F.col("k")
    return b.select(
        F.try_divide(pos, pos + k * neg).cast("double").alias("accuracy_balanced"),
        F.try_divide(pos, pos + neg).cast("double").alias("accuracy_unbalanced"),
    )


def preference_labels(reviews: DataFrame) -> DataFrame:
    """Every rated review with a like (1) or dislike (0, one or two stars) label."""
    return reviews.where(F.col("overall").isNotNull()).select(
        "reviewerID", "asin", "overall", binary_label("overall").alias("label")
    )


def unit_sql(seed: int) -> str:
    return (
        f"('0x' || substr(md5('{seed}:' || reviewerID || '|' || asin || '|' || "
        "cast(unixReviewTime as varchar)), 1, 8))::UBIGINT::DOUBLE / 4294967296"
    )


HASH_SPLIT_SQL = f"""
with c as ({CORPUS_SQL})
select reviewerID, asin, unixReviewTime, {unit_sql(SENTIMENT_SEED)} as u,
       case when {unit_sql(SENTIMENT_SEED)} < 0.8 then 'train' else 'test' end as part
from c
"""

_TRAIN_SQL = f"(select * from ({CORPUS_SQL}) where {unit_sql(SENTIMENT_SEED)} < 0.8)"

_BALANCE_SQL = f"""
b as (select count(*) filter (where label = 1) as positives, count(*) filter (where label = 0) as negatives
      from {_TRAIN_SQL}),
bk as (select positives, negatives,
       case when negatives = 0 then 1 else greatest(1, floor(positives / negatives)) end::BIGINT as k from b)
"""

CLASS_BALANCE_SQL = f"with {_BALANCE_SQL} select positives, negatives, k from bk"

BALANCED_TRAINING_SET_SQL = f"""
with {_BALANCE_SQL},
t as {_TRAIN_SQL}
select t.reviewerID, t.asin, t.unixReviewTime, t.label, t.summary, c.copy::INT as copy
from t, bk, lateral (select unnest(range(1, (case when t.label = 0 then bk.k else 1 end) + 1)) as copy) c
"""

POSITIVE_BASELINE_SQL = f"""
with {_BALANCE_SQL}
select positives / (positives + k * negatives) as accuracy_balanced,
       positives / (positives + negatives) as accuracy_unbalanced from bk
"""

PREFERENCE_LABELS_SQL = """
select reviewerID, asin, overall, case when overall in (1, 2) then 0 else 1 end as label
from reviews where overall is not null
"""
