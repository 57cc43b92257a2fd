"""Reviewer activity, helpfulness and trust, and what trusted reviewers say.

Trust of a reviewer is the mean helpfulness of their reviews times their number
of reviews, which is the sum of helpfulness; one grouped aggregate computes it,
with map-side partial sums, so a very active reviewer costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from review_insights.functions import helpfulness

DEFAULT_MIN_TRUST = 1.0


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Number of reviews rows per reviewer, repeated rows included."""
    return reviews.groupBy("reviewerID").agg(F.count(F.lit(1)).alias("n_reviews"))


def product_popularity(reviews: DataFrame) -> DataFrame:
    """Number of reviews rows per product code (compared as exact text)."""
    return reviews.groupBy("asin").agg(F.count(F.lit(1)).alias("n_reviews"))


def reviewer_helpfulness(reviews: DataFrame) -> DataFrame:
    """Mean helpfulness of each reviewer's reviews."""
    return reviews.groupBy("reviewerID").agg(F.avg(helpfulness("helpful")).alias("helpfulness"))


def reviewer_trust(reviews: DataFrame) -> DataFrame:
    """``n_reviews``, mean ``helpfulness`` and ``trust`` (their product) per reviewer."""
    h = helpfulness("helpful")
    return reviews.groupBy("reviewerID").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg(h).alias("helpfulness"),
        F.sum(h).alias("trust"),
    )


def is_trusted(trust_col, min_trust: float = DEFAULT_MIN_TRUST):
    """Trust strictly above the threshold, compared after rounding to 9 places
    so that the order of a floating-point sum cannot flip a tie."""
    return F.round(trust_col, 9) > F.lit(float(min_trust))


def trusted_reviewers(trust: DataFrame, min_trust: float = DEFAULT_MIN_TRUST) -> DataFrame:
    """Reviewers whose trust is strictly above ``min_trust``."""
    return trust.where(is_trusted(F.col("trust"), min_trust)).select("reviewerID", "trust")


def requested_products(requests: DataFrame) -> DataFrame:
    """Distinct product codes that requests ask about."""
    return requests.select("asin").where(F.col("asin").isNotNull()).distinct()


def trusted_reviews(
    reviews: DataFrame, requests: DataFrame, min_trust: float = DEFAULT_MIN_TRUST
) -> DataFrame:
    """Reviews rows of requested products whose author is trusted, with the trust."""
    trusted = trusted_reviewers(reviewer_trust(reviews), min_trust)
    wanted = reviews.join(requested_products(requests), "asin", "left_semi")
    return wanted.join(trusted, "reviewerID", "inner").select(
        "asin", "reviewerID", "overall", "summary", "trust"
    )


def _opinions(rows: DataFrame, k: int) -> DataFrame:
    """Per product and side, the first ``k`` rows by trust, then id, time, summary."""
    sided = rows.where(F.col("overall").isNotNull()).withColumn(
        "side", F.when(F.col("overall") > 3, F.lit("good")).otherwise(F.lit("bad"))
    )
    w = Window.partitionBy("asin", "side").orderBy(
        F.col("trust").desc(),
        F.col("reviewerID").asc_nulls_first(),
        F.col("unixReviewTime").asc_nulls_first(),
        F.col("summary").asc_nulls_first(),
    )
    ranked = sided.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("asin", "side", "rank", "reviewerID", "trust", "overall", "summary")


def trusted_opinions(
    reviews: DataFrame,
    requests: DataFrame,
    k: int = 10,
    min_trust: float = DEFAULT_MIN_TRUST,
) -> DataFrame:
    """The good (over three stars) and bad reviews of each requested product by
    its most trusted reviewers, ``k`` per side."""
    trusted = trusted_reviewers(reviewer_trust(reviews), min_trust)
    wanted = reviews.join(requested_products(requests), "asin", "left_semi")
    rows = wanted.join(trusted, "reviewerID", "inner")
    return _opinions(rows, k)


def top_product(reviews: DataFrame) -> DataFrame:
    """The single most reviewed product, ties by code ascending (one row)."""
    return product_popularity(reviews).orderBy(F.col("n_reviews").desc(), F.col("asin").asc()).limit(1)


def trusted_opinions_top_product(
    reviews: DataFrame, k: int = 10, min_trust: float = DEFAULT_MIN_TRUST
) -> DataFrame:
    """What trusted reviewers say, good and bad, about the most reviewed product."""
    top = top_product(reviews).select("asin")
    trusted = trusted_reviewers(reviewer_trust(reviews), min_trust)
    rows = reviews.join(F.broadcast(top), "asin", "left_semi").join(trusted, "reviewerID", "inner")
    return _opinions(rows, k)


def trusted_share_per_product(
    reviews: DataFrame, min_trust: float = DEFAULT_MIN_TRUST
) -> DataFrame:
    """Per product: reviews rows, rows by trusted reviewers and their share."""
    flags = reviewer_trust(reviews).select(
        "reviewerID", is_trusted(F.col("trust"), min_trust).alias("trusted")
    )
    # Count per (product, reviewer) first so the join moves one row per pair,
    # not one per review, and a hot product cannot overload the join.
    pairs = reviews.groupBy("asin", "reviewerID").agg(F.count(F.lit(1)).alias("n"))
    joined = pairs.join(flags, "reviewerID", "left")
    out = joined.groupBy("asin").agg(
        F.sum("n").alias("n_reviews"),
        F.coalesce(F.sum(F.when(F.col("trusted"), F.col("n"))), F.lit(0)).cast("long").alias("n_trusted"),
    )
    return out.withColumn("trusted_share", F.col("n_trusted") / F.col("n_reviews")).select(
        "asin", F.col("n_reviews").cast("long").alias("n_reviews"), "n_trusted", "trusted_share"
    )


def _ranked_top(counts: DataFrame, key: str, k: int) -> DataFrame:
    top = counts.orderBy(F.col("n_reviews").desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col("n_reviews").desc(), F.col(key).asc())
    # The window sees at most k rows: the limit above is planned first.
    return top.withColumn("rank", F.row_number().over(w))


def top_products(reviews: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most reviewed products over all reviews (scope ``all``) and
    among complete catalog products (scope ``complete``)."""
    counts = product_popularity(reviews)
    complete = (
        products.where(F.col("categories").isNotNull() & F.col("related").isNotNull())
        .select("asin")
        .distinct()
    )
    every = _ranked_top(counts, "asin", k).withColumn("scope", F.lit("all"))
    within = _ranked_top(counts.join(complete, "asin", "left_semi"), "asin", k).withColumn(
        "scope", F.lit("complete")
    )
    return every.unionByName(within).select("scope", "rank", "asin", "n_reviews")


def top_reviewers(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most active reviewers, ties by id ascending."""
    return _ranked_top(reviewer_activity(reviews), "reviewerID", k).select(
        "rank", "reviewerID", "n_reviews"
    )


HELPFULNESS_SQL = (
    "coalesce(case when len(helpful) = 2 then helpful[1] / (helpful[2] + 1) end, 0)"
)

REVIEWER_ACTIVITY_SQL = """
select reviewerID, count(*) as n_reviews from reviews group by reviewerID
"""

PRODUCT_POPULARITY_SQL = """
select asin, count(*) as n_reviews from reviews group by asin
"""

REVIEWER_HELPFULNESS_SQL = f"""
select reviewerID, avg({HELPFULNESS_SQL}) as helpfulness from reviews group by reviewerID
"""

REVIEWER_TRUST_SQL = f"""
select reviewerID, count(*) as n_reviews, avg({HELPFULNESS_SQL}) as helpfulness,
       sum({HELPFULNESS_SQL}) as trust
from reviews group by reviewerID
"""

TRUSTED_REVIEWERS_SQL = f"""
select reviewerID, sum({HELPFULNESS_SQL}) as trust from reviews group by reviewerID
having round(sum({HELPFULNESS_SQL}), 9) > 1
"""

TRUSTED_REVIEWS_SQL = f"""
with t as (
  select reviewerID, sum({HELPFULNESS_SQL}) as trust from reviews group by reviewerID
  having round(sum({HELPFULNESS_SQL}), 9) > 1)
select r.asin, r.reviewerID, r.overall, r.summary, t.trust
from reviews r join t using (reviewerID)
where r.asin in (select asin from complaint_requests)
"""

_OPINION_ROWS_SQL = f"""
t as (
  select reviewerID, sum({HELPFULNESS_SQL}) as trust from reviews group by reviewerID
  having round(sum({HELPFULNESS_SQL}), 9) > 1),
rows as (
  select r.asin, case when r.overall > 3 then 'good' else 'bad' end as side, r.reviewerID,
         t.trust, r.overall, r.summary, r.unixReviewTime
  from reviews r join t using (reviewerID)
  where r.overall is not null and r.asin in (select asin from wanted)),
ranked as (
  select *, row_number() over (partition by asin, side order by trust desc,
      reviewerID asc nulls first, unixReviewTime asc nulls first, summary asc nulls first) as rank
  from rows)
select asin, side, rank, reviewerID, trust, overall, summary from ranked where rank <= 10
"""

TRUSTED_OPINIONS_SQL = (
    "with wanted as (select distinct asin from complaint_requests),\n" + _OPINION_ROWS_SQL
)

TRUSTED_OPINIONS_TOP_PRODUCT_SQL = (
    "with wanted as (select asin from reviews group by asin order by count(*) desc, asin limit 1),\n"
    + _OPINION_ROWS_SQL
)

TRUSTED_SHARE_PER_PRODUCT_SQL = f"""
with t as (
  select reviewerID, round(sum({HELPFULNESS_SQL}), 9) > 1 as trusted from reviews group by reviewerID)
select asin, count(*) as n_reviews, count(*) filter (where t.trusted) as n_trusted,
       count(*) filter (where t.trusted) / count(*) as trusted_share
from reviews r join t using (reviewerID) group by asin
"""

TOP_PRODUCTS_SQL = """
with c as (select asin, count(*) as n_reviews from reviews group by asin),
complete as (select distinct asin from products where categories is not null and related is not null),
a as (select 'all' as scope, row_number() over (order by n_reviews desc, asin) as rank, asin, n_reviews from c),
b as (select 'complete' as scope, row_number() over (order by n_reviews desc, asin) as rank, asin, n_reviews
      from c where asin in (select asin from complete))
select * from a where rank <= 10 union all select * from b where rank <= 10
"""

TOP_REVIEWERS_SQL = """
select * from (
  select row_number() over (order by count(*) desc, reviewerID) as rank, reviewerID, count(*) as n_reviews
  from reviews group by reviewerID) where rank <= 20
"""
