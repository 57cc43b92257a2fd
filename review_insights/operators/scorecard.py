"""Overviews that a user picks a product from: scores of all products, and what trusted reviewers dislike lately."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from review_insights.functions import leaf_category, utc_day
from review_insights.operators.catalog import LEAF_SQL
from review_insights.operators.trust import HELPFULNESS_SQL, reviewer_trust, trusted_reviewers

#: Seconds that a complaint counts as recent.
RECENT = 30 * 86400


def scored_reviews(reviews: DataFrame) -> DataFrame:
    """What the scorecard needs of each reviews row: product, rating, time, and whether its author is trusted."""
    trusted = trusted_reviewers(reviewer_trust(reviews)).select("reviewerID", F.lit(True).alias("trusted"))
    rows = reviews.select("asin", "reviewerID", "overall", "unixReviewTime").join(trusted, "reviewerID", "left")
    return rows.select("asin", "overall", "unixReviewTime", F.coalesce("trusted", F.lit(False)).alias("trusted"))


def listed_products(products: DataFrame) -> DataFrame:
    """What the scorecard needs of each products row."""
    return products.select("asin", "title", leaf_category("categories").alias("category"))


def product_scorecard(scored: DataFrame, listed: DataFrame) -> DataFrame:
    """One row per reviewed or listed product. If both tables are stored by product, no row moves between tasks."""
    trusted = F.when(F.col("trusted"), F.col("overall"))
    totals = scored.groupBy("asin").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("overall").alias("mean_rating"),
        F.count_if("trusted").alias("n_trusted"),
        F.avg(trusted).alias("trusted_rating"),
        utc_day(F.min("unixReviewTime")).alias("first_day"),
        utc_day(F.max("unixReviewTime")).alias("last_day"),
    )
    one = listed.groupBy("asin").agg(F.min(F.struct("title", "category")).alias("p"))
    none = F.lit(0).cast("long")
    return one.join(totals, "asin", "full_outer").select(
        "asin",
        "p.title",
        "p.category",
        F.coalesce("n_reviews", none).alias("n_reviews"),
        "mean_rating",
        F.coalesce("n_trusted", none).alias("n_trusted"),
        "trusted_rating",
        "first_day",
        "last_day",
    )


def recent_trusted_complaints(reviews: DataFrame) -> DataFrame:
    """One- and two-star reviews of the last 30 days by trusted reviewers, with the rating their author usually gave before.

    Works on any reviews, but best on a table saved for look-ups: recent complaints are found by time and
    rating, and what their authors wrote before by reviewer.
    """
    latest = reviews.agg(F.max("unixReviewTime")).first()[0]
    recent = (F.col("unixReviewTime") > F.lit(latest) - RECENT) & F.col("overall").isin(1.0, 2.0)
    complaints = reviews.where(recent).select("reviewerID", "asin", "unixReviewTime", "overall", "summary")
    complaints = complaints.join(trusted_reviewers(reviewer_trust(reviews)), "reviewerID")
    # Ratings are summed up by reviewer and time first; the window then has one row for each.
    earlier = reviews.join(complaints.select("reviewerID").distinct(), "reviewerID", "left_semi")
    earlier = earlier.groupBy("reviewerID", "unixReviewTime").agg(F.sum("overall").alias("stars"), F.count("overall").alias("rated"))
    before = Window.partitionBy("reviewerID").orderBy("unixReviewTime").rowsBetween(Window.unboundedPreceding, -1)
    usual = earlier.select(
        "reviewerID", "unixReviewTime", F.try_divide(F.sum("stars").over(before), F.sum("rated").over(before)).alias("usual_rating")
    )
    return complaints.join(usual, ["reviewerID", "unixReviewTime"]).select(
        "reviewerID", "asin", "unixReviewTime", "overall", "summary", "trust", "usual_rating"
    )


_TRUST_SQL = f"""t as (select reviewerID, sum({HELPFULNESS_SQL}) as trust from reviews group by reviewerID
  having round(sum({HELPFULNESS_SQL}), 9) > 1)"""

PRODUCT_SCORECARD_SQL = f"""
with {_TRUST_SQL},
r as (select asin, count(*) as n_reviews, avg(overall) as mean_rating, count(t.reviewerID) as n_trusted,
             avg(overall) filter (where t.reviewerID is not null) as trusted_rating,
             date '1970-01-01' + (min(unixReviewTime) // 86400)::INT as first_day,
             date '1970-01-01' + (max(unixReviewTime) // 86400)::INT as last_day
      from reviews left join t using (reviewerID) group by asin),
p as (select asin, min({{'title': title, 'category': {LEAF_SQL}}}) as p from products group by asin)
select asin, p.title, p.category, coalesce(n_reviews, 0) as n_reviews, mean_rating,
       coalesce(n_trusted, 0) as n_trusted, trusted_rating, first_day, last_day
from p full outer join r using (asin)
"""

RECENT_TRUSTED_COMPLAINTS_SQL = f"""
with {_TRUST_SQL}
select r.reviewerID, r.asin, r.unixReviewTime, r.overall, r.summary, t.trust,
       (select avg(e.overall) from reviews e where e.reviewerID = r.reviewerID and e.unixReviewTime < r.unixReviewTime) as usual_rating
from reviews r join t using (reviewerID)
where r.overall in (1, 2) and r.unixReviewTime > (select max(unixReviewTime) from reviews) - 2592000
"""
