"""Reviewer expertise, rating trends and duplicate reviews.

All three start from small per-key aggregates (per reviewer and product, per
product and month, per distinct row) so that popular products and prolific
reviewers are reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from review_insights.functions import helpfulness, utc_month_start
from review_insights.operators.catalog import LEAF_SQL, complete_leaves
from review_insights.operators.profile import with_department
from review_insights.operators.trust import HELPFULNESS_SQL, is_trusted
from review_insights.schemas import REVIEWS
from review_insights.sources.review_table import row_hash


def reviewer_category_affinity(reviews: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """Each reviewer's ``k`` most reviewed leaf categories, with their review
    count, mean rating and share of the reviewer's categorized reviews."""
    per_pair = reviews.groupBy("reviewerID", "asin").agg(
        F.count(F.lit(1)).alias("n"), F.count("overall").alias("n_rated"), F.sum("overall").alias("s")
    )
    leaves = complete_leaves(products).where(F.col("category").isNotNull())
    per_cat = (
        per_pair.join(leaves, "asin", "inner")
        .groupBy("reviewerID", "category")
        .agg(F.sum("n").alias("n_reviews"), F.sum("n_rated").alias("n_rated"), F.sum("s").alias("s"))
    )
    total = F.sum("n_reviews").over(Window.partitionBy("reviewerID"))
    order = Window.partitionBy("reviewerID").orderBy(F.col("n_reviews").desc(), F.col("category").asc())
    ranked = per_cat.select(
        "reviewerID",
        F.row_number().over(order).alias("rank"),
        "category",
        F.col("n_reviews").cast("long").alias("n_reviews"),
        F.try_divide(F.col("s"), F.col("n_rated")).alias("mean_rating"),
        (F.col("n_reviews") / total).alias("share"),
    )
    return ranked.where(F.col("rank") <= k)


def product_rating_trend(reviews: DataFrame, min_months: int = 3) -> DataFrame:
    """Least-squares slope of each product's monthly mean rating, in stars per
    month, for products rated in at least ``min_months`` UTC calendar months."""
    rated = reviews.where(F.col("overall").isNotNull()).withColumn("month", utc_month_start("unixReviewTime"))
    monthly = rated.groupBy("asin", "month").agg(F.avg("overall").alias("y"))
    months = F.year("month") * 12 + F.month("month") - 1
    series = monthly.withColumn("x", months.cast("double"))
    return (
        series.groupBy("asin")
        .agg(
            F.count(F.lit(1)).alias("n_months"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.regr_slope("y", "x").alias("slope"),
        )
        .where(F.col("n_months") >= min_months)
    )


def department_monthly_profile(reviews: DataFrame) -> DataFrame:
    """The department profile per UTC calendar month of review time: rows, star
    shares (null ratings in the denominator) and both densities."""
    month = utc_month_start("unixReviewTime").alias("month")
    n = F.count(F.lit(1))
    return (
        with_department(reviews)
        .groupBy("dataset_name", month)
        .agg(
            n.alias("n_reviews"),
            *[(F.count_if(F.col("overall") == float(k)) / n).alias(f"share_{k}") for k in range(1, 6)],
            F.try_divide(n, F.count_distinct("asin")).cast("double").alias("reviews_per_product"),
            F.try_divide(n, F.count_distinct("reviewerID")).cast("double").alias("reviews_per_reviewer"),
        )
    )


def reviewer_trust_history(reviews: DataFrame, min_trust: float = 1.0) -> DataFrame:
    """Each reviewer's review count and trust (sum of helpfulness) as of the end
    of every UTC month in which they reviewed, and whether they were trusted then.

    Rows are first summed per (reviewer, month); the running totals then run over
    one row per month, so a prolific reviewer's window stays small.
    """
    month = utc_month_start("unixReviewTime").alias("month")
    monthly = reviews.groupBy("reviewerID", month).agg(
        F.count(F.lit(1)).alias("n"), F.sum(helpfulness("helpful")).alias("h")
    )
    upto = Window.partitionBy("reviewerID").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "reviewerID",
        "month",
        F.sum("n").over(upto).cast("long").alias("n_reviews"),
        F.sum("h").over(upto).alias("trust"),
    ).withColumn("trusted", is_trusted(F.col("trust"), min_trust))


def duplicate_review_report(reviews: DataFrame) -> DataFrame:
    """Per department: rows, distinct full rows, repeated rows, and reviewer and
    product pairs that carry more than one distinct review."""
    rows = with_department(reviews).select(
        "dataset_name", "reviewerID", "asin", row_hash(REVIEWS.fieldNames()).alias("row")
    )
    distinct_rows = rows.groupBy("dataset_name", "reviewerID", "asin", "row").agg(F.count(F.lit(1)).alias("copies"))
    pairs = distinct_rows.groupBy("dataset_name", "reviewerID", "asin").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return pairs.groupBy("dataset_name").agg(
        F.sum("rows").cast("long").alias("n_rows"),
        F.sum("distinct_rows").cast("long").alias("n_distinct_rows"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("long").alias("n_repeated_rows"),
        F.count_if(F.col("distinct_rows") > 1).alias("n_multi_review_pairs"),
    )


REVIEWER_CATEGORY_AFFINITY_SQL = f"""
with leaf as (select asin, min({LEAF_SQL}) as category from products
              where categories is not null and related is not null group by asin),
c as (select reviewerID, category, count(*) as n_reviews, avg(overall) as mean_rating
      from reviews join leaf using (asin) where category is not null group by 1, 2),
r as (select reviewerID, row_number() over (partition by reviewerID order by n_reviews desc, category) as rank,
             category, n_reviews, mean_rating,
             n_reviews / sum(n_reviews) over (partition by reviewerID) as share from c)
select * from r where rank <= 3
"""

PRODUCT_RATING_TREND_SQL = """
with m as (select asin, date_trunc('month', make_timestamp(unixReviewTime * 1000000)) as month, avg(overall) as y
           from reviews where overall is not null group by 1, 2)
select asin, count(*) as n_months, min(month) as first_month, max(month) as last_month,
       regr_slope(y, (year(month) * 12 + month(month) - 1)::DOUBLE) as slope
from m group by asin having count(*) >= 3
"""

DEPARTMENT_MONTHLY_PROFILE_SQL = """
select replace(regexp_extract(source_file, '^reviews_(.*?)_5\\.', 1), '_', ' ') as dataset_name,
       date_trunc('month', make_timestamp(unixReviewTime * 1000000)) as month,
       count(*) as n_reviews,
       count(*) filter (where overall = 1) / count(*) as share_1,
       count(*) filter (where overall = 2) / count(*) as share_2,
       count(*) filter (where overall = 3) / count(*) as share_3,
       count(*) filter (where overall = 4) / count(*) as share_4,
       count(*) filter (where overall = 5) / count(*) as share_5,
       count(*) / nullif(count(distinct asin), 0) as reviews_per_product,
       count(*) / nullif(count(distinct reviewerID), 0) as reviews_per_reviewer
from reviews group by 1, 2
"""

REVIEWER_TRUST_HISTORY_SQL = f"""
with m as (select reviewerID, date_trunc('month', make_timestamp(unixReviewTime * 1000000)) as month,
                  count(*) as n, sum({HELPFULNESS_SQL}) as h
           from reviews group by 1, 2),
c as (select reviewerID, month,
             sum(n) over (partition by reviewerID order by month rows between unbounded preceding and current row) as n_reviews,
             sum(h) over (partition by reviewerID order by month rows between unbounded preceding and current row) as trust
      from m)
select reviewerID, month, n_reviews::BIGINT as n_reviews, trust, round(trust, 9) > 1 as trusted from c
"""

DUPLICATE_REVIEW_REPORT_SQL = """
with d as (select *, count(*) as copies from reviews group by all),
p as (select replace(regexp_extract(source_file, '^reviews_(.*?)_5\\.', 1), '_', ' ') as dataset_name,
             reviewerID, asin, sum(copies) as rows, count(*) as distinct_rows from d group by 1, 2, 3)
select dataset_name, sum(rows)::BIGINT as n_rows, sum(distinct_rows)::BIGINT as n_distinct_rows,
       (sum(rows) - sum(distinct_rows))::BIGINT as n_repeated_rows,
       count(*) filter (where distinct_rows > 1) as n_multi_review_pairs
from p group by 1
"""
