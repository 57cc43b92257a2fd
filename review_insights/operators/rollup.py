"""Review profiles put together from saved partial profiles.

Counts add up. Distinct products and reviewers don't, so each partial profile keeps a HyperLogLog sketch
of both; sketches of any departments, years and deliveries can be merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from review_insights.functions import utc_day
from review_insights.operators.profile import STARS, with_department
from review_insights.sources.deliveries import add_delivery, read_deliveries

#: Binary logarithm of a sketch's size. Merged sketches are off by 0.4 % on average and take up to 64 KB.
SKETCH_SIZE = 16


def partial_profile(reviews: DataFrame) -> DataFrame:
    """Counts and sketches per department and UTC year."""
    return with_department(reviews).groupBy("dataset_name", F.year(utc_day("unixReviewTime")).alias("year")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        *[F.count_if(F.col("overall") == float(k)).alias(f"n_{k}") for k in STARS],
        F.hll_sketch_agg("asin", SKETCH_SIZE).alias("products"),
        F.hll_sketch_agg("reviewerID", SKETCH_SIZE).alias("reviewers"),
    )


def add_reviews(reviews: DataFrame, folder: str, name: str | None = None) -> bool:
    """Save the partial profile of a delivery of reviews; one that was added before changes nothing."""
    return add_delivery(reviews, folder, partial_profile, name)


def profile_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles per department and year, per department, per year and of everything, from partial profiles alone."""
    n = F.col("n_reviews")
    totals = read_deliveries(spark, folder).cube("dataset_name", "year").agg(
        F.grouping_id().alias("level"),
        F.sum("n_reviews").alias("n_reviews"),
        *[F.sum(f"n_{k}").alias(f"n_{k}") for k in STARS],
        *[F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in ("products", "reviewers")],
    )
    levels = F.array(*map(F.lit, ("department-year", "department", "year", "all")))
    return totals.where("n_reviews is not null").select(
        F.get(levels, F.col("level").cast("int")).alias("level"),
        "dataset_name",
        "year",
        "n_reviews",
        *[(F.col(f"n_{k}") / n).alias(f"share_{k}") for k in STARS],
        F.try_divide(n, F.col("products")).cast("double").alias("reviews_per_product"),
        F.try_divide(n, F.col("reviewers")).cast("double").alias("reviews_per_reviewer"),
    )


_SHARES = ", ".join(f"count(*) filter (where overall = {k}) / count(*) as share_{k}" for k in STARS)

#: Exact ratios; the job's may be off by 2 %.
PROFILE_ROLLUP_SQL = f"""
with r as (select *, replace(regexp_extract(source_file, '^reviews_(.*?)_5\\.', 1), '_', ' ') as dataset_name,
                  year(make_timestamp(unixReviewTime * 1000000))::INT as year from reviews)
select case grouping(dataset_name, year) when 0 then 'department-year' when 1 then 'department'
         when 2 then 'year' else 'all' end as level,
       dataset_name, year, count(*) as n_reviews, {_SHARES},
       count(*) / count(distinct asin) as reviews_per_product,
       count(*) / count(distinct reviewerID) as reviews_per_reviewer
from r group by cube (dataset_name, year) having count(*) > 0
"""
