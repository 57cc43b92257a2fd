"""Corpus profiles: size, rating mix and density of each department.

One grouped aggregate per department computes every measure in a single scan;
the distinct counts run as partial aggregates on (department, id) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_insights.functions import dataset_name, percent_label, tokens
from review_insights.operators.ordering import global_positions

STARS = (1, 2, 3, 4, 5)
SHARES = [f"share_{k}" for k in STARS]


def with_department(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("dataset_name", dataset_name("source_file"))


def _share_columns(n):
    return [
        (F.count_if(F.col("overall") == float(k)) / n).alias(f"share_{k}") for k in STARS
    ]


def dataset_profile(reviews: DataFrame) -> DataFrame:
    """One row per department: star shares, review count and both densities."""
    n = F.count(F.lit(1))
    return with_department(reviews).groupBy("dataset_name").agg(
        *_share_columns(n),
        n.alias("n_reviews"),
        F.try_divide(n, F.count_distinct("asin")).cast("double").alias("reviews_per_product"),
        F.try_divide(n, F.count_distinct("reviewerID")).cast("double").alias("reviews_per_reviewer"),
    )


def rating_shares(reviews: DataFrame) -> DataFrame:
    """Share of reviews at each star value, one column per star; null ratings
    stay in the denominator and an unseen star gives 0."""
    return with_department(reviews).groupBy("dataset_name").agg(*_share_columns(F.count(F.lit(1))))


def reviews_per_product(reviews: DataFrame) -> DataFrame:
    """Reviews divided by distinct reviewed products, per department."""
    n = F.count(F.lit(1))
    return with_department(reviews).groupBy("dataset_name").agg(
        F.try_divide(n, F.count_distinct("asin")).cast("double").alias("reviews_per_product")
    )


def reviews_per_reviewer(reviews: DataFrame) -> DataFrame:
    """Reviews divided by distinct reviewers, per department."""
    n = F.count(F.lit(1))
    return with_department(reviews).groupBy("dataset_name").agg(
        F.try_divide(n, F.count_distinct("reviewerID")).cast("double").alias("reviews_per_reviewer")
    )


def corpus_cardinalities(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews, distinct reviewed products, reviewers and catalog products (one row)."""
    r = reviews.agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("asin").alias("n_reviewed_products"),
        F.count_distinct("reviewerID").alias("n_reviewers"),
    ).withColumn("_one", F.lit(1))
    p = products.agg(F.count_distinct("asin").alias("n_catalog_products")).withColumn("_one", F.lit(1))
    return r.join(F.broadcast(p), "_one").drop("_one")


def product_ratings(reviews: DataFrame, min_reviews: int = 25) -> DataFrame:
    """Count and mean rating of products with strictly more than ``min_reviews`` rows."""
    return (
        reviews.groupBy("asin")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("overall").alias("mean_rating"))
        .where(F.col("n_reviews") > min_reviews)
    )


def best_and_worst_products(reviews: DataFrame, min_reviews: int = 25) -> DataFrame:
    """Highest and lowest mean rating among products with over ``min_reviews`` rows."""
    eligible = product_ratings(reviews, min_reviews).where(F.col("mean_rating").isNotNull())
    best = eligible.orderBy(F.col("mean_rating").desc(), F.col("asin").asc()).limit(1)
    worst = eligible.orderBy(F.col("mean_rating").asc(), F.col("asin").asc()).limit(1)
    cols = ["side", "asin", "n_reviews", "mean_rating"]
    return best.withColumn("side", F.lit("best")).select(cols).unionByName(
        worst.withColumn("side", F.lit("worst")).select(cols)
    )


def fresh_profiles(reviews: DataFrame, engine: str = "spark") -> DataFrame:
    """Profiles in the saved-metrics layout, tagged with the engine that made them."""
    return dataset_profile(reviews).select(
        "dataset_name",
        *SHARES,
        F.col("n_reviews").alias("number_of_reviews"),
        "reviews_per_product",
        "reviews_per_reviewer",
        F.lit(engine).alias("engine"),
    )


def merge_profiles(*profiles: DataFrame) -> DataFrame:
    """Bag union of metric tables, matched by column name, duplicates kept."""
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def format_profiles(profiles: DataFrame) -> DataFrame:
    """Shares as truncated whole percents; counts and ratios unchanged."""
    return profiles.select(
        "dataset_name",
        *[percent_label(s).alias(s) for s in SHARES],
        F.col("number_of_reviews").cast("long").alias("number_of_reviews"),
        "reviews_per_product",
        "reviews_per_reviewer",
    )


def rank_datasets(profiles: DataFrame) -> DataFrame:
    """Profiles by descending size, then name and engine; rank is the position."""
    order = [F.col("number_of_reviews").desc(), F.col("dataset_name").asc(), F.col("engine").asc()]
    ranked = global_positions(profiles.select("dataset_name", "number_of_reviews", "engine"), order, "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "dataset_name", "number_of_reviews", "engine")


def comparison_matrix(profiles: DataFrame) -> DataFrame:
    """Formatted profiles ranked by corpus size, then name, then density."""
    formatted = format_profiles(profiles)
    order = [
        F.col("number_of_reviews").desc(),
        F.col("dataset_name").asc(),
        F.col("reviews_per_product").asc(),
    ]
    ranked = global_positions(formatted, order, "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), *formatted.columns)


def approx_corpus_cardinalities(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact review count and HyperLogLog++ estimates of distinct reviewers and
    products per department; ``rsd`` is the target relative standard deviation."""
    n = F.count(F.lit(1))
    est_products = F.approx_count_distinct("asin", rsd).cast("double")
    return (
        with_department(reviews)
        .groupBy("dataset_name")
        .agg(
            n.alias("n_reviews"),
            F.approx_count_distinct("reviewerID", rsd).cast("double").alias("est_reviewers"),
            est_products.alias("est_products"),
        )
        .withColumn("est_reviews_per_product", F.try_divide(F.col("n_reviews"), F.col("est_products")))
    )


def approx_review_length_quantiles(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of body length in words."""
    q = F.percentile_approx(F.size(tokens("reviewText")), [0.5, 0.9, 0.99], accuracy)
    return (
        with_department(reviews)
        .groupBy("dataset_name")
        .agg(q.alias("q"))
        .select(
            "dataset_name",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


DEPARTMENT_SQL = "replace(regexp_extract(source_file, '^reviews_(.*?)_5\\.', 1), '_', ' ')"

_SHARES_SQL = ",\n".join(
    f"  count(*) filter (where overall = {k}) / count(*) as share_{k}" for k in STARS
)

DATASET_PROFILE_SQL = f"""
select {DEPARTMENT_SQL} as dataset_name,
{_SHARES_SQL},
  count(*) as n_reviews,
  count(*) / nullif(count(distinct asin), 0) as reviews_per_product,
  count(*) / nullif(count(distinct reviewerID), 0) as reviews_per_reviewer
from reviews group by 1
"""

RATING_SHARES_SQL = f"""
select {DEPARTMENT_SQL} as dataset_name,
{_SHARES_SQL}
from reviews group by 1
"""

REVIEWS_PER_PRODUCT_SQL = f"""
select {DEPARTMENT_SQL} as dataset_name, count(*) / nullif(count(distinct asin), 0) as reviews_per_product
from reviews group by 1
"""

REVIEWS_PER_REVIEWER_SQL = f"""
select {DEPARTMENT_SQL} as dataset_name,
       count(*) / nullif(count(distinct reviewerID), 0) as reviews_per_reviewer
from reviews group by 1
"""

CORPUS_CARDINALITIES_SQL = """
select (select count(*) from reviews) as n_reviews,
       (select count(distinct asin) from reviews) as n_reviewed_products,
       (select count(distinct reviewerID) from reviews) as n_reviewers,
       (select count(distinct asin) from products) as n_catalog_products
"""

PRODUCT_RATINGS_SQL = """
select asin, count(*) as n_reviews, avg(overall) as mean_rating from reviews
group by asin having count(*) > 25
"""

BEST_AND_WORST_PRODUCTS_SQL = """
with e as (select asin, count(*) as n_reviews, avg(overall) as mean_rating from reviews
           group by asin having count(*) > 25 and count(overall) > 0)
select * from (select 'best' as side, asin, n_reviews, mean_rating from e
               order by mean_rating desc, asin limit 1)
union all
select * from (select 'worst' as side, asin, n_reviews, mean_rating from e
               order by mean_rating asc, asin limit 1)
"""

_FRESH_SQL = f"""
select {DEPARTMENT_SQL} as dataset_name,
{_SHARES_SQL},
  count(*) as number_of_reviews,
  count(*) / nullif(count(distinct asin), 0) as reviews_per_product,
  count(*) / nullif(count(distinct reviewerID), 0) as reviews_per_reviewer,
  'spark' as engine
from reviews group by 1
"""

MERGE_PROFILES_SQL = f"""
{_FRESH_SQL}
union all by name
select * from saved_profiles
"""

_PERCENT = "cast(floor(100.0 * {c}) as bigint) || '%'"

_FORMATTED = ", ".join(_PERCENT.format(c=s) + f" as {s}" for s in SHARES)

FORMAT_PROFILES_SQL = f"""
select dataset_name, {_FORMATTED}, number_of_reviews, reviews_per_product, reviews_per_reviewer
from saved_profiles
"""

RANK_DATASETS_SQL = """
select row_number() over (order by number_of_reviews desc, dataset_name, engine) as rank,
       dataset_name, number_of_reviews, engine
from saved_profiles
"""

PROFILE_COMPARISON_MATRIX_SQL = f"""
with p as ({_FRESH_SQL} union all by name select * from saved_profiles)
select row_number() over (order by number_of_reviews desc, dataset_name, reviews_per_product) as rank,
       dataset_name, {_FORMATTED}, number_of_reviews, reviews_per_product, reviews_per_reviewer
from p
"""

CORPUS_PROFILE_REPORT_SQL = f"""
with p as ({_FRESH_SQL})
select dataset_name, {_FORMATTED}, number_of_reviews, reviews_per_product, reviews_per_reviewer
from p
"""
