"""Catalog operators: complete products, leaf categories and category peers.

Reviews are first counted per product (a partial aggregate) and only those
counts meet the catalog, so one very popular product never sends its raw rows
through a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from review_insights.functions import leaf_category
from review_insights.operators.ordering import global_positions
from review_insights.operators.splits import DEFAULT_BLOCK_SIZE, in_blocks
from review_insights.operators.trust import requested_products


def is_complete():
    return F.col("categories").isNotNull() & F.col("related").isNotNull()


def complete_products(products: DataFrame) -> DataFrame:
    """Products rows that have both category paths and linked products."""
    return products.where(is_complete()).select(
        "asin", "title", "price", "brand", "categories", "source_file"
    )


def product_details(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Linked products and category paths of the requested products, one row each."""
    rows = products.join(requested_products(requests), "asin", "left_semi")
    picked = rows.groupBy("asin").agg(
        F.min_by(F.struct("title", "categories", "related"), F.col("source_file")).alias("p")
    )
    return picked.select(
        "asin",
        F.col("p.title").alias("title"),
        F.col("p.categories").alias("categories"),
        F.col("p.related.also_bought").alias("also_bought"),
        F.col("p.related.also_viewed").alias("also_viewed"),
        F.col("p.related.bought_together").alias("bought_together"),
    )


def product_categories(products: DataFrame, category: str | None = None) -> DataFrame:
    """Leaf category (last item of the first path) of each distinct product;
    with ``category``, only the members of that leaf."""
    leaves = products.groupBy("asin").agg(F.min(leaf_category("categories")).alias("category"))
    return leaves if category is None else leaves.where(F.col("category") == category)


def complete_leaves(products: DataFrame) -> DataFrame:
    """Leaf of each distinct complete product (null leaf kept)."""
    return (
        products.where(is_complete())
        .groupBy("asin")
        .agg(F.min(leaf_category("categories")).alias("category"))
    )


def reviewed_asins(reviews: DataFrame) -> DataFrame:
    return reviews.select("asin").distinct()


def reviewed_products(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every reviews row paired with every complete products row of its product."""
    complete = products.where(is_complete()).select("asin", "title", "categories", "source_file")
    return reviews.select("asin", "reviewerID", "overall", "summary").join(complete, "asin", "inner")


def category_review_counts(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews per non-null leaf category; equal leaf names merge."""
    per_product = reviews.groupBy("asin").agg(F.count(F.lit(1)).alias("n"))
    leaves = product_categories(products).where(F.col("category").isNotNull())
    return (
        per_product.join(leaves, "asin", "inner")
        .groupBy("category")
        .agg(F.sum("n").cast("long").alias("n_reviews"))
    )


def category_rating_profile(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per leaf: products, reviews, mean rating and share of one- and two-star
    ratings among rated reviews, over complete products."""
    per_product = reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("overall").alias("n_rated"),
        F.sum("overall").alias("sum_rating"),
        F.count_if(F.col("overall").isin(1.0, 2.0)).alias("n_dislike"),
    )
    leaves = complete_leaves(products).where(F.col("category").isNotNull())
    agg = (
        per_product.join(leaves, "asin", "inner")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("n_products"),
            F.sum("n").cast("long").alias("n_reviews"),
            F.sum("n_rated").alias("n_rated"),
            F.sum("sum_rating").alias("sum_rating"),
            F.sum("n_dislike").alias("n_dislike"),
        )
    )
    return agg.select(
        "category",
        "n_products",
        "n_reviews",
        F.try_divide(F.col("sum_rating"), F.col("n_rated")).alias("mean_rating"),
        F.try_divide(F.col("n_dislike"), F.col("n_rated")).cast("double").alias("dislike_share"),
    )


def reviewed_catalog(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Catalog products with at least one review, with their leaf category."""
    return product_categories(products).join(reviewed_asins(reviews), "asin", "left_semi")


def category_peers(
    reviews: DataFrame, products: DataFrame, requests: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """For each requested complete product with a leaf, the complete reviewed
    products of the same leaf, itself included when reviewed."""
    complete = products.where(is_complete()).withColumn("category", leaf_category("categories"))
    leaves = complete.groupBy("asin").agg(F.min("category").alias("category"))
    requested = leaves.join(requested_products(requests), "asin", "left_semi").where(
        F.col("category").isNotNull()
    )
    peers = (
        complete.where(F.col("category").isNotNull())
        .join(reviewed_asins(reviews), "asin", "left_semi")
        .select(F.col("asin").alias("peer_asin"), F.col("title").alias("peer_title"), "category")
        .distinct()
    )
    left, right, keys = in_blocks(requested, peers, "category", ["asin"], ["peer_asin", "peer_title"], block_size)
    return left.join(right, keys).select("asin", "peer_asin", "peer_title")


def catalog_by_category(products: DataFrame, n: int | None = None) -> DataFrame:
    """Distinct (product, leaf) ordered by leaf (nulls last), then product code;
    ``position`` is 1-based. ``n`` keeps only the first n positions."""
    pairs = products.select("asin", leaf_category("categories").alias("category")).distinct()
    order = [F.col("category").asc_nulls_last(), F.col("asin").asc()]
    if n is not None:
        top = pairs.orderBy(*order).limit(n)
        # The window sees at most n rows: the limit is planned first.
        return top.select(
            F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"), "asin", "category"
        )
    return global_positions(pairs, order, "position").select("position", "asin", "category")


LEAF_SQL = "case when len(categories[1]) > 0 then categories[1][-1] end"

COMPLETE_PRODUCTS_SQL = """
select asin, title, price, brand, categories, source_file from products
where categories is not null and related is not null
"""

PRODUCT_DETAILS_SQL = """
select asin, min(title) as title, min(categories) as categories,
       min(related.also_bought) as also_bought, min(related.also_viewed) as also_viewed,
       min(related.bought_together) as bought_together
from products where asin in (select asin from complaint_requests) group by asin
"""

PRODUCT_CATEGORIES_SQL = f"""
select asin, min({LEAF_SQL}) as category from products group by asin
"""

REVIEWED_PRODUCTS_SQL = """
select r.asin, r.reviewerID, r.overall, r.summary, p.title, p.categories, p.source_file
from reviews r join products p on r.asin = p.asin
where p.categories is not null and p.related is not null
"""

CATEGORY_REVIEW_COUNTS_SQL = f"""
with leaf as (select asin, min({LEAF_SQL}) as category from products group by asin)
select category, count(*) as n_reviews from reviews join leaf using (asin)
where category is not null group by category
"""

CATEGORY_RATING_PROFILE_SQL = f"""
with leaf as (select asin, min({LEAF_SQL}) as category from products
              where categories is not null and related is not null group by asin)
select category, count(distinct asin) as n_products, count(*) as n_reviews,
       avg(overall) as mean_rating,
       count(*) filter (where overall in (1, 2)) / nullif(count(overall), 0) as dislike_share
from reviews join leaf using (asin) where category is not null group by category
"""

REVIEWED_CATALOG_SQL = f"""
select asin, min({LEAF_SQL}) as category from products
where asin in (select asin from reviews) group by asin
"""

CATEGORY_PEERS_SQL = f"""
with c as (select asin, title, {LEAF_SQL} as category from products
           where categories is not null and related is not null),
req as (select asin, min(category) as category from c
        where asin in (select asin from complaint_requests) group by asin having min(category) is not null),
peers as (select distinct asin as peer_asin, title as peer_title, category from c
          where category is not null and asin in (select asin from reviews))
select req.asin, peers.peer_asin, peers.peer_title from req join peers using (category)
"""

CATALOG_BY_CATEGORY_SQL = f"""
with p as (select distinct asin, {LEAF_SQL} as category from products)
select row_number() over (order by category asc nulls last, asin) as position, asin, category from p
"""
