"""Products, reviews and ratings at every level of the category tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_nodes(products: DataFrame) -> DataFrame:
    """Each product with every node, a beginning of a category path, that any of its paths passes through."""
    paths = products.select("asin", F.explode("categories").alias("p")).where(F.size("p") > 0).distinct()
    beginnings = F.transform(F.sequence(F.lit(1), F.size("p")), lambda k: F.slice("p", 1, k))
    return paths.select("asin", F.explode(beginnings).alias("path")).distinct()


def category_tree_report(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per node: its products, their reviews and mean rating.

    Reviews are counted per product first, so a popular product adds one row to each of its nodes.
    """
    rated = reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("n"), F.count("overall").alias("rated"), F.sum("overall").alias("stars")
    )
    return (
        product_nodes(products)
        .join(rated, "asin", "left")
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("n_products"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_reviews"),
            F.try_divide(F.sum("stars"), F.sum("rated")).alias("mean_rating"),
        )
    )


CATEGORY_TREE_REPORT_SQL = """
with p as (select distinct asin, unnest(categories) as path from products),
n as (select distinct asin, unnest(list_transform(range(1, len(path) + 1), lambda k: path[1:k])) as path from p),
r as (select asin, count(*) as n, count(overall) as rated, sum(overall) as stars from reviews group by asin)
select path, count(*) as n_products, coalesce(sum(n), 0) as n_reviews, sum(stars) / sum(rated) as mean_rating
from n left join r using (asin) group by path
"""
