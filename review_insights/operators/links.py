"""Alternatives that are linked to a product by what people buy and view together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from review_insights.functions import leaf_category
from review_insights.operators.trust import requested_products
from review_insights.workspace import cut_lineage, new_folder


def product_links(products: DataFrame) -> DataFrame:
    """Distinct links (``asin``, ``linked``) from a product to others that have metadata too."""
    lists = [F.coalesce(f"related.{c}", F.array().cast("array<string>")) for c in ("also_bought", "also_viewed", "bought_together")]
    links = products.select("asin", F.explode(F.concat(*lists)).alias("linked")).where("linked <> asin").distinct()
    return links.join(products.select(F.col("asin").alias("linked")).distinct(), "linked", "left_semi")


def linked_alternatives(products: DataFrame, requests: DataFrame, k: int = 10) -> DataFrame:
    """For each product asked about, the ``k`` products of its leaf categories that the fewest links lead to.

    All products asked about search at once, one link further in each turn. A search
    ends when it has found enough or all of the category, so most see only their neighbourhood.
    """
    spark = products.sparkSession
    folder = new_folder(spark, "linked-products")
    links = cut_lineage(product_links(products))
    leaves = products.select("asin", leaf_category("categories").alias("leaf")).where("leaf is not null").distinct()
    leaves = cut_lineage(leaves)
    sizes = leaves.groupBy("leaf").agg((F.count(F.lit(1)) - 1).alias("others"))
    asked = leaves.join(requested_products(requests), "asin", "left_semi")
    wanted = asked.join(sizes, "leaf").groupBy("asin").agg(F.least(F.sum("others"), F.lit(k)).alias("wanted"))
    wanted = cut_lineage(wanted.where("wanted > 0"))

    front = wanted.select("asin", F.col("asin").alias("at"))
    front.write.parquet(f"{folder}/seen/steps=0")
    steps = 0
    while not front.isEmpty():
        steps += 1
        seen = spark.read.parquet(f"{folder}/seen").select("asin", "at")
        ahead = front.join(links.select(F.col("asin").alias("at"), "linked"), "at").select("asin", F.col("linked").alias("at"))
        ahead.distinct().join(seen, ["asin", "at"], "left_anti").write.parquet(f"{folder}/seen/steps={steps}")
        front = spark.read.parquet(f"{folder}/seen/steps={steps}")
        alike = front.join(leaves.withColumnRenamed("asin", "at"), "at").join(leaves, ["asin", "leaf"], "left_semi")
        alike.select("asin", F.col("at").alias("candidate_asin")).distinct().write.parquet(f"{folder}/found/steps={steps}")
        found = spark.read.parquet(f"{folder}/found")
        enough = found.groupBy("asin").count().join(wanted, "asin").where("count >= wanted")
        front = cut_lineage(front.join(enough, "asin", "left_anti"))
    if not steps:
        return front.select("asin", F.col("at").alias("candidate_asin"), F.lit(0).alias("steps"), F.lit(0).alias("rank"))
    order = Window.partitionBy("asin").orderBy("steps", "candidate_asin")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("asin", "candidate_asin", F.col("steps").cast("int").alias("steps"), "rank")


LINKED_ALTERNATIVES_SQL = """
with recursive e as (
  select distinct asin, unnest(list_concat(list_concat(coalesce(related.also_bought, []), coalesce(related.also_viewed, [])),
                                           coalesce(related.bought_together, []))) as linked from products),
leaf as (select distinct asin, case when len(categories[1]) > 0 then categories[1][-1] end as leaf from products),
s as (
  select distinct asin, asin as node, 0 as steps from complaint_requests
  union
  select s.asin, e.linked, s.steps + 1 from s join e on e.asin = s.node where s.steps < 12 and e.linked is not null),
d as (select asin, node, min(steps) as steps from s group by asin, node),
r as (select distinct d.asin, d.node as candidate_asin, d.steps from d join leaf a on a.asin = d.asin
      join leaf b on b.asin = d.node and b.leaf = a.leaf where d.node <> d.asin)
select * from (select *, row_number() over (partition by asin order by steps, candidate_asin) as rank from r)
where rank <= 10
"""
