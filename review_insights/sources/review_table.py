"""The durable review table.

The table is Parquet, partitioned by department and range-clustered by product
code (then time), so a product lookup reads few files and row groups through
min/max statistics. Range clustering, unlike bucketing, can split one very
popular product over several files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from review_insights.functions import dataset_name

REVIEW_TABLE = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("reviewer_id", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("helpful_up", T.LongType()),
        T.StructField("helpful_total", T.LongType()),
        T.StructField("summary", T.StringType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("reviewer_name", T.StringType()),
        T.StructField("review_ts", T.TimestampType()),
        T.StructField("review_date_text", T.StringType()),
    ]
)


def canonical_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews in canonical column names and types."""
    pair = F.col("helpful")
    two = F.size(pair) == 2
    return reviews.select(
        dataset_name("source_file").alias("dataset"),
        F.col("reviewerID").alias("reviewer_id"),
        "asin",
        F.col("overall").alias("rating"),
        F.when(two, pair[0]).alias("helpful_up"),
        F.when(two, pair[1]).alias("helpful_total"),
        "summary",
        F.col("reviewText").alias("review_text"),
        F.col("reviewerName").alias("reviewer_name"),
        F.timestamp_seconds("unixReviewTime").alias("review_ts"),
        F.col("reviewTime").alias("review_date_text"),
    )


def save_review_table(reviews: DataFrame, name: str, path: str) -> DataFrame:
    """Point table ``name`` at a new copy of the canonical reviews stored at ``path``.

    Rows are range-partitioned by (dataset, asin, time) and sorted in that order
    within each file. ``path`` must be new: nothing there is replaced. The copy is written
    first and then the table's definition is switched to it, so a write that fails
    leaves the table as it was. An existing managed table of that name is
    refused rather than dropped, since dropping it would delete its data.
    """
    spark = reviews.sparkSession
    exists = spark.catalog.tableExists(name)
    if exists and spark.catalog.getTable(name).tableType.upper() == "MANAGED":
        raise ValueError(f"{name} is a managed table; choose another name")
    clustered = (
        canonical_reviews(reviews)
        .repartitionByRange("dataset", "asin", "review_ts", "reviewer_id")
        .sortWithinPartitions("dataset", "asin", "review_ts")
    )
    clustered.write.partitionBy("dataset").parquet(path)
    if exists:
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path, "parquet")
    spark.catalog.recoverPartitions(name)
    return spark.table(name).select(*REVIEW_TABLE.fieldNames())


def row_hash(cols: list[str]):
    """A 256-bit hash of a whole row, so that rows are compared without moving their texts."""
    return F.sha2(F.to_json(F.struct(*cols)).cast("binary"), 256)
