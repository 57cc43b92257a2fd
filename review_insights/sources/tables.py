"""Readers for the stored corpus tables (Parquet, one table per name in a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from review_insights.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema.

    Parquet carries its own schema; giving ours keeps column order and types
    fixed and lets the scan prune columns and push filters down.
    """
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(data_dir, name))


class Corpus:
    """The tables of one corpus folder, read lazily by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
