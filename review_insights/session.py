"""A Spark session configured for these jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]", shuffle_partitions: int | None = None, app_name: str = "review-insights"
) -> SparkSession:
    """Session with adaptive execution, UTC time and the web UI off.

    Arrow batches are kept small, since pages and review bodies can be long. Stream
    state lies in RocksDB, outside the heap.

    On a cluster, pass the cluster's master and a shuffle partition count sized
    so each partition holds roughly 100-200 MB of shuffle data.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
