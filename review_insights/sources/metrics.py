"""Saved corpus metrics as CSV files with a header.

Shares of stars stand under ``share_1`` to ``share_5``, or under the short names ``1`` to ``5``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from review_insights.schemas import FORMATTED_PROFILE, PROFILE

#: Share columns and their short names.
SHORT_NAMES = {f"share_{k}": str(k) for k in range(1, 6)}
#: Keeps blanks around names, and quotes and backslashes in them, as they are.
_AS_WRITTEN = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_profiles(profiles: DataFrame, path: str, short_names: bool = False) -> None:
    """Write a metrics table as CSV with a header (one file per task)."""
    if short_names:
        profiles = profiles.withColumnsRenamed(SHORT_NAMES)
    profiles.write.options(**_AS_WRITTEN).csv(path)


def read_profiles(spark: SparkSession, path: str, formatted: bool = False) -> DataFrame:
    """Read saved metrics with their fixed types, under either header: raw shares
    as doubles, or formatted shares as text. All files in ``path`` share one header."""
    schema = FORMATTED_PROFILE if formatted else PROFILE
    saved = spark.read.options(**_AS_WRITTEN).csv(path)
    saved = saved.withColumnsRenamed({short: name for name, short in SHORT_NAMES.items()})
    return saved.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
