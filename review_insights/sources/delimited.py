"""Pipe-delimited export of the nine raw review fields, and its typed reader.

The export is meant for bulk loaders: a header row, ``|`` between fields and
RFC 4180 quoting, so text with quotes and line breaks survives. ``|`` and NUL
inside text become ``?`` first. An empty string is written quoted and a null
unquoted, so the two stay apart when read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from review_insights.functions import sanitize
from review_insights.schemas import RAW_REVIEW, RAW_REVIEW_FIELDS

CSV_OPTIONS = {
    "sep": "|",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

_TEXT_SCHEMA = T.StructType(
    [T.StructField(f.name, T.StringType() if f.name == "helpful" else f.dataType) for f in RAW_REVIEW.fields]
)


def sanitized(reviews: DataFrame, enabled: bool = True) -> DataFrame:
    """The nine raw fields with ``|`` and NUL replaced in every text field."""
    cols = []
    for f in RAW_REVIEW.fields:
        c = F.col(f.name)
        if enabled and isinstance(f.dataType, T.StringType):
            c = sanitize(c)
        cols.append(c.alias(f.name))
    return reviews.select(*cols)


def export_delimited(reviews: DataFrame, path: str, sanitize_text: bool = True) -> None:
    """Write the nine raw review fields as pipe-delimited CSV with a header."""
    out = sanitized(reviews, sanitize_text).withColumn("helpful", F.to_json("helpful"))
    out.select(*RAW_REVIEW_FIELDS).write.options(**CSV_OPTIONS).option(
        "quoteAll", "false"
    ).csv(path)


def read_delimited(spark: SparkSession, path: str) -> DataFrame:
    """Typed read of an export; the vote pair goes back to ``array<bigint>``."""
    raw = (
        spark.read.schema(_TEXT_SCHEMA)
        .options(**CSV_OPTIONS)
        # An unquoted empty field is null and a quoted one the empty string.
        # NUL never survives sanitizing, so as the reader's null marker it
        # matches only the unquoted empty fields.
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return raw.withColumn("helpful", F.from_json("helpful", T.ArrayType(T.LongType()))).select(*RAW_REVIEW_FIELDS)
