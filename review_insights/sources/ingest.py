"""Loading raw department files: JSON review lines and Python-style meta lines.

Lines are parsed with fixed schemas (no inference). A review line is kept only
when it is a JSON object whose ``overall`` is a JSON number; every other
non-blank review line goes to a quarantine table with its id, file and text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from review_insights.functions import dataset_name
from review_insights.schemas import RAW_PRODUCT, RAW_REVIEW
from review_insights.sources.tables import table_path

CORRUPT = "_corrupt"

_REVIEW_LINE = T.StructType(RAW_REVIEW.fields + [T.StructField(CORRUPT, T.StringType())])
_OVERALL_ONLY = T.StructType([T.StructField("overall", T.DoubleType()), T.StructField(CORRUPT, T.StringType())])
_INSIDE = T.StructType(
    [T.StructField("x", T.StructType([T.StructField("overall", T.DoubleType())])), T.StructField(CORRUPT, T.StringType())]
)
_META_LINE = T.StructType(RAW_PRODUCT.fields + [T.StructField(CORRUPT, T.StringType())])
_PERMISSIVE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
_STRICT = _PERMISSIVE | {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

INGESTED_REVIEW = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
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


def _blank(line):
    return F.coalesce(F.trim(F.regexp_replace(line, r"(?U)\s", " ")) == "", F.lit(True))


def review_lines(feed: DataFrame) -> DataFrame:
    """Non-blank lines of review files, each with its parse and a validity flag."""
    lines = feed.where(F.col("file_name").startswith("reviews_") & ~_blank(F.col("line")))
    parsed = lines.select(
        "*",
        F.from_json("line", _REVIEW_LINE, _STRICT).alias("j"),
        F.from_json("line", _OVERALL_ONLY, _STRICT).alias("o"),
        # The parser stops behind the first object. Whatever follows it is an error in an array or in another
        # object; a bracket that closes the one doesn't close the other.
        F.from_json(F.concat(F.lit("["), "line", F.lit("]")), T.ArrayType(_OVERALL_ONLY), _STRICT).alias("alone"),
        F.from_json(F.concat(F.lit('{"x":'), "line", F.lit("}")), _INSIDE, _STRICT).alias("inside"),
    )
    ok = (
        F.col("o").isNotNull()
        & F.col(f"o.{CORRUPT}").isNull()
        & F.col("o.overall").isNotNull()
        & F.json_object_keys("line").isNotNull()
        & (F.size("alone") == 1)
        & F.col("alone")[0]["overall"].isNotNull()
        & F.col(f"inside.{CORRUPT}").isNull()
        & F.col("inside.x.overall").isNotNull()
    )
    return parsed.withColumn("ok", F.coalesce(ok, F.lit(False)))


def parse_review_lines(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(reviews, quarantine) from raw lines: typed canonical review rows, and
    the bad review lines as (line_id, file_name, line)."""
    lines = review_lines(feed)
    good = lines.where("ok").select(
        "line_id",
        dataset_name("file_name").alias("dataset"),
        F.col("j.reviewerID").alias("reviewer_id"),
        F.col("j.asin").alias("asin"),
        F.col("o.overall").alias("rating"),
        F.try_element_at("j.helpful", F.lit(1)).alias("helpful_up"),
        F.try_element_at("j.helpful", F.lit(2)).alias("helpful_total"),
        F.col("j.summary").alias("summary"),
        F.col("j.reviewText").alias("review_text"),
        F.col("j.reviewerName").alias("reviewer_name"),
        F.timestamp_seconds("j.unixReviewTime").alias("review_ts"),
        F.col("j.reviewTime").alias("review_date_text"),
    )
    bad = lines.where(~F.col("ok")).select("line_id", "file_name", "line")
    return good, bad


def meta_lines(feed: DataFrame) -> DataFrame:
    """Non-blank lines of product files, single-quoted literals, each with its parse and a validity flag."""
    lines = feed.where(F.col("file_name").startswith("meta_") & ~_blank(F.col("line")))
    options = dict(_PERMISSIVE, allowSingleQuotes="true")
    parsed = lines.select("*", F.from_json("line", _META_LINE, options).alias("m"))
    ok = F.col("m").isNotNull() & F.col(f"m.{CORRUPT}").isNull() & F.col("m.asin").isNotNull()
    return parsed.withColumn("ok", F.coalesce(ok, F.lit(False)))


def parse_meta_lines(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(products, quarantine) from meta lines written as single-quoted literals."""
    lines = meta_lines(feed)
    products = lines.where("ok").select(
        "line_id",
        F.col("m.asin").alias("asin"),
        F.col("m.title").alias("title"),
        F.col("m.price").alias("price"),
        F.col("m.categories").alias("categories"),
        F.col("m.related").alias("related"),
        F.col("file_name").alias("source_file"),
    )
    return products, lines.where(~F.col("ok")).select("line_id", "file_name", "line")


def department_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, line) of department files, gzip or plain, read in one scan.

    A large department may be a folder of files; then the folder has the name.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    name = F.regexp_extract(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), r".*\b((?:reviews|meta)_[^/]*)", 1)
    return lines.select(name.alias("file_name"), F.col("value").alias("line"))


def stored_reviews(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(reviews, unreadable): review lines in the form of the stored table, and bad ones with their file and text."""
    parsed = review_lines(lines)
    columns = [F.col("o.overall") if f == "overall" else F.col(f"j.{f}") for f in RAW_REVIEW.fieldNames()]
    good = parsed.where("ok").select(*columns, F.col("file_name").alias("source_file"))
    return good, parsed.where(~F.col("ok")).select("file_name", "line")


def stored_products(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(products, unreadable): the same for product lines."""
    parsed = meta_lines(lines)
    good = parsed.where("ok").select(*[f"m.{f}" for f in RAW_PRODUCT.fieldNames()], F.col("file_name").alias("source_file"))
    return good, parsed.where(~F.col("ok")).select("file_name", "line")


def load_department_files(spark: SparkSession, folder: str, corpus_dir: str) -> None:
    """Turn a folder of department files into a corpus that every job can read.

    ``reviews_*`` and ``meta_*`` files become the tables ``reviews`` and ``products`` in
    ``corpus_dir``. Lines that can't be read go to its table ``quarantine``, with the name of their file.
    """
    lines = department_lines(spark, folder)
    reviews, bad_reviews = stored_reviews(lines)
    products, bad_products = stored_products(lines)
    reviews.write.parquet(table_path(corpus_dir, "reviews"))
    products.write.parquet(table_path(corpus_dir, "products"))
    bad_reviews.unionByName(bad_products).write.parquet(table_path(corpus_dir, "quarantine"))


def ingest_raw_feed(feed: DataFrame, out_dir: str) -> DataFrame:
    """Parse a raw feed and write ``reviews`` (partitioned by dataset),
    ``quarantine`` and ``products`` under ``out_dir``; returns the stored reviews."""
    spark = feed.sparkSession
    reviews, bad_reviews = parse_review_lines(feed)
    products, bad_meta = parse_meta_lines(feed)
    reviews.write.partitionBy("dataset").parquet(f"{out_dir}/reviews")
    bad_reviews.write.parquet(f"{out_dir}/quarantine")
    bad_meta.write.parquet(f"{out_dir}/meta_quarantine")
    products.write.parquet(f"{out_dir}/products")
    stored = spark.read.schema(INGESTED_REVIEW).parquet(f"{out_dir}/reviews")
    return stored.select(*INGESTED_REVIEW.fieldNames())
