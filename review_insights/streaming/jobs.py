"""Structured Streaming jobs over review and raw-feed files as they land.

Every job keeps its checkpoint under ``state_dir``; calling it again with the
same folder resumes where the last run stopped, so no file is counted twice.
Jobs run with the ``availableNow`` trigger: they process everything that has
landed and stop. A scheduler runs them again later.

Aggregates that are updated in place (per reviewer, per product and month) are
upserted through a merge-on-read log: each micro-batch appends the new totals of
the keys it changed under its batch id, and the current table is the newest row
of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from review_insights.functions import helpfulness, utc_month_start
from review_insights.operators import word_index
from review_insights.operators.alternatives import complaint_alternatives
from review_insights.operators.profile import STARS, with_department
from review_insights.schemas import COMPLAINT_REQUESTS, RAW_FEED, REVIEWS
from review_insights.sources.ingest import INGESTED_REVIEW, parse_review_lines
from review_insights.sources.review_table import row_hash
from review_insights.sources.tables import Corpus

BATCH_COL = "_batch"


def file_stream(spark: SparkSession, source: str, schema: T.StructType, **options: str) -> DataFrame:
    """Parquet files as they land in folder ``source``; it may also be a single file.

    ``options`` go to the reader, such as ``maxBytesPerTrigger`` to bound a micro-batch.
    """
    folder, _, name = source.rstrip("/").rpartition("/")
    # As a pattern the last part of the path may name a folder or a file.
    return spark.readStream.schema(schema).options(**options).parquet(f"{folder}/{name[:-1]}[{name[-1]}]")


def review_stream(spark: SparkSession, source: str, **options: str) -> DataFrame:
    """Reviews as their files land."""
    return file_stream(spark, source, REVIEWS, **options)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def upsert_log_writer(log_dir: str):
    """A ``foreachBatch`` function appending each micro-batch under its batch id.

    A micro-batch replayed after a restart appends the same totals again under
    the same id; readers keep one newest row per key, so the repeat changes
    nothing and no earlier file is ever removed.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode("append").partitionBy(
            BATCH_COL
        ).parquet(log_dir)

    return write


def latest_by_key(spark: SparkSession, log_dir: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The current table behind an upsert log: the newest row of every key."""
    log = spark.read.schema(T.StructType(schema.fields + [T.StructField(BATCH_COL, T.LongType())])).parquet(log_dir)
    values = [c for c in schema.fieldNames() if c not in keys]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("v"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


_COUNTS = T.StructType(
    [T.StructField("dataset_name", T.StringType()), T.StructField("n_reviews", T.LongType())]
    + [T.StructField(f"n_{k}", T.LongType()) for k in STARS]
)


def dataset_profile_stream(spark: SparkSession, source_dir: str, state_dir: str) -> DataFrame:
    """Keep each department's profile current as review files arrive.

    Row counts per department and star are a streaming aggregate; distinct
    products and reviewers come from a streaming de-duplication of
    (department, kind, id) written to an exactly-once file sink. Late rows are
    never dropped (no watermark).
    """
    reviews = with_department(review_stream(spark, source_dir))
    counts = reviews.groupBy("dataset_name").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        *[F.count_if(F.col("overall") == float(k)).alias(f"n_{k}") for k in STARS],
    )
    _run(
        counts.writeStream.outputMode("update").foreachBatch(upsert_log_writer(f"{state_dir}/counts")),
        f"{state_dir}/checkpoints/counts",
    )
    keys = (
        reviews.select(
            "dataset_name",
            F.explode(
                F.array(
                    F.struct(F.lit("product").alias("kind"), F.col("asin").alias("id")),
                    F.struct(F.lit("reviewer").alias("kind"), F.col("reviewerID").alias("id")),
                )
            ).alias("k"),
        )
        .select("dataset_name", "k.kind", "k.id")
        .where(F.col("id").isNotNull())
        .dropDuplicates(["dataset_name", "kind", "id"])
    )
    _run(
        keys.writeStream.outputMode("append").format("parquet").option("path", f"{state_dir}/keys"),
        f"{state_dir}/checkpoints/keys",
    )
    totals = latest_by_key(spark, f"{state_dir}/counts", _COUNTS, ["dataset_name"])
    distinct = (
        spark.read.parquet(f"{state_dir}/keys")
        .groupBy("dataset_name")
        .agg(
            F.count_if(F.col("kind") == "product").alias("n_products"),
            F.count_if(F.col("kind") == "reviewer").alias("n_reviewers"),
        )
    )
    n = F.col("n_reviews")
    return totals.join(distinct, "dataset_name", "left").select(
        "dataset_name",
        *[(F.col(f"n_{k}") / n).alias(f"share_{k}") for k in STARS],
        "n_reviews",
        F.try_divide(n, F.col("n_products")).cast("double").alias("reviews_per_product"),
        F.try_divide(n, F.col("n_reviewers")).cast("double").alias("reviews_per_reviewer"),
    )


_TRUST = T.StructType(
    [
        T.StructField("reviewerID", T.StringType()),
        T.StructField("n_reviews", T.LongType()),
        T.StructField("trust", T.DoubleType()),
    ]
)


def reviewer_trust_stream(spark: SparkSession, source_dir: str, state_dir: str) -> DataFrame:
    """Maintain every reviewer's review count and trust (sum of helpfulness),
    upserted into a table keyed by reviewer."""
    reviews = review_stream(spark, source_dir)
    trust = reviews.groupBy("reviewerID").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum(helpfulness("helpful")).alias("trust")
    )
    _run(
        trust.writeStream.outputMode("update").foreachBatch(upsert_log_writer(f"{state_dir}/trust")),
        f"{state_dir}/checkpoints/trust",
    )
    return latest_by_key(spark, f"{state_dir}/trust", _TRUST, ["reviewerID"])


_MONTHLY = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("month", T.TimestampType()),
        T.StructField("n_reviews", T.LongType()),
        T.StructField("n_rated", T.LongType()),
        T.StructField("sum_rating", T.DoubleType()),
    ]
)


def monthly_product_reviews_stream(spark: SparkSession, source_dir: str, state_dir: str) -> DataFrame:
    """Monthly review counts and mean rating per product by review time.

    The month is a calendar window on the review's own time, so a late row
    updates its own month; nothing is dropped for lateness.
    """
    reviews = review_stream(spark, source_dir)
    month = utc_month_start("unixReviewTime").alias("month")
    monthly = reviews.groupBy("asin", month).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count("overall").alias("n_rated"),
        F.sum("overall").alias("sum_rating"),
    )
    _run(
        monthly.writeStream.outputMode("update").foreachBatch(upsert_log_writer(f"{state_dir}/monthly")),
        f"{state_dir}/checkpoints/monthly",
    )
    table = latest_by_key(spark, f"{state_dir}/monthly", _MONTHLY, ["asin", "month"])
    return table.select(
        "asin",
        "month",
        "n_reviews",
        "n_rated",
        F.try_divide(F.col("sum_rating"), F.col("n_rated")).alias("mean_rating"),
    )


def raw_feed_stream(spark: SparkSession, source_dir: str, state_dir: str) -> DataFrame:
    """Ingest raw department files as they land, with the batch load's parsing.

    Good review lines are appended to a table partitioned by dataset and bad
    ones to a quarantine table; both are file sinks, which commit each
    micro-batch exactly once across restarts.
    """
    feed = file_stream(spark, source_dir, RAW_FEED)
    good, bad = parse_review_lines(feed)
    _run(
        good.writeStream.outputMode("append")
        .format("parquet")
        .partitionBy("dataset")
        .option("path", f"{state_dir}/reviews"),
        f"{state_dir}/checkpoints/reviews",
    )
    _run(
        bad.writeStream.outputMode("append").format("parquet").option("path", f"{state_dir}/quarantine"),
        f"{state_dir}/checkpoints/quarantine",
    )
    stored = spark.read.schema(INGESTED_REVIEW).parquet(f"{state_dir}/reviews")
    return stored.select("line_id", "dataset", "reviewer_id", "asin", "rating", "helpful_up", "helpful_total")


_ANSWER = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("candidate_asin", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)
_ANSWERS = T.StructType(
    [T.StructField("request_id", T.LongType()), T.StructField("answers", T.ArrayType(_ANSWER))]
)


def complaint_alternatives_stream(spark: SparkSession, source: str, corpus_dir: str, state_dir: str) -> DataFrame:
    """Answer complaint requests as their files land; returns all answers so far.

    The corpus' reviews are first added to a word index in ``state_dir``, unless it has them. Batches
    are answered from that index and don't read the reviews. A request's
    answers are stored as one row, so a batch repeated after a stop replaces them as a
    whole and never mixes two states of the corpus.
    """
    log, index_dir = f"{state_dir}/answers", f"{state_dir}/word-index"
    word_index.add_reviews(Corpus(spark, corpus_dir).reviews, index_dir)
    write = upsert_log_writer(log)

    def answer(requests: DataFrame, batch_id: int) -> None:
        c = Corpus(requests.sparkSession, corpus_dir)
        index = word_index.read_index(requests.sparkSession, index_dir)
        found = complaint_alternatives(
            index, c.products, c.taste_factors, requests, cohort_of=word_index.indexed_cohort_rows
        )
        answers = F.sort_array(F.collect_list(F.struct(*_ANSWER.fieldNames())))
        write(found.groupBy("request_id").agg(answers.alias("answers")), batch_id)

    requests = file_stream(spark, source, COMPLAINT_REQUESTS)
    _run(requests.writeStream.foreachBatch(answer), f"{state_dir}/checkpoints/answers")
    stored = latest_by_key(spark, log, _ANSWERS, ["request_id"])
    return stored.select("request_id", F.inline("answers")).select("request_id", "candidate_asin", "score", "rank")


def merge_stream(spark: SparkSession, source_dir: str, state_dir: str) -> DataFrame:
    """Merge review files into a stored table of distinct rows as they land; returns the table.

    The stream remembers the hash of each row that it has stored. A row that comes again, a file that is
    delivered again, or a micro-batch that is repeated after a stop adds nothing.
    """
    columns = REVIEWS.fieldNames()
    rows = review_stream(spark, source_dir).withColumn("_row", row_hash(columns)).dropDuplicates(["_row"])
    merged = rows.select(*columns).writeStream.format("parquet").option("path", f"{state_dir}/merged")
    _run(merged, f"{state_dir}/checkpoints/merged")
    return spark.read.schema(REVIEWS).parquet(f"{state_dir}/merged")
