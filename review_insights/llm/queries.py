"""Ready-made jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from review_insights.llm import (
    articles,
    collocations,
    decontaminate,
    line_quality,
    long_repeats,
    mixing,
    phrases,
    records,
    repeated_lines,
    secrets,
    sharding,
    simhash,
    whitening,
)
from review_insights.workspace import new_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def phrase_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's phrase fingerprint, and how alike it is to an edited form and to the next document."""
    return phrases.compare_with_edits(_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash in hexadecimal and the group of near copies it belongs to."""
    groups = simhash.group_near_duplicates(_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight shards of equal row counts, with its size and checksum."""
    sized = _table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    order = [F.col("doc_id").asc_nulls_first(), F.col("text_crc32"), F.col("size")]
    return sharding.shard_rows(sized, order, shards=8, seed=20240601).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality; a fifth of the labels is held out, told by the ids' checksums."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = line_quality.fit_on_documents(docs, _table(spark, data_dir, "labels").where(~held_out))
    scored = line_quality.with_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a flattened mixture of all sources reads, how often, and in which of its blocks."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("n_tokens"))
    return mixing.mix_sources(docs, tokens=F.col("n_tokens"), most_repeats=4.0)


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words repeat benchmark items, and which items those are."""
    found = decontaminate.find_passages(
        _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark")
    ).select("doc_id", "passages.*")
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that occurred before."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", F.length("text").alias("n_chars"))
    return repeated_lines.remove_repeated_runs(docs).withColumn("n_removed", F.col("n_chars") - F.length("text"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = articles.extract_articles(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_records(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to record files, and report on what the files hold.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; by default the environment
    variable TOKENIZER_DIR names it.
    """
    folder = new_folder(spark, "token-records")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    records.write_records(_table(spark, data_dir, "documents"), folder, tokenizer, end_id=2)
    return records.read_records(spark, folder).select(
        F.col("doc_id").cast("long").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def documents_without_long_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document strings of 200 bytes cover that occur elsewhere, and a checksum of the rest."""
    found = long_repeats.with_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"), length=200)
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("repeats", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"]).alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(long_repeats.without_bytes("text", "repeats"), 256).alias("kept_sha256"),
    )


def collocations_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two thousand phrases of each language whose words belong together most."""
    return collocations.mine_phrases(_table(spark, data_dir, "documents").select("text", "lang"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector's places on the four strongest components of all distinct ones, in steps of 1/256."""
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256))
    vectors = _table(spark, data_dir, "embeddings").where(whitening.usable("embedding")).select("vec_id", steps.alias("x"))
    fitted, error = whitening.fit_whitening(vectors, "x", components=4)
    count, sums = F.lit(fitted.count), F.array(*[F.lit(int(s)) for s in fitted.sums]).cast("array<bigint>")
    apart = F.zip_with("x", sums, lambda x, s: count * F.coalesce(x, F.lit(0)) - s)
    shares = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances]).cast("array<double>")
    placed = vectors.select(
        "vec_id",
        F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: total + d * d).alias("deviation"),
        F.posexplode(fitted.whitened("x")).alias("place", "whitened"),
    )
    return placed.select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        count.cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
