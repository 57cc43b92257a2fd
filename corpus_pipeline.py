"""From raw documents to token files, in five stages.

``STAGES`` lists the stages in order; each takes the session, the documents that the stage
before kept, and the data folder, whose ``labels`` and ``benchmark`` tables some need.
All but the last return documents with their columns as they came.
``run`` applies them to the folder's ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from review_insights.llm import decontaminate, line_quality, mixing, records, simhash
from review_insights.llm.frames import unused_name
from review_insights.workspace import new_folder

LOWEST_QUALITY = 0.3
SHINGLE_WORDS = 3
MOST_DIFFERENT_BITS = 3
#: A source may be read this many times as often as the most common one.
MOST_REPEATS = 1.5
END_OF_TEXT = 2


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the line model, fitted on the folder's labels, finds poor."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = line_quality.fit_on_documents(docs, labels)
    score = unused_name(docs, "score")
    return line_quality.with_quality(docs, model, name=score).where(F.col(score) >= LOWEST_QUALITY).drop(score)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    return simhash.keep_one_of_each_group(docs, shingle_words=SHINGLE_WORDS, radius=MOST_DIFFERENT_BITS)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the benchmark's passages out of texts; drop documents that mostly consist of them."""
    clean = decontaminate.remove_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of rarer sources for a flatter mixture; every document stays at least once."""
    return mixing.mix_sources(docs, most_repeats=MOST_REPEATS).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token ids to record files in a new folder, and return their index."""
    folder = new_folder(spark, "corpus-tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index = records.write_records(docs, folder, tokenizer, END_OF_TEXT)
    return index.withColumn("folder", F.lit(folder))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", cut_benchmark_passages),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of a folder; each stage's result is saved for the next one."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_folder(spark, "corpus-stages")
    for nth, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{nth}")
        docs = spark.read.parquet(f"{folder}/{nth}")
    return docs
