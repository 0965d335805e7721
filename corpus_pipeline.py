"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes the session, the documents that its predecessor kept, and the folder of the
source tables.  Its result is written as Parquet and read again, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkingest.llm.decontamination import leaked_items
from sparkingest.llm.ngram_join import one_of_each_group
from sparkingest.llm.packing import pack_documents
from sparkingest.llm.personal_data import without_personal_data
from sparkingest.llm.toxicity import TOXIC_FROM, fit_toxicity, training_labels, with_toxicity
from sparkingest.workspace import new_run_dir

#: Rows that go to a Python worker at once. Documents are much longer than the rows that Spark's default is meant for.
ROWS_AT_ONCE = 1000


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity stays under the threshold."""
    model = fit_toxicity(docs, training_labels(spark.read.parquet(f"{tables_dir}/labels.parquet")))
    kept = docs.withColumnRenamed("toxicity", "__toxicity")  # a column of the caller's
    return with_toxicity(kept, model).where(F.col("toxicity") < TOXIC_FROM).drop("toxicity").withColumnRenamed("__toxicity", "toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return one_of_each_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return docs.where(F.size(leaked_items(F.col("text"), benchmark)) == 0)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data and words that reveal it masked."""
    masked = without_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The stage, in a session that hands few documents at once to Python workers."""

    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)
        return stage(spark, docs, tables_dir)

    return run_stage


STAGES = [
    ("toxicity", in_small_batches(drop_toxic)),
    ("near duplicates", in_small_batches(drop_near_duplicates)),
    ("benchmark decontamination", in_small_batches(drop_leaks)),
    ("personal data", in_small_batches(mask_personal_data)),
    ("packing", in_small_batches(pack)),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
