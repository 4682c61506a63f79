"""The corpus pipeline: from raw documents to token records ready for training.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is written as Parquet and read
again as the next stage's ``docs``. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waymark.llm import decontamination, jobs, mixing, records, simhash, toxicity
from waymark.session import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return toxicity.drop_toxic(spark, docs, jobs.table(spark, root, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(spark, docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain test items."""
    return decontamination.drop_contaminated(spark, docs, jobs.table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents by their source's weight; a document may be taken more than once."""
    return mixing.mixed_documents(spark, docs)


def write_token_records(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write token records and return what the files hold."""
    return records.round_trip(spark, docs, jobs.tokenizer("word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_records", write_token_records),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``root``."""
    docs = jobs.table(spark, root, "documents")
    for name, apply in STAGES:
        docs = stage(spark, apply(spark, docs, root), name)
    return docs
