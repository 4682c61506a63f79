"""Jobs ``(spark, root) -> DataFrame`` over the text tables of a folder, with production settings."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm import (
    alignment,
    decontamination,
    language_id,
    language_model,
    mixing,
    neighbours,
    pii,
    records,
    sharding,
    simhash,
    token_counts,
    toxicity,
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, and whether it was held out from learning."""
    return toxicity.score_documents(spark, table(spark, root, "documents"), table(spark, root, "labels"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of each document by 3-word SimHash within 3 bits."""
    return simhash.near_duplicates(spark, table(spark, root, "documents")).drop("group_print")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The documents that contain test items, with the items."""
    return decontamination.contaminated(spark, table(spark, root, "documents"), table(spark, root, "benchmark"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    return mixing.mixture(spark, table(spark, root, "documents"))


def token_records(spark: SparkSession, root: str) -> DataFrame:
    """Every document as token ids in binary records, as read back from the files."""
    return records.round_trip(spark, table(spark, root, "documents"), tokenizer("word_bpe_49k.json"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document."""
    return language_id.identify(spark, table(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens each document has, and whether that exceeds a context of 1,024."""
    return token_counts.token_counts(spark, table(spark, root, "documents"), tokenizer("byte_bpe_50k.json"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector."""
    return neighbours.search(spark, table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def surrogate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced.

    ``PII_KEY`` holds the secret key. Without it each run draws a new one, and its surrogates match no other run's.
    """
    return pii.pseudonymise(spark, table(spark, root, "documents"), os.environ.get("PII_KEY") or secrets.token_hex(16))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is under a hidden Markov model of the other documents."""
    return language_model.score_texts(spark, table(spark, root, "documents"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common its links are in the corpus."""
    docs = table(spark, root, "documents")
    return alignment.alignment_digest(spark, docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its shard of sixteen nearly equal in bytes, and its slot there."""
    placed = sharding.shard_documents(spark, table(spark, root, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
