"""SimHash near-duplicate groups by pigeonhole blocks.

Each text becomes a 64-bit fingerprint over its word shingles. Two fingerprints that differ in at
most ``max_bits`` bits agree on ``equal`` of ``blocks`` bit blocks whenever
``blocks - equal >= max_bits``, so a join on each choice of ``equal`` blocks finds every such pair;
the Hamming distance then decides. Work is done on distinct fingerprints, so exact copies cost
one row however many there are.

A bucket that many distinct fingerprints share is not compared pair by pair in one go: its
members are dealt again on finer blocks that fix most bits, which bounds every group by the number
of values that the free bits can take. Buckets emit the edges of a spanning forest, never all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm.text import per_text, words_of
from waymark.operators.components import connected_components
from waymark.session import stage
from waymark.sources.landing import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Distinct fingerprints in one bucket above which its members are dealt again on finer blocks.
HOT_BUCKET = 2000
COARSE = (6, 3)  # blocks, of which equal
FINE = (10, 7)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of one text; zero for a text without words."""
    import xxhash

    words = words_of(text)
    if not words:
        return 0
    digest, joined, n = xxhash.xxh64_intdigest, b" ".join(words), len(words)
    if n <= shingle_words:
        hashes = [digest(joined, HASH_SEED)]
    else:
        starts = np.zeros(n + 1, np.int64)
        np.cumsum(np.fromiter(map(len, words), np.int64, n) + 1, out=starts[1:])
        first, last = starts[: n - shingle_words + 1].tolist(), (starts[shingle_words:] - 1).tolist()
        hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(first, last)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounded memory on very long texts
        block = np.array(hashes[at : at + (1 << 16)], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(shingle_words: int = SHINGLE_WORDS):
    """A column function from text to its fingerprint as a signed 64-bit integer."""
    return per_text(lambda t: (fingerprint(t, shingle_words) + (1 << 63)) % (1 << 64) - (1 << 63), "long", "int64")


def block_masks(blocks: int, equal: int) -> list[int]:
    """Signed 64-bit masks that keep ``equal`` of ``blocks`` near-even bit blocks, one per choice."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (sum(c) for c in combinations(parts, equal))]


def forest(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Edges that join all ``values`` (distinct, unsigned) linked at ``max_bits`` differing bits or fewer.

    A breadth-first walk compares each reached value once with those not reached yet.
    """
    edges, left = [], np.sort(values)
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            near = np.bitwise_count(left ^ queue[-1]) <= max_bits
            at = queue.pop()
            if near.any():
                edges += [(int(at), int(v)) for v in left[near]]
                queue += list(left[near])
                left = left[~near]
    return edges


def _buckets(prints: DataFrame, masks: list[int]) -> DataFrame:
    """One row per fingerprint and mask: the mask's number and the bits it keeps."""
    keys = F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])
    return prints.select("fp", F.posexplode(keys).alias("mask", "kept"))


def _edges(buckets: DataFrame, max_bits: int) -> DataFrame:
    """Spanning edges ``a, b`` within every bucket of two or more fingerprints."""

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def linked(groups: pd.Series) -> pd.Series:
        found = []
        for g in groups:
            pairs = np.array(forest(np.asarray(g, np.int64).view(np.uint64), max_bits), np.uint64).reshape(-1, 2)
            found.append([{"a": a, "b": b} for a, b in pairs.view(np.int64).tolist()])
        return pd.Series(found)

    groups = buckets.groupBy("mask", "kept").agg(F.collect_list("fp").alias("fps")).filter(F.size("fps") > 1)
    return groups.select(F.explode(linked("fps")).alias("e")).select("e.a", "e.b").distinct()


def links(prints: DataFrame, max_bits: int = MAX_BITS, hot_bucket: int = HOT_BUCKET) -> DataFrame:
    """Edges ``a, b`` that connect every two of the distinct ``fp`` linked directly or through others."""
    for blocks, equal in (COARSE, FINE):
        if blocks - equal < max_bits:
            raise ValueError(f"blocks find at most {blocks - equal} differing bits")
    coarse = _buckets(prints, block_masks(*COARSE))
    hot = coarse.groupBy("mask", "kept").count().filter(F.col("count") > hot_bucket).select("mask", "kept")
    crowded = coarse.join(hot, ["mask", "kept"], "left_semi").select("fp").distinct()
    cold = coarse.join(hot, ["mask", "kept"], "left_anti")
    return _edges(cold, max_bits).union(_edges(_buckets(crowded, block_masks(*FINE)), max_bits))


def near_duplicates(
    spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id, group_print``.

    ``component_id`` is the smallest ``doc_id`` reachable over links between fingerprints, and
    ``group_print`` the smallest fingerprint of the group. Null and blank texts share fingerprint zero
    and are linked like any other. Repeated rows stay repeated. Rows without ``doc_id`` are linked, but
    cannot name a group: where a group has no id at all, ``component_id`` is null. Columns beside
    ``doc_id`` and ``text`` are not read.
    """
    ship_package(spark)
    marked = stage(spark, docs.select("doc_id", fingerprints(shingle_words)("text").alias("fp")), "simhash")
    prints = stage(spark, marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "prints")
    roots = connected_components(spark, links(prints.select("fp"), max_bits))
    grouped = prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp")
    )
    names = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "root").select("fp", "component_id", F.col("root").alias("group_print"))
    return marked.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "group_print"
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest ``doc_id``.

    Columns stay as they are. Of repeated rows with that id one stays. Rows without ``doc_id``
    cannot be told apart from each other, so they all stay.
    """
    groups = near_duplicates(spark, docs.select("doc_id", "text"), **settings)
    kept = groups.filter(F.col("doc_id") == F.col("component_id")).select("doc_id")
    chosen = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return chosen.unionByName(docs.filter(F.col("doc_id").isNull()))
