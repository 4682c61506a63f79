"""Exact token counts of a byte-level BPE tokenizer by rank-synchronous array merging.

All new pre-tokens of a batch lie end to end in one array of symbols. Each round finds, for every
pre-token at once, its neighbouring pair of lowest merge rank, merges it wherever it stands, and
closes the gaps. Pre-tokens without a pair to merge leave the array; their symbols are the tokens.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.sources.landing import ship_package

TOKEN_LIMIT = 1024
# The split pattern of byte-level BPE tokenizers.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MOST_KNOWN = 1_000_000  # pre-tokens remembered by a worker; beyond it the memory starts anew
NO_RANK = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(moved)) for b in range(256)]


class MergeCounter:
    """Counts the tokens of texts for one tokenizer file."""

    def __init__(self, path: str):
        import regex

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.size = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.rank = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)[order]
        self.start = np.array([vocab[s] for s in byte_symbols()], np.int64)
        special = [t["content"] for t in spec.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.split = regex.compile(SPLIT)
        self.known: dict[str, int] = {}

    def merge(self, tokens: list[str]) -> np.ndarray:
        """The number of symbols that survive in each pre-token."""
        raw = [t.encode() for t in tokens]
        counts = np.fromiter(map(len, raw), np.int64, len(raw))
        owner = np.repeat(np.arange(len(raw)), counts)
        symbols = self.start[np.frombuffer(b"".join(raw), np.uint8)]
        while len(symbols) > 1:
            key = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            fits = (self.keys[at] == key) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(fits, self.rank[at], NO_RANK), NO_RANK)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            size = np.diff(np.append(first, len(owner)))
            least = np.repeat(np.minimum.reduceat(rank, first), size)
            chosen = (rank == least) & (rank < NO_RANK)
            # In a run such as "aaa" only every second pair can merge, from the left.
            place = np.arange(len(chosen))
            run = place - np.maximum.accumulate(np.where(chosen, -1, place))
            chosen &= run % 2 == 1
            symbols = symbols.copy()
            symbols[chosen] = self.merged[at[chosen[:-1]]]
            stays = ~np.append(False, chosen[:-1])
            counts -= np.bincount(owner[chosen], minlength=len(counts))
            stays &= least < NO_RANK  # settled pre-tokens leave
            symbols, owner = symbols[stays], owner[stays]
        return counts

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text. Special strings in a text are one token each."""
        if len(self.known) > MOST_KNOWN:
            self.known = {}
        docs, extra = [], []
        for text in texts:
            text = text or ""
            parts = self.special.split(text) if self.special else [text]
            extra.append(len(parts) - 1)
            docs.append([t for p in parts for t in self.split.findall(p)])
        new = list({t for doc in docs for t in doc if t not in self.known})
        for i in range(0, len(new), 100_000):
            block = new[i : i + 100_000]
            self.known.update(zip(block, self.merge(block).tolist()))
        return [n + sum(map(self.known.__getitem__, doc)) for n, doc in zip(extra, docs)]


@lru_cache(maxsize=1)
def counter(path: str) -> MergeCounter:
    """One counter for each Python worker."""
    return MergeCounter(path)


def token_counts(spark: SparkSession, docs: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs`` (``doc_id, text``).

    Null texts count as empty. Repeated rows stay repeated; other columns are not read.
    """
    ship_package(spark)

    def count(texts: pd.Series) -> pd.Series:
        found: list[int] = []
        for i in range(0, len(texts), 500):
            found += counter(tokenizer_path).count(texts.iloc[i : i + 500].tolist())
        return pd.Series(found, dtype="int64")

    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.pandas_udf(count, "long")("text").alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
