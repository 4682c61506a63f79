"""Stretches of a text that repeat with a fixed period, such as a line pasted ten times in a row.

A run is a longest possible stretch of words in which words ``period`` apart are equal, for its smallest period. It
counts if it has at least ``MIN_WORDS`` words and ``MIN_TURNS`` periods.

Periods are searched in classes from ``low`` to below ``2 * low``. A run of such a period overlaps itself, moved by
one period, in at least ``3 * low`` words. So the k-grams of that length are indexed, and each pair of
neighbouring occurrences in one text is a seed. (Between them no shorter period can hide: two
periods that overlap this much would both be multiples of a smaller one.) A seed is extended both ways along its
diagonal, which is all pairs of words its lag apart. For each lag a table holds how far extensions have come, and
seeds before that place are skipped.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.sources.landing import ship_package

MIN_WORDS = 6
MIN_TURNS = 4
BLOCK_CHARS = 1 << 21  # short texts are searched together, in blocks of about this size
RUN = "struct<start: long, length: long, period: long>"
FOUND = f"struct<n_words: long, runs: array<{RUN}>, strongest: {RUN}, collapsed: string>"


def repeated(keys: np.ndarray) -> np.ndarray:
    """A name from 1 for each key that occurs more than once, and 0 for the others."""
    _, name, count = np.unique(keys, return_inverse=True, return_counts=True)
    return np.where(count > 1, np.arange(1, len(count) + 1), 0)[name]


class GramIndex:
    """Names of word k-grams. Grams that occur once have the name 0 and take no further part."""

    def __init__(self, words: np.ndarray):
        self.names, self.length = repeated(words), 1

    def _pairs(self, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Places whose gram and the one ``distance`` on are both repeated, with a key for the two."""
        a, b = self.names[: max(0, len(self.names) - distance)], self.names[distance:]
        at = np.flatnonzero((a > 0) & (b > 0))
        return at, a[at] * (len(self.names) + 1) + b[at]

    def grow(self, length: int) -> None:
        """Double the length of the named grams while it stays within ``length``."""
        while self.length * 2 <= length:
            at, keys = self._pairs(self.length)
            self.names = np.zeros(len(self.names), np.int64)
            self.names[at] = repeated(keys)
            self.length *= 2

    def neighbours(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Each place whose gram of ``length`` words occurs again, and the distance to its next occurrence."""
        self.grow(length)
        at, keys = self._pairs(length - self.length)
        order = np.argsort(keys, kind="stable")
        at, keys = at[order], keys[order]
        same = keys[1:] == keys[:-1]
        return at[:-1][same], np.diff(at)[same]


def reach(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on, going by ``step`` (1 or -1), equal the word ``lag`` later."""
    done, size = 0, 64
    while True:
        if step > 0:
            a = words[at + done : at + done + size]
            b = words[at + done + lag : at + done + lag + size]
            a = a[: len(b)]
        else:
            low = max(0, at + 1 - done - size)
            a, b = words[low : at + 1 - done][::-1], words[low + lag : at + 1 - done + lag][::-1]
        differ = np.flatnonzero(a != b)
        if len(differ):
            return done + int(differ[0])
        done += len(a)
        if len(a) < size:
            return done
        size *= 2


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` in an array of word numbers, in texts of at most ``longest`` words."""
    index, runs, low = GramIndex(words), [], 1
    while low * MIN_TURNS <= longest:
        at, lag = index.neighbours(max(MIN_WORDS - 1, (MIN_TURNS - 1) * low))
        fits = (lag >= low) & (lag < 2 * low)
        at, lag = at[fits], lag[fits]
        order = np.lexsort((at, lag))
        at, lag = at[order], lag[order]
        # A seed right behind another on its diagonal is covered by that one's extension.
        first = np.append(True, (np.diff(at) != 1) | (np.diff(lag) != 0))[: len(at)]
        covered: dict[int, int] = {}
        for place, period in zip(at[first].tolist(), lag[first].tolist()):
            if place < covered.get(period, 0):
                continue
            start = place - reach(words, place - 1, period, -1)
            end = covered[period] = place + reach(words, place, period, 1)
            length = end + period - start
            if length >= max(MIN_WORDS, MIN_TURNS * period):
                runs.append((start, length, period))
        if not index.names.any():
            break
        low *= 2
    return sorted(runs, key=lambda r: (r[0], r[2]))


def strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with most turns; of equal ones the first, then the one of smallest period."""
    return min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)


def search(texts: list[str | None]) -> list[dict]:
    """Runs and the collapsed text of each of several texts, searched together."""
    split = [(t or "").encode().split() for t in texts]
    sizes = np.array([len(w) for w in split])
    numbers: dict[bytes, int] = {}
    flat = np.array([numbers.setdefault(w, len(numbers)) for words in split for w in words], np.int64)
    # Words are numbered for each text apart, and a mark that occurs nowhere else ends each text.
    owner = np.repeat(np.arange(len(split)), sizes)
    ends = np.cumsum(sizes + 1) - 1
    words = np.empty(len(flat) + len(split), np.int64)
    words[ends] = -1 - np.arange(len(split))
    words[np.arange(len(flat)) + owner] = flat * len(split) + owner
    starts = ends - sizes
    runs: list[list[tuple[int, int, int]]] = [[] for _ in split]
    for start, length, period in find_runs(words, int(sizes.max(initial=0))):
        doc = int(np.searchsorted(ends, start))
        runs[doc].append((start - int(starts[doc]), length, period))
    return [_result(w, r) for w, r in zip(split, runs)]


def _result(words: list[bytes], runs: list[tuple[int, int, int]]) -> dict:
    kept = words
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        kept = [words[i] for i in np.flatnonzero(keep)]
    names = ("start", "length", "period")
    best = strongest(runs)
    return {
        "n_words": len(words),
        "runs": [dict(zip(names, r)) for r in runs],
        "strongest": dict(zip(names, best or (None,) * 3)),
        "collapsed": b" ".join(kept).decode(),
    }


def repeated_runs(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, strongest, collapsed`` for every row of ``docs`` (``doc_id, text``).

    ``runs`` is in order of start and period, with word numbers from 0. ``strongest`` has null fields where there is no
    run. ``collapsed`` is the text with each run cut to its first period, its words joined by single spaces. Null and
    blank texts have no words. Repeated rows stay repeated; other columns are not read.
    """
    ship_package(spark)

    def batch(texts: pd.Series) -> pd.DataFrame:
        found: list[dict] = []
        block: list[str | None] = []
        size = 0
        for text in texts:
            block.append(text)
            size += len(text or "")
            if size >= BLOCK_CHARS:
                found += search(block)
                block, size = [], 0
        return pd.DataFrame(found + search(block) if block or not found else found, columns=["n_words", "runs", "strongest", "collapsed"])

    found = docs.select("doc_id", F.pandas_udf(batch, FOUND)("text").alias("found"))
    return found.select("doc_id", "found.*")


def run_digest(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its strongest run, and checksums of all runs and of the collapsed text."""
    best = F.col("strongest")
    line = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return repeated_runs(spark, docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"),
        best["length"].alias("length"),
        best["period"].alias("period"),
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
