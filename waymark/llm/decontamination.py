"""Benchmark decontamination: find training documents that contain test items.

An inverted index of the test items holds, for each term, the items it stands in with their BM25
weight, in blocks that know their largest weight. Every training text is cut into overlapping
passages, and each passage is a query. Weights are divided by the score an item gives itself, so
one threshold holds for all items. Block-max WAND returns every item above it; then word runs shared
with the item's question and answer decide.

The index is shipped to the executors, in parts of about ``MAX_INDEX_CHARACTERS`` of test text each.
Items of fewer words than a word run are left out: a name such as "Paris" stands in texts that never saw the test.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm.text import per_text
from waymark.sources.landing import ship_package

K1, B = 1.2, 0.75
MIN_SCORE = 0.7  # of the score that the item gives itself
SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8  # of the item's word runs
MIN_ANSWER = 0.5  # of the answer's words
SEGMENT_WORDS = 64  # longer items are indexed in equal parts of at most this length
BLOCK = 16
MAX_INDEX_CHARACTERS = 40_000_000
_WORD = re.compile(r"[^\W_]+")
_ANSWER = re.compile(r"(?<=[.!?:])\s+|\n+")


def normal_words(text: str | None) -> list[str]:
    """Lower-cased runs of letters and digits, so that punctuation and spacing do not hide a copy."""
    return _WORD.findall((text or "").lower())


def question_and_answer(text: str) -> tuple[str, str]:
    """The item without its last sentence, and that sentence; a single sentence is all question."""
    parts = [p for p in _ANSWER.split(text.strip()) if p.strip()]
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, "")


def shingles(words: list[str], n: int = SHINGLE_WORDS) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@dataclass
class Index:
    """BM25 postings of item segments. Segment ``s`` belongs to item ``owner[s]``."""

    items: list[tuple[int, str]]
    owner: list[int] = field(default_factory=list)
    postings: dict[str, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    lists: dict[str, tuple] = field(default_factory=dict)  # the same, with block maxima, for the search

    def __post_init__(self):
        segments = []
        self.runs, self.answers = [], []
        for at, (_, text) in enumerate(self.items):
            words = normal_words(text)
            self.runs.append(shingles(words))
            self.answers.append(set(normal_words(question_and_answer(text)[1])))
            parts = -(-len(words) // SEGMENT_WORDS) if len(words) >= SHINGLE_WORDS else 0
            for i in range(parts):  # of equal length: a part of a few words would match anywhere
                segments.append(Counter(words[i * len(words) // parts : (i + 1) * len(words) // parts]))
                self.owner.append(at)
        if not segments:
            return
        n, mean = len(segments), sum(s.total() for s in segments) / len(segments)
        seen = Counter(t for s in segments for t in s)
        idf = {t: np.log(1 + (n - k + 0.5) / (k + 0.5)) for t, k in seen.items()}
        lists: dict[str, list[tuple[int, float]]] = {}
        self.shared = np.zeros(n)  # what terms that stand in many segments can add to each
        often = {t for t, k in seen.items() if k > max(2, n // 20)}
        for s, counts in enumerate(segments):
            norm = K1 * (1 - B + B * counts.total() / mean)
            weights = {t: idf[t] * c * (K1 + 1) / (c + norm) for t, c in counts.items()}
            whole = sum(weights.values())
            for t, w in weights.items():
                lists.setdefault(t, []).append((s, w / whole))
                self.shared[s] += w / whole * (t in often)
        for t, found in lists.items():
            at, w = np.array([s for s, _ in found]), np.array([x for _, x in found])
            self.postings[t] = (at, w)
            tall = np.maximum.reduceat(w, np.arange(0, len(w), BLOCK))
            self.lists[t] = (at.tolist(), w.tolist(), tall.tolist(), float(w.max()))
        self.longest = max(s.total() for s in segments)
        rare = [t for t in self.postings if t not in often]
        self.rare = {t: i for i, t in enumerate(rare)}
        self.first = np.cumsum([0] + [len(self.postings[t][0]) for t in rare])
        self.rare_at = np.concatenate([self.postings[t][0] for t in rare] or [np.zeros(0, int)])
        self.rare_weight = np.concatenate([self.postings[t][1] for t in rare] or [np.zeros(0)])

    def passages(self, words: list[str], least: float) -> list[int]:
        """Starts of the passages, two longest segments wide, that some segment can score ``least`` for.

        Terms that stand in few segments are added up exactly. Those that stand in many count as
        all present, so the sum is never below the score.
        """
        step, n = self.longest, len(self.owner)
        if self.shared.max() >= least:
            return list(range(0, max(1, len(words) - step), step))
        get = self.rare.get
        ids = np.array([get(w, -1) for w in words], np.int64)
        at = np.flatnonzero(ids >= 0)
        size = self.first[ids[at] + 1] - self.first[ids[at]]
        lists = np.repeat(self.first[ids[at]] - np.cumsum(size) + size, size) + np.arange(size.sum())
        keys, back = np.unique(np.repeat(at // step, size) * n + self.rare_at[lists], return_inverse=True)
        sums = np.bincount(back, self.rare_weight[lists], len(keys))
        # A passage is two neighbouring blocks: add the next block's sum for the same segment.
        both = np.union1d(keys, keys - n)
        total = self.shared[both % n]
        for shift in (0, n):
            k = np.searchsorted(keys, both + shift)
            there = keys[np.minimum(k, len(keys) - 1)] == both + shift if len(keys) else np.zeros(0, bool)
            total[there] += sums[k[there]]
        blocks = np.unique(both[total >= least - 1e-9] // n)
        return [int(max(b, 0)) * step for b in blocks]

    def search(self, terms: set[str], least: float) -> list[int]:
        """All segments that score ``least`` or more for the query ``terms``, by block-max WAND."""
        lists = [self.lists[t] for t in terms if t in self.lists]
        cursors = [[at[0], 0, top, at, weights, tall] for at, weights, tall, top in lists]
        found, end = [], len(self.owner)

        def forward(c: list, to: int) -> None:
            c[1] = bisect_left(c[3], to, c[1])
            c[0] = c[3][c[1]] if c[1] < len(c[3]) else end

        while True:
            cursors = sorted((c for c in cursors if c[0] < end), key=itemgetter(0))
            total, pivot = 0.0, -1
            for i, c in enumerate(cursors):
                total += c[2]
                if total >= least:
                    pivot = i
                    break
            if pivot < 0:
                return found
            doc = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == doc:
                pivot += 1
            before = cursors[: pivot + 1]
            ceiling, skip = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else end
            for c in before:
                forward(c, doc)
                if c[0] < end:
                    block = c[1] // BLOCK
                    ceiling += c[5][block]
                    skip = min(skip, c[3][min((block + 1) * BLOCK, len(c[3])) - 1] + 1)
            if ceiling >= least:
                if sum(c[4][c[1]] for c in before if c[0] == doc) >= least:
                    found.append(doc)
                skip = doc + 1
            for c in before:
                forward(c, max(skip, doc + 1))

    def matches(self, text: str | None) -> list[tuple[int, float, float]]:
        """``(item_id, overlap, answer_overlap)`` of every test item that the text contains.

        Every passage that resembles an item is checked, and the one that holds most of it counts.
        """
        if not self.owner:
            return []
        words, step = normal_words(text), self.longest
        hits: dict[int, dict[int, None]] = {}
        for a in self.passages(words, MIN_SCORE):
            for s in self.search(set(words[a : a + 2 * step]), MIN_SCORE):
                hits.setdefault(self.owner[s], {})[a] = None
        found = []
        for at, starts in sorted(hits.items()):
            held = [h for h in (self.held(at, words, a) for a in starts) if h[0] >= MIN_OVERLAP and h[1] >= MIN_ANSWER]
            if held:
                found.append((self.items[at][0], *max(held)))
        return found

    def held(self, at: int, words: list[str], a: int) -> tuple[float, float]:
        """The shares of an item's word runs and of its answer's words that stand around word ``a``."""
        runs, answer = self.runs[at], self.answers[at]
        reach = max(2 * self.longest, len(self.items[at][1]))
        here = words[max(0, a - reach) : a + 2 * reach]
        overlap = len(runs & shingles(here)) / len(runs)
        return overlap, len(answer & set(here)) / len(answer) if answer else 1.0


def matchers(benchmark: DataFrame, most: int = MAX_INDEX_CHARACTERS) -> list[Callable[[str | None], list[tuple[int, float, float]]]]:
    """Functions that each name the items of one part of a test set ``item_id, text`` that a text contains.

    Null texts and repeated rows of the test set are left out.
    """
    spark = benchmark.sparkSession
    ship_package(spark)
    items = benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct()
    parts = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // most
    found = []
    for i in range(parts):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == i).orderBy("item_id", "text")
        index = spark.sparkContext.broadcast(Index([(r["item_id"], r["text"]) for r in part.collect()]))
        found.append(lambda text, index=index: index.value.matches(text))
    return found


def contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, most: int = MAX_INDEX_CHARACTERS) -> DataFrame:
    """``doc_id, item_id, overlap, answer_overlap``: one row per document and test item it contains.

    Documents without a test item have no row. Null and blank texts contain none. Repeated rows give
    repeated results; columns beside ``doc_id`` and ``text`` are not read.
    """
    kind = "array<struct<item_id:long,overlap:double,answer_overlap:double>>"
    found = F.concat(*[per_text(f, kind)("text") for f in matchers(benchmark, most)])
    return docs.select("doc_id", F.explode(found).alias("m")).select("doc_id", "m.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, most: int = MAX_INDEX_CHARACTERS) -> DataFrame:
    """The rows of ``docs`` that contain no test item, all columns as they were."""
    for matches in matchers(benchmark, most):
        docs = docs.filter(~per_text(lambda text, matches=matches: bool(matches(text)), "boolean")("text"))
    return docs
