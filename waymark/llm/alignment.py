"""Token alignment between a byte-level BPE tokenizer (A) and a piece tokenizer (B).

Both cut the same bytes. Where an A token and a B token end at the same byte, a group of tokens ends,
and every A token of a group is linked with every B token of it. Counted over a corpus, the links tell
which ids of the two vocabularies stand for each other.

The token ends of many texts form two ascending arrays. Merge-path partitioning cuts their merge into
pieces of equal work: a binary search along each diagonal finds how many ends of A and of B come before it.
All pieces are then merged in step, and a running count over their shared ends stitches groups that
cross from one piece into the next.
"""

from __future__ import annotations

import json
import re
import sys
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm.text import BLOCK_CHARS, blocks
from waymark.llm.token_counts import SPLIT, byte_symbols
from waymark.session import stage
from waymark.sources.landing import ship_package

PIECE = 64  # token ends that each piece merges
KNOWN_BYTES = 64 << 20  # memory that a worker gives to words it has encoded; beyond it only those in current use stay
ENTRY_BYTES = 80  # of it, a word's place in the table
WIDE_GROUP = 1024  # above so many links, a group's repeated ids are counted before they are paired
HEAD_LINKS = 1_000_000  # the most frequent links, looked up without a shuffle; about 50 MB
SPACE = "▁"
# White space as tokenizers see it; U+001C to U+001F are none.
WHITE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
LINKS = "array<struct<a: int, b: int, times: int>>"
SCHEMA = f"row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links {LINKS}"


def path_starts(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many elements of ``a`` are among the first ``d`` of the merge, for each diagonal ``d``; ``a`` first on ties."""
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        mid = (low + high) // 2
        more = open_ & (a[np.minimum(mid, len(a) - 1)] <= b[np.clip(diagonals - 1 - mid, 0, len(b) - 1)])
        low, high = np.where(more, mid + 1, low), np.where(open_ & ~more, mid, high)
    return low


def token_groups(a_ends: np.ndarray, b_ends: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The group of each A token and of each B token, from their ascending ends; both must end alike."""
    total = len(a_ends) + len(b_ends)
    if not total:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.arange(0, total, piece)
    i = path_starts(a_ends, b_ends, starts)
    j = starts - i
    beyond = np.iinfo(np.int64).max
    a, b = np.append(a_ends, np.full(piece + 1, beyond)), np.append(b_ends, beyond)
    from_a = np.empty((piece, len(starts)), bool)
    closes = np.empty_like(from_a)
    for step in range(piece):
        at_b = b[j]
        from_a[step] = take = a[i] <= at_b
        closes[step] = ~take & (at_b == a[i - 1])
        i = i + take
        j = j + ~take
    from_a, closes = from_a.T.ravel()[:total], closes.T.ravel()[:total]
    group = np.cumsum(closes) - closes
    return group[from_a], group[~from_a]


def first_of(counts: np.ndarray) -> np.ndarray:
    """Where each group starts, from the sizes of the groups in a row."""
    return np.cumsum(counts) - counts


def pair_up(a_group: np.ndarray, b_count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in A and in B of all pairs within groups. ``a_group`` ascends; ``b_count`` has B's rows per group."""
    partners = b_count[a_group]
    left = np.repeat(np.arange(len(a_group)), partners)
    within = np.arange(len(left)) - np.repeat(first_of(partners), partners)
    return left, first_of(b_count)[a_group][left] + within


def summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, with the sum of their times."""
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(times, first) if len(first) else times


def entry_size(word: str, ids: bytes) -> int:
    """About how many bytes a remembered word takes."""
    return sys.getsizeof(word) + sys.getsizeof(ids) + ENTRY_BYTES


class Aligner:
    """Aligns texts for one pair of tokenizer files.

    No token of either kind holds a space after another character, so a text's tokens are those of its
    words, each with the space before it, and every distinct word is encoded once.
    """

    # White space and a space after it are one run; texts without such runs can be cut at each space.
    RUNS = [w + " " for w in WHITE]
    WORDS = re.compile(f" [^ ]*(?:(?<=[{WHITE}]) [^ ]*)*")

    def __init__(self, a_path: str, b_path: str):
        import sentencepiece
        import tiktoken

        with open(a_path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        value = {c: i for i, c in enumerate(byte_symbols())}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        symbols = [*value, *("".join(m) for m in merges)]  # in order of rank
        raw = [bytes(value[c] for c in s) for s in symbols]
        self.a = tiktoken.Encoding(a_path, pat_str=SPLIT, mergeable_ranks={r: i for i, r in enumerate(raw)}, special_tokens={})
        self.a_id = np.array([model["vocab"][s] for s in symbols], np.int64)
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError(f"{b_path} has pieces that span words")
        self.b_raw = [
            bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)
        ]
        self.a_size, self.b_size = max(int(self.a_id.max()) + 1, len(raw)), len(pieces)
        self.a_length = np.zeros(self.a_size, np.int64)
        self.a_length[self.a_id] = [len(r) for r in raw]
        self.b_length = np.array([len(r) for r in self.b_raw], np.int64)
        ids = [*range(self.a_size), *range(self.b_size)]
        # The text of each id and the mark after it, in eight bytes.
        self.cells = np.array([f"{i}{mark}" for mark in ",|;" for i in ids], "S8").view("<u8")
        self.known: dict[str, bytes] = {}
        self.held = 0  # bytes of the known words

    def learn(self, words: list[str]) -> None:
        """Remember each word's A tokens by rank and then its B ids, raised by the size of A. A -1 marks a word whose bytes differ."""
        raw, encode, size = self.b_raw.__getitem__, self.a.encode_ordinary, self.a_size
        for word, b in zip(words, self.b.encode(words, num_threads=1)):
            text, b = " " + word, b or [self.b.piece_to_id(SPACE)]  # the library gives an empty word no tokens, not even its space
            same = b"".join(map(raw, b)) == text.encode()
            self.known[word] = ids = array("i", encode(text) + [i + size for i in b] if same else [-1]).tobytes()
            self.held += entry_size(word, ids)

    def words(self, text: str) -> list[str]:
        """The words of a text, each without the space before it."""
        if text[0] == " " or any(run in text for run in self.RUNS):
            return [w[1:] for w in self.WORDS.findall(" " + text)]
        return text.split(" ")

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The tokens of each text by both tokenizers; none for null and empty texts and where the bytes differ."""
        split = [self.words(t) if t else [] for t in texts]
        words = set().union(*split)
        if self.held > KNOWN_BYTES:
            self.known = {w: self.known[w] for w in words & self.known.keys()}
            self.held = sum(entry_size(*entry) for entry in self.known.items())
        self.learn(list(words.difference(self.known)))
        found = [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]
        return [ids if ids.size and ids.min() >= 0 else ids[:0] for ids in found]

    def align(self, texts: list[str | None]) -> dict[str, object]:
        """Counts, groups and links of each text, as columns."""
        found = self.encode(texts)
        ids = np.concatenate([*found, np.zeros(0, np.int32)]).astype(np.int64)
        doc = np.repeat(np.arange(len(texts)), [len(x) for x in found])
        is_b = ids >= self.a_size
        a, b, a_doc = self.a_id[ids[~is_b]], ids[is_b] - self.a_size, doc[~is_b]
        a_group, b_group = token_groups(np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b]))
        a_count, b_count = np.bincount(a_group), np.bincount(b_group)
        group_doc = a_doc[first_of(a_count)] if len(a) else a_doc

        cells = self._cells(a, b, a_group, b_group, a_count, b_count)
        ends = np.append(0, np.cumsum([len(x) for x in found]))
        groups = [cells[s:e].tobytes().translate(None, b"\0")[:-1].decode() for s, e in zip(ends[:-1], ends[1:])]

        keys, times = self._links(a, b, a_group, b_group, a_count, b_count, group_doc)
        size = self.a_size * self.b_size
        offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * size)
        upto = np.append(0, np.cumsum(times))
        pair = keys % size
        return {
            "n_a": np.bincount(a_doc, minlength=len(texts)),
            "n_b": np.bincount(doc[is_b], minlength=len(texts)),
            "n_groups": np.bincount(group_doc, minlength=len(texts)),
            "n_links": upto[offsets[1:]] - upto[offsets[:-1]],
            "groups": groups,
            "links": (offsets, pair // self.b_size, pair % self.b_size, times),
        }

    def _cells(self, a, b, a_group, b_group, a_count, b_count) -> np.ndarray:
        """All tokens, group by group and A before B, each as its text and the mark after it."""
        whole = a_count + b_count
        start = first_of(whole)
        code = np.empty(len(a) + len(b), np.int64)
        code[np.arange(len(a)) + (start - first_of(a_count))[a_group]] = a
        code[np.arange(len(b)) + (start + a_count - first_of(b_count))[b_group]] = b + self.a_size
        size = self.a_size + self.b_size
        code[start + a_count - 1] += size
        code[start + whole - 1] += 2 * size
        return self.cells[code]

    def _links(self, a, b, a_group, b_group, a_count, b_count, group_doc) -> tuple[np.ndarray, np.ndarray]:
        """Each text's distinct id pairs as ``(text * A + a) * B + b``, ascending, and how often each occurs."""
        wide = a_count * b_count > WIDE_GROUP
        left, right = pair_up(a_group[~wide[a_group]], np.where(wide, 0, b_count)) if wide.any() else pair_up(a_group, b_count)
        few_a, few_b = (a[~wide[a_group]], b[~wide[b_group]]) if wide.any() else (a, b)
        text = group_doc[a_group[~wide[a_group]]] if wide.any() else group_doc[a_group]
        keys = ((text * self.a_size + few_a) * self.b_size)[left] + few_b[right]
        keys.sort()
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        keys, times = keys[first], np.diff(np.append(first, len(keys)))
        if not wide.any():
            return keys, times
        more_a, a_times = summed((a_group * self.a_size + a)[wide[a_group]], np.ones(wide[a_group].sum(), np.int64))
        more_b, b_times = summed((b_group * self.b_size + b)[wide[b_group]], np.ones(wide[b_group].sum(), np.int64))
        group = more_a // self.a_size
        left, right = pair_up(group, np.bincount(more_b // self.b_size, minlength=len(wide)))
        more = ((group_doc[group] * self.a_size + more_a % self.a_size) * self.b_size)[left] + (more_b % self.b_size)[right]
        return summed(np.append(keys, more), np.append(times, a_times[left] * b_times[right]))


@lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Aligner:
    """One aligner for each Python worker, so that words are remembered from task to task."""
    return Aligner(a_path, b_path)


def align_tokens(spark: SparkSession, docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """``row, doc_id, n_a, n_b, n_groups, n_links, groups, links`` for every row of ``docs`` (``doc_id, text``).

    ``groups`` lists the ids of each group as ``a1,a2|b1;a3|b2,b3``, and ``links`` each linked pair of ids with
    its number of occurrences. Tokenizers see a space and then the text. Null and empty texts, and texts that B
    does not give back byte by byte, have no tokens. ``row`` numbers the rows, so repeated ids stay apart.
    Other columns are not read.
    """
    ship_package(spark)

    def run(batches):
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 40
        kinds = (("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32()))
        for batch in batches:
            texts = batch["text"].to_pylist()
            for s, e in blocks([len(t or "") for t in texts], BLOCK_CHARS):
                found = aligner(a_path, b_path).align(texts[s:e])
                offsets, *values = found.pop("links")
                pairs = pa.StructArray.from_arrays([pa.array(v, k) for v, (_, k) in zip(values, kinds)], [n for n, _ in kinds])
                yield pa.RecordBatch.from_pydict(
                    {"row": np.arange(row, row + e - s), "doc_id": batch["doc_id"][s:e], **found}
                    | {"links": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)}
                )
                row += e - s

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, docs, best``: in how many texts each pair of ids is linked, and whether no other pair of ``a`` is in more."""
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("docs"))
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    return counts.join(most, "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best"))


def link_support(spark: SparkSession, aligned: DataFrame, head_links: int = HEAD_LINKS) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to the rows of a written ``aligned`` table.

    ``count_sum`` adds up, over all links of a text, in how many texts their pair is linked; ``n_best`` counts the
    links whose pair is the most frequent of its A id. Up to ``head_links`` of the most frequent pairs are
    broadcast. The others are joined by a shuffle, and none of them has many rows.
    """
    counts = stage(spark, link_counts(aligned), "link-counts")
    level = F.floor(F.log2("docs")).cast("int")
    least, held = 64, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # at most 64 levels
        held += row["count"]
        if held > head_links:
            break
        least = row["level"]
    head, tail = counts.filter(level >= least), counts.filter(level < least)
    links = aligned.select("row", F.inline("links"))
    found = links.join(F.broadcast(head), ["a", "b"])
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum")]
    support = found.groupBy("row").agg(*sums)
    if held > head_links:
        rare = links.join(F.broadcast(head.select("a", "b")), ["a", "b"], "left_anti").join(tail.hint("shuffle_hash"), ["a", "b"])
        support = support.unionByName(rare.groupBy("row").agg(*sums)).groupBy("row").agg(
            F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
        )
    zero = {"n_best": 0, "count_sum": 0}
    return aligned.drop("links").join(support, "row", "left").drop("row").fillna(zero)


def alignment_digest(spark: SparkSession, docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Per document: token, group and link counts, corpus-wide support of its links, and a checksum of its groups."""
    checksum = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = align_tokens(spark, docs, a_path, b_path)
    kept = stage(spark, aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", checksum, "links"), "aligned")
    out = link_support(spark, kept)
    return out.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
