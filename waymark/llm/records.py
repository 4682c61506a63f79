"""Token ids in length-delimited binary records, with an offset index.

A data file is a row of records. Each record is framed as

    length   8 bytes, little-endian
    check    4 bytes, masked CRC-32 of the length bytes
    payload  ``length`` bytes: the width of an id in bytes (2 or 4), then the token ids, little-endian
    check    4 bytes, masked CRC-32 of the payload

The index is a Parquet table with a row per record (``doc_id, file, offset, length, start, n_tokens``), so
a reader can fetch records in any order. Only files that the index names belong to the output: a file
that a lost or repeated task left behind is never read.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waymark.llm.text import BLOCK_CHARS, blocks
from waymark.llm.token_counts import byte_symbols
from waymark.session import scratch_path
from waymark.sources.landing import ship_package

END_ID = 1
# A data file ends with the first record beyond this size.
FILE_BYTES = 64 << 20
_HEAD = struct.Struct("<QI")
_CHECK = struct.Struct("<I")
INDEX_SCHEMA = "doc_id long, part int, seq long, file string, offset long, length long, before long, n_tokens long"


def masked_crc(data: bytes) -> int:
    """A CRC-32, rotated and shifted, so that data holding its own checksum stays checkable."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + _CHECK.pack(masked_crc(length)) + payload + _CHECK.pack(masked_crc(payload))


def read_record(file, offset: int) -> bytes:
    """The payload of the record at ``offset``; a wrong checksum is an error."""
    file.seek(offset)
    head = file.read(_HEAD.size)
    if len(head) < _HEAD.size or masked_crc(head[:8]) != _HEAD.unpack(head)[1]:
        raise ValueError(f"damaged record length at {offset}")
    length = _HEAD.unpack(head)[0]
    body = file.read(length + _CHECK.size)
    if len(body) < length + _CHECK.size or masked_crc(body[:length]) != _CHECK.unpack(body[length:])[0]:
        raise ValueError(f"damaged record at {offset}")
    return body[:length]


def _filesystem(path: str):
    """The file system of a path or URI, and the path within it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else os.path.abspath(path))


def pack(ids: np.ndarray) -> bytes:
    """Ids as a payload; ids below 2^16 take two bytes each."""
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    return bytes([width]) + ids.astype(f"<u{width}").tobytes()


def unpack(payload: bytes) -> np.ndarray:
    return np.frombuffer(payload, f"<u{payload[0]}", offset=1).astype("<u4")


# Lower-case letters of ASCII and Latin-1.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"


class LetterMerges:
    """Merges runs of ``LETTERS`` in bulk for a BPE vocabulary whose tokens are marked at the end of a word.

    The bytes of these letters are few. Written as one character for a byte within a word and another for the
    same byte at its end, they all fit below 128, so a plain byte-pair encoder merges many words in one pass.
    """

    def __init__(self, model: dict):
        import tiktoken

        values = sorted({b for c in LETTERS for b in c.encode()})
        inner = {b: chr(i) for i, b in enumerate(values)}
        final = {b: chr(i + len(values)) for i, b in enumerate(values)}
        sign, mark = byte_symbols(), model["end_of_word_suffix"]
        written = {sign[b]: c for b, c in inner.items()} | {sign[b] + mark: c for b, c in final.items()}
        for pair in model["merges"]:
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            if left in written and right in written:
                written[left + right] = written[left] + written[right]
        self.ids = np.array([model["vocab"][s] for s in written], "<u4")
        self.ends = np.array([s.endswith(mark) for s in written])
        ranks = {w.encode(): i for i, w in enumerate(written.values())}
        pattern = f"[\\x00-\\x{len(values) - 1:02x}]*[\\x{len(values):02x}-\\x7f]"
        self.merges = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        # Stand-ins for the last letter of a word, until all are translated.
        self.last = {c: chr(0x1000 + ord(c)) for c in LETTERS}
        self.table = {}
        for c in LETTERS:
            *first, last = c.encode()
            head = "".join(inner[b] for b in first)
            self.table[ord(c)], self.table[ord(self.last[c])] = head + inner[last], head + final[last]

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word."""
        text = "".join([w[:-1] + self.last[w[-1]] for w in words]).translate(self.table)
        found = np.array(self.merges.encode_ordinary(text), np.int64)
        data, cuts = self.ids[found].tobytes(), [0, *((np.flatnonzero(self.ends[found]) + 1) * 4).tolist()]
        return [data[i:j] for i, j in zip(cuts, cuts[1:])]


class WordEncoder:
    """Encodes texts with a lower-casing tokenizer whose tokens never span white space.

    Such a tokenizer drops white space and cuts at it, so a text's ids are those of its words in a row, and
    each distinct word is encoded once. Words of ASCII and Latin-1 letters need no Unicode rules, only cutting into
    pieces: runs of letters are merged in bulk, and other pieces go to the library's model. All other words go
    through the whole library.
    """

    PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
    PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^{LETTERS}0-9]+")
    # str.split also cuts at U+001C to U+001F, which are no white space to the library and have ids.
    SEPARATORS = "\x1c\x1d\x1e\x1f"
    WORDS = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
    MOST_WORDS = 1_000_000  # kept between texts; beyond it the memory starts anew

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(tokenizer_path)
        self.special = tuple(t.content[:1] for t in self.library.get_added_tokens_decoder().values())
        self.letters = LetterMerges(json.loads(self.library.to_str())["model"])
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words."""
        plain = [w for w in words if self.PLAIN.fullmatch(w)]
        if any(c in w for c in set(self.special) for w in plain):
            plain = [w for w in plain if not any(c in w for c in self.special)]
        cut = [self.PIECES.findall(w.lower()) for w in plain]
        new = set().union(*cut).difference(self.pieces)
        runs = [p for p in new if p[0] in LETTERS]
        self.pieces.update(zip(runs, self.letters.encode(runs)))
        for piece in new.difference(runs):
            self.pieces[piece] = np.array([t.id for t in self.library.model.tokenize(piece)], "<u4").tobytes()
        known = self.pieces.__getitem__
        self.words.update(zip(plain, [b"".join(map(known, p)) for p in cut]))
        rest = list(words.difference(plain))
        for w, e in zip(rest, self.library.encode_batch_fast(rest, add_special_tokens=False)):
            self.words[w] = np.array(e.ids, "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text."""
        split = [self.WORDS.findall(t) if any(c in t for c in self.SEPARATORS) else t.split() for t in (t or "" for t in texts)]
        if len(self.words) > self.MOST_WORDS:
            self.words, self.pieces = {}, {}
        self._learn(set().union(*split).difference(self.words))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<u4") for words in split]


@lru_cache(maxsize=1)
def encoder(tokenizer_path: str) -> WordEncoder:
    """One encoder for each Python worker, so that words are remembered from task to task."""
    return WordEncoder(tokenizer_path)


def write_records(spark: SparkSession, docs: DataFrame, tokenizer_path: str, path: str) -> DataFrame:
    """Encode ``docs`` (``doc_id, text``), write them in ascending ``doc_id`` below ``path`` and return the index.

    ``path`` must be a new folder that all executors reach. Null and blank texts become a record that
    holds the end id alone. Null ids come first; rows with equal ids are ordered by their text's
    hash. Other columns are not read.
    """
    ship_package(spark)
    data = f"{path}/data"

    def write(batches):
        from pyspark import TaskContext

        part, seq, before, files, offset = TaskContext.get().partitionId(), 0, 0, None, 0
        encode, store = encoder(tokenizer_path).encode, None
        for batch in batches:
            rows, texts = [], batch["text"].to_pylist()
            encoded = (e for i, j in blocks([len(t or "") for t in texts], BLOCK_CHARS) for e in encode(texts[i:j]))
            for doc_id, found in zip(batch["doc_id"].to_pylist(), encoded):
                ids = np.append(found, np.uint32(END_ID))
                if files is None or offset > FILE_BYTES:
                    if files is not None:
                        files.close()
                    if store is None:
                        store, root = _filesystem(data)
                        store.create_dir(root, recursive=True)
                    name, offset = f"{part:05d}-{uuid.uuid4().hex}.rec", 0
                    files = store.open_output_stream(f"{root}/{name}")
                record = frame(pack(ids))
                files.write(record)
                rows.append((doc_id, part, seq, name, offset, len(record), before, len(ids)))
                seq, before, offset = seq + 1, before + len(ids), offset + len(record)
            names = [f.split()[0] for f in INDEX_SCHEMA.split(", ")]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.string(), *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 8, kinds)], names)
        if files is not None:
            files.close()

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").orderBy(*order)
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{path}/parts")
    parts = spark.read.parquet(f"{path}/parts")
    totals = parts.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    index = parts.join(base, "part").select("doc_id", "file", "offset", "length", (F.col("base") + F.col("before")).alias("start"), "n_tokens")
    index.write.parquet(f"{path}/index")
    return spark.read.parquet(f"{path}/index")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each record below ``path``, from the files themselves.

    Lengths and checksums of every record are verified.
    """
    ship_package(spark)
    data = f"{path}/data"

    def read(batches):
        store, root = _filesystem(data)
        files: dict[str, object] = {}
        for b in batches:
            counts, sums = [], []
            for name, offset in zip(b["file"].to_pylist(), b["offset"].to_pylist()):
                if name not in files:
                    for f in files.values():
                        f.close()
                    files = {name: store.open_input_file(f"{root}/{name}")}
                ids = unpack(read_record(files[name], offset))
                counts.append(len(ids))
                sums.append(zlib.crc32(ids.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["start"], pa.array(counts, pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )
        for f in files.values():
            f.close()

    index = spark.read.parquet(f"{path}/index").select("doc_id", "start", "file", "offset")
    return index.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def round_trip(spark: SparkSession, docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write ``docs`` as records in a new folder of the shared scratch space and read them back."""
    path = scratch_path(spark, "records")
    write_records(spark, docs, tokenizer_path, path)
    return read_records(spark, path)
