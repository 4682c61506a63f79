"""Language identification by a convolutional network over bytes.

Bytes are embedded, filters of several widths slide over windows of fixed length, each filter keeps its
largest response in the window, and a softmax layer names the language. The network is trained in
numpy on at most ``MAX_TRAIN_ROWS`` labelled documents, chosen by a hash of their id. A text is cut into
windows from start to end, and the windows' probabilities are averaged by the bytes they hold.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm.text import fold
from waymark.sources.landing import ship_package

MAX_TRAIN_ROWS = 6000
WINDOW = 256
EMBEDDED = 8
WIDTHS = (2, 3, 4, 5)
FILTERS = 8  # of each width
HELD_OUT_FOLDS, HELD_OUT = 4, 2
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")


def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as rows of ``WINDOW`` bytes padded with zeros; each row's text, and its bytes."""
    raw = [t.encode() for t in texts]
    sizes = np.array([len(r) for r in raw], np.int64)
    rows = np.maximum(1, -(-sizes // WINDOW))
    flat = b"".join(r.ljust(n * WINDOW, b"\0") for r, n in zip(raw, rows.tolist()))
    owner = np.repeat(np.arange(len(raw)), rows)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(rows) - rows, rows)
    return np.frombuffer(flat, np.uint8).reshape(-1, WINDOW), owner, np.minimum(sizes[owner] - within * WINDOW, WINDOW)


@dataclass
class ByteNetwork:
    languages: list[str]
    embed: np.ndarray  # 256 x EMBEDDED
    filters: np.ndarray  # widest * EMBEDDED x all filters; narrow filters are zero beyond their width
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @staticmethod
    def fresh(languages: list[str], seed: int = 7) -> ByteNetwork:
        rng, n, wide = np.random.default_rng(seed), len(WIDTHS) * FILTERS, max(WIDTHS) * EMBEDDED
        return ByteNetwork(
            languages,
            rng.normal(0, 0.5, (256, EMBEDDED)).astype("f4"),
            (rng.normal(0, 0.3, (wide, n)) * ByteNetwork.reach()).astype("f4"),
            np.zeros(n, "f4"),
            rng.normal(0, 0.1, (n, len(languages))).astype("f4"),
            np.zeros(len(languages), "f4"),
        )

    @staticmethod
    def reach() -> np.ndarray:
        """One where a filter of its width reads, zero beyond."""
        width = np.repeat(WIDTHS, FILTERS) * EMBEDDED
        return (np.arange(max(WIDTHS) * EMBEDDED)[:, None] < width[None, :]).astype("f4")

    def responses(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest response in each window, and where it stands."""
        seen = self.embed[rows].reshape(len(rows), -1)
        n, wide = WINDOW - max(WIDTHS) + 1, max(WIDTHS) * EMBEDDED
        shape, strides = (len(rows), n, wide), (seen.strides[0], EMBEDDED * seen.itemsize, seen.itemsize)
        columns = np.lib.stride_tricks.as_strided(seen, shape, strides).reshape(-1, wide)
        every = (columns @ self.filters).reshape(len(rows), n, -1)
        at = every.argmax(1)
        return np.take_along_axis(every, at[:, None], 1)[:, 0] + self.bias, at

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        found = []
        for i in range(0, len(rows), 256):
            z = np.maximum(self.responses(rows[i : i + 256])[0], 0) @ self.out + self.out_bias
            e = np.exp(z - z.max(1, keepdims=True))
            found.append(e / e.sum(1, keepdims=True))
        return np.concatenate(found)

    def train(self, rows: np.ndarray, target: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.004) -> None:
        """Adam on the cross entropy. Only the places of largest response carry a gradient."""
        rng, reach = np.random.default_rng(11), self.reach()
        params = [self.embed, self.filters, self.bias, self.out, self.out_bias]
        first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
        for _ in range(epochs):
            for pick in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // batch)):
                x, y = rows[pick], target[pick]
                top, at = self.responses(x)
                hidden = np.maximum(top, 0)
                z = hidden @ self.out + self.out_bias
                e = np.exp(z - z.max(1, keepdims=True))
                d = e / e.sum(1, keepdims=True)
                d[np.arange(len(y)), y] -= 1
                d /= len(y)
                dh = (d @ self.out.T) * (top > 0)
                reads = x[np.arange(len(x))[:, None, None], at[:, :, None] + np.arange(max(WIDTHS))]
                seen = self.embed[reads].reshape(*at.shape, -1)
                d_filters = np.einsum("bf,bfw->wf", dh, seen) * reach
                d_seen = (dh[:, :, None] * self.filters.T[None]).reshape(-1, EMBEDDED)
                d_embed = np.zeros_like(self.embed)
                np.add.at(d_embed, reads.ravel(), d_seen)
                step += 1
                for p, g, m, v in zip(params, (d_embed, d_filters, dh.sum(0), hidden.T @ d, d.sum(0)), first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The language of each text, and its probability; ``und`` and zero for a text without letters."""
        found = [(UNKNOWN, 0.0)] * len(texts)
        at = [i for i, t in enumerate(texts) if t and _LETTER.search(t)]
        if at and self.languages:
            rows, owner, size = windows([texts[i] for i in at])
            total = np.zeros((len(at), len(self.languages)))
            np.add.at(total, owner, self.probabilities(rows) * size[:, None])
            total /= total.sum(1, keepdims=True)
            best = total.argmax(1)
            for i, b, p in zip(at, best, total.max(1)):
                found[i] = (self.languages[b], float(p))
        return found


def fit(spark: SparkSession, docs: DataFrame, max_rows: int = MAX_TRAIN_ROWS) -> ByteNetwork:
    """Train on ``docs`` (``doc_id, text, lang``) outside the held-out fold. Up to four windows stand for a text."""
    ship_package(spark)
    known = docs.filter(F.col("lang").isNotNull() & (fold(F.col("doc_id"), HELD_OUT_FOLDS) != HELD_OUT))
    chosen = known.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    def cut(texts: pd.Series) -> pd.Series:
        rows = [windows([t or ""])[0] for t in texts]
        return pd.Series([r[np.linspace(0, len(r) - 1, min(4, len(r))).astype(int)].tobytes() for r in rows])

    sample = known.join(F.broadcast(chosen), "doc_id").filter("text RLIKE '[^0-9\\\\s]'")
    got = sample.select("lang", F.pandas_udf(cut, "binary")("text").alias("rows")).orderBy("lang", "rows").toPandas()
    languages = sorted(set(got["lang"]))
    network = ByteNetwork.fresh(languages)
    if languages:
        rows = [np.frombuffer(r, np.uint8).reshape(-1, WINDOW) for r in got["rows"]]
        codes = got["lang"].map({c: i for i, c in enumerate(languages)}).to_numpy()
        network.train(np.concatenate(rows), np.repeat(codes, [len(r) for r in rows]))
    return network


def identify(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs``.

    Null texts and texts without a letter are ``und`` with score 0, and so is every text where no row has a
    language to learn from. Repeated rows stay repeated; other columns are not read.
    """
    network = fit(spark, docs)

    def name(texts: pd.Series) -> pd.DataFrame:
        found = [p for i in range(0, len(texts), 200) for p in network.predict(texts.iloc[i : i + 200].tolist())]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    held_out = (fold(F.col("doc_id"), HELD_OUT_FOLDS) == HELD_OUT).alias("held_out")
    named = F.pandas_udf(name, "lang_pred string, score double")
    return docs.select("doc_id", held_out, named("text").alias("p")).select("doc_id", "held_out", "p.*")
