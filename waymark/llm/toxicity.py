"""Toxicity scores by weak supervision.

Many voters look at a text: fixed insult lexicons, writing patterns, and lexicons mined from labelled
documents. A generative model estimates how accurate each voter is and which voters repeat one
another, and turns their votes into the probability that a document is toxic. A linear classifier
is trained on those probabilities and scores every text.

Longer texts are read in overlapping windows, and the most toxic one counts. So a long clean text does not
add up words that stand far apart, and a toxic passage counts wherever it is.

Fitting uses at most ``MAX_TRAIN_ROWS`` labelled documents, chosen by a hash of their id, and at most ``MAX_TERMS``
mined terms. Given labels serve to mine terms and to start the estimate; the classifier never sees them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm.text import fold, per_text, words_of
from waymark.session import stage
from waymark.sources.landing import ship_package

MAX_TRAIN_ROWS = 20_000
MAX_TERMS = 600
MINED_LEXICONS = 48
HELD_OUT_FOLDS = 5
WINDOW = 4000  # characters

# Insult lexicons, by kind. Each is one voter.
LEXICONS = {
    "names": "idiot idiots moron morons imbecile loser losers clown clowns fool fools dumbass jackass jerk creep",
    "contempt": "stupid pathetic worthless disgusting useless ugly dumb ridiculous brainless hopeless",
    "filth": "scum trash garbage filth vermin pig pigs rat rats parasite parasites",
    "hostility": "hate kill die destroy punch strangle despise",
    "profanity": "damn crap bastard bitch bullshit fuck fucking shit asshole ass piss",
}
# Writing patterns. Each is one voter.
PATTERNS = {
    "address": r"\b(?:you|your|u r|you're) (?:are |all |a |an |such |so |damn |fucking ){0,3}(?:%s)\b",
    "masked": r"\b[a-z]{1,3}[*#@$!]{1,4}[a-z]{0,4}\b",
    "outburst": r"[!?]{3,}",
}
_INSULT = re.compile(PATTERNS["address"] % "|".join(" ".join(LEXICONS[k] for k in ("names", "contempt")).split()))
_MASKED, _OUTBURST, _LETTERS = re.compile(PATTERNS["masked"]), re.compile(PATTERNS["outburst"]), re.compile(r"[^\W\d_]+")
_GAP = re.compile(r"\W")
START_LENGTHS = (4, 5, 6)


def windows(text: str | None) -> list[str]:
    """The whole text in windows of about ``WINDOW`` characters that overlap by half and cut no word."""
    text, cuts = text or "", [0]
    if len(text) <= WINDOW:
        return [text]
    while (gap := _GAP.search(text, cuts[-1] + WINDOW // 2)) is not None:
        cuts.append(gap.start())
    cuts.append(len(text))
    return [text[a:b] for a, b in zip(cuts, cuts[2:])] or [text]


def terms_of(text: str | None) -> set[str]:
    """Distinct words of a text, and the starts of its longer words, marked with ``*``."""
    words = set(_LETTERS.findall((text or "").lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in START_LENGTHS))


@dataclass(frozen=True)
class Terms:
    """The mined terms, split by kind for quick look-up."""

    names: tuple[str, ...]

    def __post_init__(self):
        at = {t: i for i, t in enumerate(self.names)}
        object.__setattr__(self, "words", {t: i for t, i in at.items() if not t.endswith("*")})
        starts = {n: {t[:-1]: i for t, i in at.items() if t.endswith("*") and len(t) == n + 1} for n in START_LENGTHS}
        object.__setattr__(self, "starts", {n: s for n, s in starts.items() if s})
        object.__setattr__(self, "fixed", {w: k for k, v in enumerate(LEXICONS.values()) for w in v.split()})

    def features(self, text: str | None) -> tuple[list[int], list[int]]:
        """Numbers of the mined terms in the text, and the fixed voters that fire."""
        low = (text or "").lower()
        words = set(_LETTERS.findall(low))
        found = [self.words[w] for w in self.words.keys() & words]
        for n, known in self.starts.items():
            found += [known[s] for s in known.keys() & {w[:n] for w in words if len(w) > n}]
        fired = {self.fixed[w] for w in self.fixed.keys() & words}
        base = len(LEXICONS)
        if fired & {0, 1} and _INSULT.search(low):
            fired.add(base)
        if ("*" in low or "@" in low or "$" in low or "#" in low) and _MASKED.search(low):
            fired.add(base + 1)
        if ("!!" in low or "??" in low or "!?" in low) and _OUTBURST.search(low):
            fired.add(base + 2)
        return found, sorted(fired)

    def on(self, text: str | None) -> list[int]:
        """Numbers of all features of the text: mined terms, then fixed voters."""
        mined, fixed = self.features(text)
        return mined + [len(self.names) + v for v in fixed]


FIXED_VOTERS = len(LEXICONS) + len(PATTERNS)


class LabelModel:
    """Generative model of the votes: a latent label, and a tree of dependent voters.

    A vote is 0 (abstains) or 1 (fires). Given the label each voter depends on at most one other:
    the one whose votes it repeats most, by conditional mutual information, so that two voters
    that say the same thing do not count twice. Expectation maximisation estimates the tables. The given
    labels start it, and it goes on while the posteriors come closer to them, so that the latent label keeps
    their meaning. A posterior depends on the votes alone.
    """

    def __init__(self, votes: np.ndarray, start: np.ndarray, error: float = 0.02, rounds: int = 25):
        post = np.clip(start, error, 1 - error).astype(float)
        self.parent = self._tree(votes, post)
        least = np.inf
        for _ in range(rounds):
            before = self.__dict__.copy()
            self._tables(votes, post)
            post = self.posterior(votes)
            loss = -np.log(np.clip(np.where(start > 0, post, 1 - post), 1e-6, 1)).mean()
            if loss >= least:
                self.__dict__.update(before)
                break
            least = loss

    @staticmethod
    def _tree(votes: np.ndarray, post: np.ndarray) -> np.ndarray:
        m = votes.shape[1]
        info = np.zeros((m, m))
        v = votes.astype(float)
        for w in (post, 1 - post):
            total = w.sum() + 4.0
            both = (v * w[:, None]).T @ v
            one = (v * w[:, None]).sum(0)
            cells = {(1, 1): both, (1, 0): one[:, None] - both, (0, 1): one[None, :] - both}
            cells[0, 0] = w.sum() - one[:, None] - one[None, :] + both
            p1 = (one + 2) / total
            for (a, b), n in cells.items():
                p = (n + 1) / total
                pa, pb = (p1 if a else 1 - p1)[:, None], (p1 if b else 1 - p1)[None, :]
                info += total / len(v) * p * np.log(p / (pa * pb))
        parent, inside, best, link = np.full(m, -1), np.zeros(m, bool), info[0].copy(), np.zeros(m, int)
        inside[0] = True
        for _ in range(m - 1):  # maximum spanning tree from voter 0
            j = int(np.argmax(np.where(inside, -np.inf, best)))
            parent[j], inside[j] = link[j], True
            closer = info[j] > best
            best, link = np.where(closer, info[j], best), np.where(closer, j, link)
        return parent

    def _tables(self, votes: np.ndarray, post: np.ndarray) -> None:
        """``fires[y, p, j]``: chance that voter j fires given label y and its parent's vote p."""
        above = np.where(self.parent >= 0, votes[:, self.parent], 0)
        self.prior = float(np.clip(post.mean(), 1e-3, 1 - 1e-3))
        self.fires = np.empty((2, 2, votes.shape[1]))
        for y, w in enumerate((1 - post, post)):
            whole = (w[:, None] * votes).sum(0) / max(w.sum(), 1e-9)
            for p in (0, 1):
                of = w[:, None] * (above == p)
                self.fires[y, p] = ((of * votes).sum(0) + 2 * whole + 0.02) / (of.sum(0) + 2.04)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Chance that each row is toxic, given its votes."""
        above = np.where(self.parent >= 0, votes[:, self.parent], 0)
        odds = np.log(self.prior / (1 - self.prior))
        at = np.arange(votes.shape[1])
        one, zero = self.fires[1][above, at], self.fires[0][above, at]
        odds = odds + np.where(votes == 1, np.log(one / zero), np.log((1 - one) / (1 - zero))).sum(1)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_linear(x: np.ndarray, target: np.ndarray, penalty: float = 0.5, rounds: int = 25) -> np.ndarray:
    """Logistic regression on soft targets by Newton steps; the last weight is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - target) + ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        w -= step * min(1.0, 4 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-5:
            break
    return w


@dataclass(frozen=True)
class Model:
    terms: Terms
    weights: np.ndarray

    def score(self, text: str | None) -> float:
        """The score of the text's most toxic window."""
        odds = max(self.weights[self.terms.on(w)].sum() for w in windows(text)) + self.weights[-1]
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    def scorer(self):
        """A column function from text to its score between 0 and 1."""
        return per_text(self.score, "double", "float64")


def copy_mark(text: str | None) -> int:
    """The smallest CRC-32 of four words in a row: near copies mostly share it, other texts do not."""
    words = words_of(text)
    return min(crc32(b" ".join(words[i : i + 4])) for i in range(max(1, len(words) - 3)))


def _sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``text, toxic`` of at most ``max_rows`` labelled documents outside the held-out fold."""
    known = labels.filter(F.col("toxic").isin(0, 1) & (fold(F.col("doc_id"), HELD_OUT_FOLDS) != 0))
    marks = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).filter("doc_id IS NOT NULL")
    chosen = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def _mine(sample: DataFrame, max_terms: int) -> list[str]:
    """The terms most bound to toxic texts, by log-likelihood ratio.

    Only terms beyond what chance gives among so many are kept. Copies of one text count once: texts
    that share their smallest hash of four words in a row are taken as copies.
    """

    def count(batches):
        for b in batches:
            rows = [(sorted(terms_of(t)), int(y)) for t, y in zip(b["text"], b["toxic"])]
            tally: dict[str, list[int]] = {}
            for terms, y in rows:
                for t in terms:
                    tally.setdefault(t, [0, 0])[y] += 1
            yield pd.DataFrame(
                {"term": list(tally), "clean": [v[0] for v in tally.values()], "toxic": [v[1] for v in tally.values()]}
            )

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n0, n1 = max(sizes.get(0, 0), 1), max(sizes.get(1, 0), 1)
    counts = sample.mapInPandas(count, "term string, clean long, toxic long")
    counts = counts.groupBy("term").agg(F.sum("clean").alias("k0"), F.sum("toxic").alias("k1")).filter("k1 >= 3")
    part = lambda k, n: F.when(F.col(k) > 0, F.col(k) * F.log(F.col(k) * (n0 + n1) / ((F.col("k0") + F.col("k1")) * n)))
    ratio = 2 * (F.coalesce(part("k0", n0), F.lit(0.0)) + F.coalesce(part("k1", n1), F.lit(0.0)))
    ranked = counts.filter(F.col("k1") * n0 > 4 * F.col("k0") * n1).withColumn("ratio", ratio)
    least = 2 * float(np.log(20.0 * (n0 + n1)))  # about as many terms as 20 new ones a document
    return [r["term"] for r in ranked.filter(F.col("ratio") > least).orderBy(F.desc("ratio"), "term").limit(max_terms).collect()]


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAIN_ROWS) -> Model:
    """Fit on ``docs`` (``doc_id, text``) with ``labels`` (``doc_id, toxic``), without the held-out fold.

    With no usable label the fixed lexicons alone decide: each fired insult lexicon speaks for toxic.
    """
    ship_package(spark)
    sample = _sample(docs, labels, max_rows).withColumn("near", per_text(copy_mark, "long")("text"))
    sample = stage(spark, sample.dropDuplicates(["near", "toxic"]).drop("near"), "toxic-sample")
    terms = Terms(tuple(_mine(sample, MAX_TERMS)))
    width = len(terms.names) + FIXED_VOTERS

    def on(text: str | None) -> list[int]:
        """The features of the window that has most of them, as that is the one a score depends on."""
        return max(map(terms.on, windows(text)), key=len)

    rows = sample.select("toxic", per_text(on, "array<int>")("text").alias("on")).toPandas()
    x = np.zeros((len(rows), width), np.float32)
    for i, at in enumerate(rows["on"]):
        x[i, np.asarray(at, int)] = 1
    gold = rows["toxic"].to_numpy(float)
    if not 0 < gold.sum() < len(gold):
        weights = np.zeros(width + 1)
        weights[len(terms.names) : len(terms.names) + 3], weights[-1] = 4.0, -3.0
        return Model(terms, weights)
    # Mined terms vote in lexicons; the terms are dealt out in turn so that each lexicon has strong and weak ones.
    mined = [x[:, k : len(terms.names) : MINED_LEXICONS].max(1) for k in range(min(MINED_LEXICONS, len(terms.names)))]
    votes = np.column_stack([*mined, x[:, len(terms.names) :]]).astype(int)
    return Model(terms, fit_linear(x.astype(float), LabelModel(votes, gold).posterior(votes)))


def score_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    Null and blank texts get the score of a text without any sign of toxicity. Repeated rows stay
    repeated; other columns are not read.
    """
    model = fit(spark, docs, labels)
    scored = docs.select("doc_id", (fold(F.col("doc_id"), HELD_OUT_FOLDS) == 0).alias("held_out"), model.scorer()("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below 0.5, all columns as they were."""
    return docs.filter(fit(spark, docs, labels).scorer()("text") < 0.5)
