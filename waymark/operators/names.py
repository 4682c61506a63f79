"""Near-duplicate labels and column names under four string distances, and alias-column audits.

The strings compared are a vocabulary: distinct label values and column names. Pairs are not formed
all against all. Neighbours in two orders of the words first give an upper bound for each distance's k-th smallest
value. Then only words that share a rare character can be that close: each word is listed under the
characters that may be the rarest one it shares with a partner within the bounds, and pairs come from an equi-join on
them. The bounds are exact, so no pair is missed.
"""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StructField, StructType

from waymark.session import stage
from waymark.sources.landing import ship_package

LABEL_COLUMNS = ["Name", "Sport", "SubSport", "Device"]
METRICS = ["lcs", "jaccard", "cosine", "jaro"]


def lcs_distance(a: str, b: str) -> float:
    """len(a) + len(b) - 2 * (longest common subsequence)."""
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return float(len(a) + len(b) - 2 * prev[-1])


def jaccard_distance(a: str, b: str) -> float:
    sa, sb = set(a), set(b)
    union = sa | sb
    return 1.0 - len(sa & sb) / len(union) if union else 0.0


def cosine_distance(a: str, b: str) -> float:
    ca, cb = Counter(a), Counter(b)
    dot = sum(ca[k] * cb[k] for k in ca)
    na = math.sqrt(sum(v * v for v in ca.values()))
    nb = math.sqrt(sum(v * v for v in cb.values()))
    return 1.0 - dot / (na * nb) if na and nb else 1.0


def jaro_distance(a: str, b: str) -> float:
    """1 - Jaro similarity (no prefix bonus)."""
    if a == b:
        return 0.0
    la, lb = len(a), len(b)
    if la == 0 or lb == 0:
        return 1.0
    window = max(max(la, lb) // 2 - 1, 0)
    ma, mb = [False] * la, [False] * lb
    m = 0
    for i, ch in enumerate(a):
        for j in range(max(0, i - window), min(lb, i + window + 1)):
            if not mb[j] and b[j] == ch:
                ma[i] = mb[j] = True
                m += 1
                break
    if m == 0:
        return 1.0
    t, k = 0, 0
    for i in range(la):
        if ma[i]:
            while not mb[k]:
                k += 1
            if a[i] != b[k]:
                t += 1
            k += 1
    sim = (m / la + m / lb + (m - t / 2) / m) / 3.0
    return 1.0 - sim


@pandas_udf(StructType([StructField(m, DoubleType()) for m in METRICS]))
def string_distances(a: pd.Series, b: pd.Series) -> pd.DataFrame:
    rows = [(lcs_distance(x, y), jaccard_distance(x, y), cosine_distance(x, y), jaro_distance(x, y)) for x, y in zip(a, b)]
    return pd.DataFrame(rows, columns=METRICS)


def vocabulary(points: DataFrame, column_names: list[str], label_columns=LABEL_COLUMNS) -> DataFrame:
    """Distinct lower-cased labels and column names longer than one character (``s``)."""
    labels = points.select(F.explode(F.array(*[F.col(c) for c in label_columns if c in points.columns])).alias("s"))
    names = points.sparkSession.createDataFrame([(c,) for c in column_names], "s string")
    words = labels.unionByName(names).select(F.lower("s").alias("s"))
    return words.filter(F.char_length("s") > 1).distinct()


# The most frequent letters, in this order. Rare characters make the shortest lists, so these are compared last.
FREQUENT = " etaoinsrhldcumfpgwybvkxjqz"
NO_LIMIT = float("inf")
NEIGHBOURS = 8


def rare_first(word: str) -> list[str]:
    """The distinct characters of a word, those outside ``FREQUENT`` first."""
    return sorted(set(word), key=lambda c: (c in FREQUENT, -FREQUENT.find(c), c))


def partner_keys(word: str, limits: dict[str, float]) -> list[str]:
    """The characters that can be the rarest one shared with a word within any of the limits.

    The empty key stands for words that share nothing. A pair that shares only the characters from one place of
    ``rare_first`` on has at least the distances computed here.
    """
    counts, order = Counter(word), rare_first(word)
    norm = sum(n * n for n in counts.values())
    keys = []
    for i, key in enumerate([*order, ""]):
        shared = [counts[c] for c in order[i:]]
        mass = sum(shared) / len(word)
        least = {
            "lcs": len(word) - sum(shared),
            "jaccard": 1 - len(shared) / len(order),
            "cosine": 1 - math.sqrt(sum(n * n for n in shared) / norm),
            "jaro": 1 - (mass + 2) / 3 if shared else 1.0,
        }
        if any(least[m] <= limits[m] + 1e-9 for m in METRICS):
            keys.append(key)
    return keys


def neighbours(vocab: DataFrame) -> DataFrame:
    """``a, b``: pairs of words that stand close in the alphabet, or whose sorted characters do."""
    letters = F.concat_ws("", F.array_sort(F.array_distinct(F.split("s", ""))))
    words = vocab.withColumn("letters", letters)

    def close(order: str) -> DataFrame:
        window = Window.partitionBy(F.substring(order, 1, 1)).orderBy(order, "s")
        following = F.array_compact(F.array(*[F.lead("s", i).over(window) for i in range(1, NEIGHBOURS + 1)]))
        pairs = words.select("s", following.alias("next")).select("s", F.explode("next").alias("t"))
        return pairs.select(F.least("s", "t").alias("a"), F.greatest("s", "t").alias("b"))

    return close("s").union(close("letters")).distinct()


def distances(pairs: DataFrame) -> DataFrame:
    """``metric, a, b, distance`` for pairs ``a, b``."""
    scored = pairs.select("a", "b", string_distances("a", "b").alias("d"))
    each = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"d.{m}").alias("distance")) for m in METRICS])
    return scored.select("a", "b", F.explode(each).alias("m")).select("m.metric", "a", "b", "m.distance")


def kth_smallest(long: DataFrame, k: int) -> DataFrame:
    """``metric, limit, n``: each metric's k-th smallest distance, or its largest of ``n`` where there are fewer."""
    ranked = long.withColumn("r", F.row_number().over(Window.partitionBy("metric").orderBy("distance")))
    return ranked.filter(F.col("r") <= k).groupBy("metric").agg(F.max("distance").alias("limit"), F.count("*").alias("n"))


def candidate_pairs(vocab: DataFrame, limits: dict[str, float]) -> DataFrame:
    """``a, b``, ``a < b``: every pair within any of the limits, each once, and some others."""

    @pandas_udf("struct<keys:array<string>,chars:array<string>>")
    def listed(words: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"keys": [partner_keys(w, limits) for w in words], "chars": [rare_first(w) for w in words]})

    words = vocab.select("s", listed("s").alias("l")).select("s", "l.chars", F.explode("l.keys").alias("key"))
    a, b = words.alias("a"), words.alias("b")
    rarest = F.coalesce(F.get(F.array_intersect("a.chars", "b.chars"), F.lit(0)), F.lit(""))
    met = (F.col("a.key") == F.col("b.key")) & (F.col("a.s") < F.col("b.s")) & (F.col("a.key") == rarest)
    return a.join(b, met).select(F.col("a.s").alias("a"), F.col("b.s").alias("b"))


def similar_names(vocab: DataFrame, k: int = 40) -> DataFrame:
    """``metric, a, b, distance`` for the pairs at or below each metric's k-th smallest distance."""
    spark = vocab.sparkSession
    ship_package(spark)
    vocab = stage(spark, vocab, "vocabulary")
    found = {r.metric: r.limit for r in kth_smallest(distances(neighbours(vocab)), k).collect() if r.n == k}
    limits = {m: found.get(m, NO_LIMIT) for m in METRICS}
    long = stage(spark, distances(candidate_pairs(vocab, limits)), "name-distances")
    return long.join(kth_smallest(long, k), "metric").filter(F.col("distance") <= F.col("limit")).drop("limit", "n")


# Alias columns audited against their canonical column: (canonical, alias).
SYNONYM_PAIRS = [
    ("RMSSD", "RMSSD.ms"), ("RMSSD_H", "RMSSD_H.ms"), ("SDNN", "SDNN.ms"), ("SDSD", "SDSD.ms"),
    ("hrv_rmssd30s", "hrv_rmssd30s.ms"), ("hrv_s", "hrv_s.ms"), ("pNN20", "pNN20.%"), ("pNN50", "pNN50.%"),
    ("Ectopic-R", "Ectopic-R.#"), ("LnRMSSD", "LnRMSSD.#"), ("NN20", "NN20.#"), ("NN50", "NN50.#"),
    ("AvgPulse", "AvgPulse.bpm"), ("hrv_hr", "hrv_hr.bpm"), ("TEMP", "temperature"), ("GRIT", "grit"),
    ("FLOW", "flow"), ("HR", "heart_rate"), ("Daniels.EqP", "Daniels.Points"),
]


def synonym_audit(df: DataFrame, pairs=SYNONYM_PAIRS) -> DataFrame:
    """Per alias pair present in ``df``: rows with both, with each alone, value ranges, and files to re-ingest.

    Column names are matched exactly (the stored names are case-insensitive,
    so a pair that differs only in case is the same column and skipped).
    """
    cols = set(df.columns)
    parts = []
    for canon, alias in pairs:
        has_c, has_a = canon in cols, alias in cols
        if not (has_c or has_a) or canon.lower() == alias.lower():
            continue
        c = F.col(f"`{canon}`") if has_c else F.lit(None).cast("double")
        a = F.col(f"`{alias}`") if has_a else F.lit(None).cast("double")
        agg = df.agg(
            F.count_if(c.isNotNull() & a.isNotNull()).alias("rows_both"),
            F.count_if(c.isNotNull() & a.isNull()).alias("rows_canonical_only"),
            F.count_if(c.isNull() & a.isNotNull()).alias("rows_alias_only"),
            F.min(c.cast("double")).alias("canonical_min"), F.max(c.cast("double")).alias("canonical_max"),
            F.percentile_approx(c.cast("double"), 0.5).alias("canonical_median"),
            F.min(a.cast("double")).alias("alias_min"), F.max(a.cast("double")).alias("alias_max"),
            F.percentile_approx(a.cast("double"), 0.5).alias("alias_median"),
            F.count_distinct(F.when(a.isNotNull(), F.col("fid"))).alias("files_to_reingest"),
        )
        parts.append(agg.select(F.lit(canon).alias("canonical"), F.lit(alias).alias("alias"),
                                F.lit(has_c).alias("canonical_present"), F.lit(has_a).alias("alias_present"), "*"))
    if not parts:
        return df.sparkSession.createDataFrame(
            [], "canonical string, alias string, canonical_present boolean, alias_present boolean, rows_both bigint, "
                "rows_canonical_only bigint, rows_alias_only bigint, canonical_min double, canonical_max double, "
                "canonical_median double, alias_min double, alias_max double, alias_median double, files_to_reingest bigint"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def alias_files(df: DataFrame, files: DataFrame, pairs=SYNONYM_PAIRS) -> DataFrame:
    """``canonical, alias, fid, file, year``: the stored files, by year, that still hold values under an alias."""
    held = [
        F.when(F.col(f"`{a}`").isNotNull(), F.struct(F.lit(c).alias("canonical"), F.lit(a).alias("alias")))
        for c, a in pairs
        if a in df.columns and a.lower() != c.lower()
    ]
    found = F.array_compact(F.array(*held)) if held else F.array().cast("array<struct<canonical:string,alias:string>>")
    rows = df.select("fid", F.year("time").alias("year"), F.explode(found).alias("p")).distinct()
    return rows.join(files.select("fid", "file"), "fid", "left").select("p.canonical", "p.alias", "fid", "file", "year")
