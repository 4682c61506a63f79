"""String distances and the closest-pairs job against a brute-force pass over the same vocabulary."""

from __future__ import annotations

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from waymark.operators import names


def test_worked_example():
    a, b = "rmssd", "rmssd_h"
    got = (names.lcs_distance(a, b), names.jaccard_distance(a, b), names.cosine_distance(a, b), names.jaro_distance(a, b))
    assert [round(x, 4) for x in got] == [2.0, 0.3333, 0.1181, 0.0952]


def test_jaro_transpositions():
    assert round(1 - names.jaro_distance("martha", "marhta"), 4) == 0.9444
    assert names.jaro_distance("abc", "xyz") == 1.0


@pytest.mark.parametrize("k", [1, 40, 10**6])
def test_close_pairs_of_random_words_equal_brute_force(spark, k):
    rng = random.Random(k)
    stock = ["abcdez", "éü_ ab", "tea"]
    words = sorted({"".join(rng.choices(rng.choice(stock), k=rng.randint(2, 9))) for _ in range(150)} | {"qq", "xyz"})
    fns = {m: getattr(names, f"{m}_distance") for m in names.METRICS}
    want = set()
    for m, fn in fns.items():
        scored = sorted((fn(a, b), a, b) for a, b in itertools.combinations(words, 2))
        want |= {(m, a, b) for d, a, b in scored if d <= scored[min(k, len(scored)) - 1][0]}
    got = names.similar_names(spark.createDataFrame([(w,) for w in words], "s string"), k)
    assert sorted((r.metric, r.a, r.b) for r in got.collect()) == sorted(want)


def test_candidates_are_joined_on_shared_characters(spark):
    words = spark.createDataFrame([("running",), ("runing",), ("cycling",), ("ab",)], "s string")
    pairs = names.candidate_pairs(words, dict(zip(names.METRICS, (1.0, 0.1, 0.1, 0.1))))
    got = [tuple(r) for r in pairs.collect()]
    assert ("runing", "running") in got and len(got) == len(set(got)) and not any("ab" in pair for pair in got)
    plan = pairs._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_files_that_hold_aliases_are_named(spark):
    rows = [(1, "2024-01-01", 1.0, None), (1, "2024-05-01", 2.0, None), (1, "2025-01-01", 2.0, 3.0), (2, "2025-01-01", None, 3.0)]
    points = spark.createDataFrame(rows, "fid long, time string, `RMSSD.ms` double, RMSSD double").withColumn(
        "time", F.col("time").cast("timestamp"))
    files = spark.createDataFrame([(1, "/a.json")], "fid long, file string")
    found = sorted(map(tuple, names.alias_files(points, files).collect()))
    assert found == [("RMSSD", "RMSSD.ms", 1, "/a.json", 2024), ("RMSSD", "RMSSD.ms", 1, "/a.json", 2025)]
    assert names.alias_files(points.drop("RMSSD.ms"), files).count() == 0
