"""Balanced shards: equal texts stay together, sizes are as even as the texts allow, slots have no gaps."""

from __future__ import annotations

import random
import zlib
from itertools import combinations

from pyspark.sql import functions as F

from waymark.llm import sharding


def placed(spark, rows, shards):
    return sharding.shard_documents(spark, spark.createDataFrame(rows, "doc_id long, text string, shard string"), shards).collect()


def test_shards_keep_copies_together_and_are_even(spark):
    rng = random.Random(6)
    rows = [(i, "".join(rng.choices("abcdé ", k=rng.randint(0, 80))), "x") for i in range(3000)]
    rows += [(5000 + i, "a text in a third of all rows", "x") for i in range(1500)] + [(7000, None, None), (7001, "", "x"), (7001, "", "x")]
    got = placed(spark, rows, 8)
    text = {i: t or "" for i, t, _ in rows}
    assert len(got) == len(rows)
    assert all(r.size == len(text[r.doc_id].encode()) + 1 and r.text_crc32 == zlib.crc32(text[r.doc_id].encode()) for r in got)
    homes, loads = {}, [0] * 8
    for r in got:
        homes.setdefault(text[r.doc_id], set()).add(r.shard)
        loads[r.shard] += r.size
    assert all(len(s) == 1 for s in homes.values())
    for s in range(8):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots)))
    others = sorted(loads)[:-1]  # the frequent text has a shard of its own
    assert max(others) < 1.03 * min(others)


def test_capacity_and_cuts_equal_brute_force(spark):
    rng = random.Random(7)
    cases = [([rng.randint(1, 30) for _ in range(rng.randint(1, 9))], rng.randint(1, 5)) for _ in range(25)]
    for sizes, shards in cases:
        parts = [
            [sum(sizes[a:b]) for a, b in zip((0, *cut), (*cut, len(sizes)))]
            for k in range(min(shards, len(sizes)))
            for cut in combinations(range(1, len(sizes)), k)
        ]
        least = min(max(p) for p in parts)
        column = F.array(*[F.lit(s).cast("long") for s in sizes])
        row = spark.range(1).select(
            sharding.smallest_capacity(column, shards).alias("capacity"),
            sharding.cut_places(column, least, shards, sum(sizes) / shards).alias("cuts"),
        ).first()
        loads = [sum(sizes[a:b]) for a, b in zip((0, *row.cuts), (*row.cuts, len(sizes)))]
        assert row.capacity == least and len(loads) <= shards and max(loads) <= least


def test_few_and_no_documents(spark):
    assert placed(spark, [], 16) == []
    assert [(r.doc_id, r.slot) for r in placed(spark, [(1, "one", None)], 16)] == [(1, 0)]
    assert {r.shard for r in placed(spark, [(i, "same", None) for i in range(5)], 4)} <= {0, 1, 2, 3}
