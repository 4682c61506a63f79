"""Periodic runs against a search of every period and place."""

from __future__ import annotations

import random

from waymark.llm import repeats


def all_runs(words):
    found = []
    for period in range(1, len(words) // repeats.MIN_TURNS + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(repeats.MIN_WORDS, repeats.MIN_TURNS * period):
                part = words[start : start + length]
                if not any(part[g:] == part[:-g] for g in range(1, period)):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng):
    """Made-up text of short patterns, each written several times over."""
    words = []
    while len(words) < rng.randint(0, 120):
        pattern = [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(1, 12))]
        words += pattern * rng.randint(1, 6) + rng.choices("abc", k=rng.randint(0, 2))
    return " ".join(words)


def test_runs_equal_brute_force(spark):
    rng = random.Random(8)
    texts = [repetitive(rng) for _ in range(800)] + [None, "", " \t\n", "a", "Line one.\nLine two.\n" * 9, "x " * 30_000, "one two three four five six"]
    rows = [(i, t, "n") for i, t in enumerate(texts)] + [(1, texts[1], "n"), (None, "b b b b b b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")  # "runs" clashes with a result's name
    got = repeats.repeated_runs(spark, docs).collect()
    assert len(got) == len(rows)
    for r in got:
        text = "b b b b b b" if r.doc_id is None else texts[r.doc_id]
        words = (text or "").split()
        runs = [(x.start, x.length, x.period) for x in r.runs]
        assert runs == ([(0, 30_000, 1)] if len(words) == 30_000 else all_runs(words))
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.n_words == len(words) and r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2]), default=(None,) * 3)
        assert (r.strongest.start, r.strongest.length, r.strongest.period) == best


def test_digest_and_no_documents(spark):
    import hashlib

    docs = spark.createDataFrame([(1, "x a b a b a b a b a y"), (2, None)], "doc_id long, text string")
    one, none = repeats.run_digest(spark, docs).orderBy("doc_id").collect()
    assert tuple(one)[:6] == (1, 1, 1, 9, 2, 4500)
    assert one.runs_sha256 == hashlib.sha256(b"1,9,2\n").hexdigest() and one.collapsed_sha256 == hashlib.sha256(b"x a b y").hexdigest()
    assert tuple(none)[:6] == (2, 0, None, None, None, None) and none.runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert repeats.run_digest(spark, docs.limit(0)).count() == 0
