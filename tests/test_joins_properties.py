"""Bucketed joins against brute force on random inputs, whatever the bucket width."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from waymark.operators.duplicates import overlapping_pairs, time_blocks

T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("bucket", [60, 3600, 86400])
def test_interval_overlaps_equal_brute_force(spark, bucket):
    rng = random.Random(bucket)
    ranges = []
    for fid in range(1, 121):
        start = rng.randint(0, 5 * 86400)
        length = rng.choice([0, 0, rng.randint(1, 600), rng.randint(600, 3 * 86400)])
        ranges.append((fid, T0 + dt.timedelta(seconds=start), T0 + dt.timedelta(seconds=start + length)))
    df = spark.createDataFrame(ranges, "fid long, start timestamp, end timestamp")
    got = sorted((r.fid_a, r.fid_b) for r in overlapping_pairs(df, bucket).collect())
    want = sorted((a[0], b[0]) for a in ranges for b in ranges if a[0] < b[0] and a[1] <= b[2] and b[1] <= a[2])
    assert got == want


def test_long_ranges_take_few_rows(spark):
    hour, ten_years = 3600, 10 * 365 * 86400
    ranges = [(i, T0 + dt.timedelta(seconds=i * hour), T0 + dt.timedelta(seconds=i * hour + (ten_years if i % 50 == 0 else 900)))
              for i in range(200)]
    pairs = overlapping_pairs(spark.createDataFrame(ranges, "fid long, start timestamp, end timestamp"))
    want = {(a[0], b[0]) for a in ranges for b in ranges if a[0] < b[0] and a[1] <= b[2] and b[1] <= a[2]}
    got = [tuple(r) for r in pairs.collect()]
    assert len(got) == len(want) and set(got) == want
    one = spark.createDataFrame([(1, T0, T0 + dt.timedelta(seconds=ten_years))], "fid long, start timestamp, end timestamp")
    assert time_blocks(one).count() <= 4


def test_nearest_time_per_person_equals_brute_force(spark, monkeypatch):
    from waymark.operators import asof

    monkeypatch.setattr(asof, "BLOCK_BUCKETS", 5)
    rng = random.Random(3)
    people = ["ann", "bob", "cem"]
    right = [(rng.choice(people), rng.randint(0, 10**6)) for _ in range(80)]
    left = [(rng.choice(people), rng.randint(-(10**5), 11 * 10**5)) for _ in range(200)] + [("dan", 5)]
    at = lambda rows: spark.createDataFrame([(p, T0 + dt.timedelta(seconds=s)) for p, s in rows], "person string, time timestamp")
    found = asof.nearest_time(at(left), at(right), "time", by=("person",))
    seconds = lambda c: F.unix_seconds(c) - int(T0.timestamp())
    got = {(r.person, r.t): r.n for r in found.select("person", seconds("time").alias("t"), seconds("nearest_time").alias("n")).collect()}
    best = lambda p, s: min((x for q, x in right if q == p), key=lambda x: (abs(x - s), x), default=None)
    assert got == {(p, s): best(p, s) for p, s in left}


@pytest.mark.parametrize("bucket", [30, 600, 86400])
def test_nearest_time_and_gap_fill_equal_brute_force(spark, bucket):
    from waymark.operators.asof import fill_gaps, nearest_time

    rng = random.Random(bucket + 1)
    right = sorted({rng.randint(0, 20000) for _ in range(60)})
    left = [rng.randint(-500, 21000) for _ in range(200)] + right[:5]
    ldf = spark.createDataFrame([(T0 + dt.timedelta(seconds=s),) for s in left], "Time timestamp")
    rdf = spark.createDataFrame([(T0 + dt.timedelta(seconds=s),) for s in right], "time timestamp")
    base = int(T0.timestamp())
    out = nearest_time(ldf, rdf, bucket_seconds=bucket).select(
        (F.unix_seconds("Time") - base).alias("t"), (F.unix_seconds("nearest_time") - base).alias("n"), "gap_seconds")
    got = sorted((float(r.t), float(r.n), r.gap_seconds) for r in out.collect())
    want = []
    for s in left:
        best = min(right, key=lambda x: (abs(x - s), x))
        want.append((float(s), float(best), float(abs(best - s))))
    assert got == sorted(want)
    kept = sorted(float(r.t) for r in fill_gaps(ldf, rdf, threshold=240).select(
        (F.unix_seconds("Time") - base).alias("t")).collect())
    assert kept == sorted(float(s) for s in left if all(abs(s - x) >= 240 for x in right))


def test_waypoint_boxes_equal_brute_force_with_boundaries(spark):
    from waymark.functions.geo import EARTH_A
    from waymark.operators.spatial import tracks_near_waypoints

    import math

    rng = random.Random(5)
    wps = [(f"w{i}", None, rng.uniform(-50000, 50000), rng.uniform(4e6, 4.1e6)) for i in range(15)]
    pts = []
    for fid in range(1, 200):
        w = rng.choice(wps)
        dx = rng.choice([rng.uniform(-45, 45), 30.0, -30.0, 29.999])
        dy = rng.uniform(-45, 45)
        x, y = w[2] + dx, w[3] + dy
        lon = math.degrees(x / EARTH_A)
        lat = math.degrees(2 * math.atan(math.exp(y / EARTH_A)) - math.pi / 2)
        pts.append((fid, T0, lon, lat))
    pdf = spark.createDataFrame(pts, "fid long, time timestamp, X_LON double, Y_LAT double")
    wdf = spark.createDataFrame(wps, "name string, Region string, X double, Y double")
    got = sorted((r.name, r.fid) for r in tracks_near_waypoints(pdf, wdf).collect())
    proj = spark.createDataFrame(pts, "fid long, time timestamp, X_LON double, Y_LAT double").selectExpr(
        "fid", "6378137 * radians(X_LON) AS x", "6378137 * ln(tan(pi() / 4 + radians(Y_LAT) / 2)) AS y").collect()
    want = sorted({(w[0], p.fid) for w in wps for p in proj if abs(p.x - w[2]) < 30 and abs(p.y - w[3]) < 30})
    assert got == want
