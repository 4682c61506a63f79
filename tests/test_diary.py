"""Outings, frequent places, power curves and sport guesses on tables and on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.oracle import assert_same
from waymark.operators import diary, power, sports
from waymark.plans import people as jobs

START = dt.datetime(2024, 12, 31, 23, 50, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize(
    "job,sql", [(jobs.training_diary, jobs.TRAINING_DIARY_SQL), (jobs.frequent_places, jobs.FREQUENT_PLACES_SQL)]
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, scale, job, sql):
    root = os.path.join(data_root, scale)
    assert_same(job(spark, root), root, sql, digits=3)


def climb(mark, alts):
    """Ascent and last mark, one altitude after the other."""
    gain = 0.0
    for a in alts:
        if mark is None or a < mark:
            mark = a
        elif round(a - mark, 2) >= diary.CLIMB:
            gain, mark = gain + a - mark, a
    return gain, mark


@given(st.lists(st.integers(0, 120), min_size=1, max_size=40), st.integers(-20, 140))
def test_climbs_hold_for_any_mark_before(alts, mark):
    alts, mark = [a / 10 for a in alts], mark / 10
    move = next((c for c in diary.climbs(alts) if c[0] < mark or round(c[0] - mark, 2) >= diary.CLIMB), None)
    found = (0.0, mark) if move is None else (max(0.0, move[0] - mark) + move[1], move[2])
    assert found == pytest.approx(climb(mark, alts))


def test_outing_over_midnight_is_one(spark):
    rows = [("a", START + dt.timedelta(minutes=m), 23.0 + m / 1000, 38.0, 100.0 + m / 5, 100.0 + m, s) for m, s in
            [(0, "run"), (9, None), (12, "walk"), (36, "walk"), (66, "run"), (97, None)]]
    kind = "person string, time timestamp, X_LON double, Y_LAT double, ALT double, HR double, Sport string"
    first, second = diary.diary(spark.createDataFrame(rows, kind)).orderBy("start_time").collect()
    assert (first.sport, first.max_hr, round(first.mean_hr, 1), round(first.ascent, 1)) == ("run", 166.0, 124.6, 13.2)
    assert 5770 < first.distance < 5800 and second.distance == 0 and second.sport is None
    assert diary.diary(spark.createDataFrame([], kind)).count() == 0


def test_power_curve_equals_second_by_second_average(spark):
    rng = np.random.default_rng(5)
    base = int(START.timestamp())
    rows, want = [], {}
    for path in ["/t/GoldenCheetah/ann/a.fit", "/t/GoldenCheetah/ann/b.fit", "/t/c.gpx"]:
        at = np.cumsum(rng.choice([1, 1, 1, 4, 25], 600)) + base
        watts = rng.integers(0, 400, 600)
        rows += [(path, int(a), float(w)) for a, w in zip(at, watts)] + [(path, int(at[0]), -1.0), (path, int(at[5]), None)]
        second = np.zeros(at[-1] - at[0] + 1)
        for a, w, end in zip(at, watts, [*at[1:], at[-1]]):
            second[a - at[0] : min(a + 10, end) - at[0]] = w
        for a in at:
            for n in power.LENGTHS:
                if a + n <= at[-1]:
                    key = ("ann" if "ann" in path else None, dt.datetime.fromtimestamp(a, dt.timezone.utc).year, n)
                    entry = (-second[a - at[0] : a - at[0] + n].mean(), int(a), path)
                    want[key] = min(want.get(key, entry), entry)
    samples = spark.createDataFrame(rows, "file string, at long, watts double").selectExpr("file", "timestamp_seconds(at) AS time", "watts")
    got = power.power_curve(samples).selectExpr("*", "unix_seconds(start_time) AS at").collect()
    assert {(r.person, r.year, r.seconds): (r.at, r.file, round(r.watts, 4)) for r in got} == {
        k: (at, path, round(-w, 4)) for k, (w, at, path) in want.items()
    }
    assert power.power_curve(samples.limit(0)).count() == 0


def test_power_curve_of_sensor_uploads(spark, sf001):
    rows = jobs.power_curve(spark, sf001).toPandas()
    assert len(rows) and not rows.duplicated(["person", "year", "seconds"]).any()
    assert set(rows["seconds"]) <= set(power.LENGTHS)


def test_files_that_meet_do_not_teach_each_other(spark):
    """Sport counts per file equal a plain count over all labelled files apart from it in time."""
    rng = np.random.default_rng(8)
    first = rng.integers(0, 40, 60) * 10**12
    files = pd.DataFrame({
        "fid": range(60), "first": first, "last": first + rng.integers(0, 5, 60) * 10**12,
        "speed": rng.choice([4.0, 10.0, 25.0], 60), "known": rng.choice(["hiking", "running", None], 60),
    })
    table = spark.createDataFrame(files.astype(object).where(files.notna(), None), "fid long, first long, last long, speed double, known string")
    got = {(r.fid, r.level, r.known): r.n for r in sports._apart(table, table.filter("known IS NOT NULL")).collect() if r.n}
    want: dict = {}
    for a in files.itertuples():
        for b in files[files["known"].notna()].itertuples():
            if b.last < a.first or b.first > a.last:
                for level in [0, 1, 2] if a.speed == b.speed else [2]:
                    want[a.fid, level, b.known] = want.get((a.fid, level, b.known), 0) + 1
    assert got == want


def test_sport_guesses_are_mostly_right(spark, data_root):
    rows = jobs.guess_missing_sports(spark, os.path.join(data_root, "sf0.1")).toPandas()
    known = rows[rows["known"].notna()]
    assert rows["fid"].is_unique and rows["guess"].notna().all() and len(known) >= 100
    assert (known["known"] == known["guess"]).mean() > 0.9
