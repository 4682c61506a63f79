"""Time and place joins against their DuckDB statements, brute force and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from waymark.operators import asof
from waymark.plans import places

CASES = [
    (places.nearest_time_join, places.NEAREST_TIME_JOIN_SQL),
    (places.import_location_history, places.IMPORT_LOCATION_HISTORY_SQL),
    (places.tracks_near_waypoints, places.TRACKS_NEAR_WAYPOINTS_SQL),
    (places.points_in_flagged_cells, places.POINTS_IN_FLAGGED_CELLS_SQL),
    (places.update_ignore_list, places.UPDATE_IGNORE_LIST_SQL),
    (places.export_waypoint_tracks, places.EXPORT_WAYPOINT_TRACKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, scale, job, sql):
    root = os.path.join(data_root, scale)
    assert_same(job(spark, root), root, sql, digits=3)


def _t(sec):
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=sec)


def test_nearest_time_crosses_empty_buckets_and_prefers_earlier(spark):
    left = spark.createDataFrame([(_t(s),) for s in [0, 5000, 20000, 30000, 30000]], "Time timestamp")
    right = spark.createDataFrame([(_t(s),) for s in [10, 9000, 29000, 31000]], "time timestamp")
    got = sorted(
        (r.s, r.n, r.gap_seconds)
        for r in asof.nearest_time(left, right, bucket_seconds=600)
        .select((F.unix_seconds("Time") - F.lit(1704067200)).alias("s"),
                (F.unix_seconds("nearest_time") - F.lit(1704067200)).alias("n"), "gap_seconds")
        .collect()
    )
    assert got == [(0, 10, 10.0), (5000, 9000, 4000.0), (20000, 29000, 9000.0), (30000, 29000, 1000.0), (30000, 29000, 1000.0)]


def test_fill_gaps_keeps_exactly_threshold(spark):
    pos = spark.createDataFrame([(_t(s),) for s in [0, 239, 240, 481, 1000]], "Time timestamp")
    stored = spark.createDataFrame([(_t(s),) for s in [0, 480]], "time timestamp")
    kept = sorted(r.s for r in asof.fill_gaps(pos, stored).select(
        (F.unix_seconds("Time") - F.lit(1704067200)).alias("s")).collect())
    assert kept == [240, 1000]


def test_waypoint_gpx_documents_are_ordered(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.01")
    out = str(tmp_path / "gpx")
    summary = places.export_waypoint_tracks(spark, root, out_dir=out).collect()
    assert summary
    for row in summary:
        parts = glob.glob(os.path.join(out, f"fid={row.fid}", "part-*"))
        assert len(parts) == 1
        text = open(parts[0]).read()
        assert text.startswith("<?xml") and text.rstrip().endswith("</gpx>")
        assert text.count("<trkpt ") == row.n_points
        times = [seg.split("</time>")[0] for seg in text.split("<time>")[1:]]
        assert times == sorted(times)


def test_samples_become_gpx_text_after_sorting(spark):
    from waymark.sinks.gpx import gpx_lines

    pts = spark.sql("SELECT 5L AS fid, timestamp_seconds(60 - id) AS time, 1.0D AS X_LON, 2.0D AS Y_LAT, CAST(NULL AS DOUBLE) AS ALT FROM range(2)")
    lines = gpx_lines(pts)
    values = [r.value for r in lines.collect()]
    assert lines.columns == ["fid", "value"]
    assert "<name>5</name>" in values[0] and "00:00:59Z" in values[1] and "00:01:00Z" in values[2] and values[3].endswith("</gpx>")


def test_samples_of_a_long_file_are_spread_over_tasks(spark, sf0001):
    from waymark.sources.store import Store

    plan = places.waypoint_track_points(Store(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(fid#" in plan and ", time#" in plan.split("hashpartitioning(fid#", 1)[1].split(")", 1)[0]
