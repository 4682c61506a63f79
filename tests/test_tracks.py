"""Track and quality jobs against their DuckDB statements, plus hand-worked kinematics."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from waymark.operators import tracks
from waymark.plans import tracks as jobs


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.project_mercator, jobs.PROJECT_MERCATOR_SQL),
        (jobs.mask_invalid_coords, jobs.MASK_INVALID_COORDS_SQL),
        (jobs.file_stats, jobs.FILE_STATS_SQL),
        (jobs.track_kinematics, jobs.TRACK_KINEMATICS_SQL),
        (jobs.speed_outlier_points, jobs.SPEED_OUTLIER_POINTS_SQL),
        (jobs.speed_outliers, jobs.SPEED_OUTLIERS_SQL),
        (jobs.jump_outliers, jobs.JUMP_OUTLIERS_SQL),
        (jobs.tail_histogram, jobs.TAIL_HISTOGRAM_SQL),
        (jobs.altitude_outliers, jobs.ALTITUDE_OUTLIERS_SQL),
        (jobs.time_anomalies, jobs.TIME_ANOMALIES_SQL),
        (jobs.track_lines, jobs.TRACK_LINES_SQL),
        (jobs.history_day_lines, jobs.HISTORY_DAY_LINES_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_track_jobs_match_sql(spark, data_root, scale, job, sql):
    import os

    root = os.path.join(data_root, scale)
    assert_same(job(spark, root), root, sql, digits=3)


T0 = 1704067200  # 2024-01-01 00:00:00 UTC


def _t(sec):
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=sec)


def test_hand_worked_steps(spark):
    rows = [
        (1, _t(0), 23.0, 38.0),
        (1, _t(30), 23.001, 38.001),
        (1, _t(30), 23.002, 38.001),  # moved in 0 s
        (1, _t(35), 23.002, 38.001),  # still for 5 s
        (1, _t(40), None, None),  # no fix
        (2, _t(0), 0.0, 0.0),
        (2, _t(10), 1.0, 0.0),
        (3, _t(0), 0.0, 0.0),
        (3, _t(86400 * 3), 0.0, 1.0),  # previous located point lies in an earlier chunk
    ]
    df = spark.createDataFrame(rows, "fid long, time timestamp, X_LON double, Y_LAT double")
    out = tracks.step_kinematics(df).withColumn("t", F.unix_seconds("time") - F.lit(T0))
    got = {(r.fid, r.t, r.X_LON): r for r in out.collect()}
    first = got[(1, 0, 23.0)]
    assert first.dist_2D == 0 and first.timediff == 0 and math.isnan(first.kph_2D)
    second = got[(1, 30, 23.001)]
    assert abs(second.dist_2D - 141.544) < 0.01 and abs(second.kph_2D - 16.985) < 0.001
    assert got[(1, 30, 23.002)].kph_2D == float("inf")
    assert got[(1, 35, 23.002)].kph_2D == 0.0
    assert got[(1, 40, None)].dist_2D is None
    assert abs(got[(2, 10, 1.0)].dist_2D - 111319.491) < 0.01
    assert abs(got[(3, 86400 * 3, 0.0)].dist_2D - 110573.138) < 0.01
