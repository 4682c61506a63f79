"""Presence grids against their DuckDB statements and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from waymark.operators import grid


def _ts(s):
    return dt.datetime.fromisoformat("2024-01-01T" + s).replace(tzinfo=dt.timezone.utc)


def test_hand_worked_grid_at_50m(spark):
    # Points given directly in Mercator metres; datasets and sports as in a small worked example.
    rows = [
        ("GPX repo", None, "00:00:05", 110.0, 210.0),
        ("GPX repo", None, "00:00:45", 140.0, 240.0),
        ("GPX repo", None, "00:00:55", 120.0, 220.0),
        ("GPX repo", None, "00:01:05", 120.0, 220.0),
        ("GoldenCheetah imports", "running", "00:00:05", 110.0, 210.0),
        ("GoldenCheetah imports", "cycling", "00:00:10", 110.0, 210.0),
        (None, None, "00:00:05", -15.0, 210.0),
    ]
    gp = spark.createDataFrame(
        [(1, _ts(t), x, y, d, s) for d, s, t, x, y in rows],
        "fid long, time timestamp, X double, Y double, dataset string, Sport string",
    )
    bins = grid.spacetime_bins(gp, [50])
    static = {(r.X, r.Y, r.dataset): (r.N, r.First_time, r.Last_time) for r in grid.static_grid(bins).collect()}
    assert static[(125.0, 225.0, "GPX repo")][0] == 3
    assert static[(125.0, 225.0, "GoldenCheetah imports")][0] == 2
    assert static[(-25.0, 225.0, None)][0] == 1
    layers = grid.grid_layers(grid.static_grid(bins)).groupBy("layer").count().collect()
    assert {r.layer: r["count"] for r in layers} == {"ALL": 3, "Other": 1, "Train": 2}
    assert grid.temporal_grid(bins).count() == 5
    assert grid.temporal_grid(bins).agg(F.sum("N")).first()[0] == 6


def test_samples_are_shuffled_before_they_are_fanned_out(spark, capsys):
    gp = spark.range(3).selectExpr("timestamp_seconds(id * 90000) AS time", "id * 1e5 AS X", "id * 1e5 AS Y", "'GPX repo' AS dataset", "'running' AS Sport")
    for bins in (grid.spacetime_bins(gp), grid.temporal_grid(grid.daily_bins(gp))):
        bins.explain()
        plan = capsys.readouterr().out
        assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")
