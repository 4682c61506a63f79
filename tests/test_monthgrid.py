"""A grid stored by month: what an update rewrites, months that run empty, and a stop."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.oracle import spark_rows
from waymark.operators import grid
from waymark.plans import monthgrid
from waymark.session import prepare


def test_only_months_of_changed_files_are_rewritten(spark, tmp_path, monkeypatch):
    prepare(spark)
    # Made-up samples: file 1 in January, 2 in January and February, 3 in March, 4 without a time.
    at = lambda month, minute: dt.datetime(2024, month, 5, 10, minute, tzinfo=dt.timezone.utc)
    times = [(1, at(1, 0)), (1, at(1, 9)), (2, at(1, 0)), (2, at(2, 3)), (3, at(3, 0)), (4, None)]
    points = spark.createDataFrame([(f, t, 14.4, 50.1, "run") for f, t in times], "fid long, time timestamp, X_LON double, Y_LAT double, Sport string")
    files = spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "fid long, dataset string")
    ignore, folder = points.limit(0), str(tmp_path)
    rebuilt = lambda rows: spark_rows(grid.static_presence(grid.grid_points(rows, files, ignore)))
    names = lambda month: os.listdir(tmp_path / "presence_months.parquet" / f"month={month}")
    assert spark_rows(monthgrid.stored_grid(spark, folder)) == []

    monthgrid.update_grid(spark, folder, points, files, ignore)
    assert spark_rows(monthgrid.stored_grid(spark, folder)) == rebuilt(points) != []
    before = {m: names(m) for m in (0, 202401, 202402, 202403)}

    left = points.filter("fid <> 2")  # February runs empty
    with monkeypatch.context() as m:
        def stop(*args, **kwargs):
            raise KeyboardInterrupt

        m.setattr(grid, "static_grid", stop)
        with pytest.raises(KeyboardInterrupt):
            monthgrid.update_grid(spark, folder, left, files, ignore)
    monthgrid.update_grid(spark, folder, left, files, ignore)
    assert spark_rows(monthgrid.stored_grid(spark, folder)) == rebuilt(left)
    assert {m for m in before if names(m) != before[m]} == {202401}

    monthgrid.update_grid(spark, folder, points, files, ignore)
    assert spark_rows(monthgrid.stored_grid(spark, folder)) == rebuilt(points)
    assert {m for m in before if names(m) == before[m]} == {0, 202403}
