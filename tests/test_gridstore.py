"""The stored grid against a full rebuild, through deletions, additions and a stop."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import spark_rows
from waymark.operators import grid
from waymark.plans import gridstore
from waymark.session import prepare
from waymark.sources.store import Store


def files_of(folder, area):
    return {n for n in os.listdir(os.path.join(folder, "presence_grid.parquet", f"area={area}"))}


def test_updates_equal_a_rebuild(spark, data_root, tmp_path, monkeypatch):
    st = Store(prepare(spark), os.path.join(data_root, "odd"))
    folder = str(tmp_path)
    fids = sorted(r.fid for r in st.points.select("fid").distinct().collect())
    rebuilt = lambda points: grid.static_presence(grid.grid_points(points, st.files, st.ignore))
    first, second = (st.points.filter(~F.col("fid").isin(fids[i::3])) for i in (0, 1))

    changes = gridstore.update_grid(spark, folder, first, st.files, st.ignore)
    assert changes.filter("change <> 'added'").count() == 0
    assert spark_rows(gridstore.stored_grid(spark, folder)) == spark_rows(rebuilt(first)) != []
    areas = [d.removeprefix("area=") for d in os.listdir(tmp_path / "presence_grid.parquet") if d.startswith("area=")]
    before = {a: files_of(folder, a) for a in areas}

    with monkeypatch.context() as m:
        def stop(*args):
            raise KeyboardInterrupt

        m.setattr(gridstore, "cell_changes", stop)
        with pytest.raises(KeyboardInterrupt):
            gridstore.update_grid(spark, folder, second, st.files, st.ignore)
    changes = gridstore.update_grid(spark, folder, second, st.files, st.ignore)
    old = {r[:5]: r[5:] for r in map(tuple, rebuilt(first).collect())}
    new = {r[:5]: r[5:] for r in map(tuple, rebuilt(second).collect())}
    expected = {k: (old.get(k, (0,))[0], new.get(k, (0,))[0]) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    assert {tuple(r)[:5]: (r.N_before, r.N_after) for r in changes.collect()} == expected
    assert all(r.change == ("added" if not r.N_before else "removed" if not r.N_after else "changed") for r in changes.collect())
    assert spark_rows(gridstore.stored_grid(spark, folder)) == spark_rows(rebuilt(second))
    changed = {f"{int(k[2] // gridstore.AREA)}_{int(k[3] // gridstore.AREA)}" for k in expected}
    assert all(files_of(folder, a) == before[a] for a in set(areas) - changed)

    assert gridstore.update_grid(spark, folder, second, st.files, st.ignore).count() == 0


def test_a_grid_folder_holds_no_bins(spark, data_root, tmp_path):
    st = Store(prepare(spark), os.path.join(data_root, "sf0.001"))
    gridstore.update_grid(spark, str(tmp_path), st.points, st.files, st.ignore)
    assert {d for d in os.listdir(tmp_path) if os.listdir(tmp_path / d)} <= {f"presence_{n}.parquet" for n in ("grid", "files", "grid_parts")}
