"""The nightly run: what it stores, stops at many places, and a second run."""

from __future__ import annotations

import os

import pytest

from tests.oracle import duck
from waymark.plans import ingest, maintenance, nightly
from waymark.session import prepare
from waymark.sinks import store as sink
from waymark.sources.store import Store

HISTORY_FILE = "/srv/tracks/history/location_history.parquet"


def refresh(spark, root, store):
    given = Store(spark, root)
    return nightly.nightly_refresh(spark, store, given.landing, given.history, HISTORY_FILE, f"{store}/layers")


def state(spark, store):
    """The store's content with file ids replaced by paths."""
    files = Store(spark, store).files.select("fid", "file", "filemtime", "dataset", "filehash")
    points = sink.read_points(spark, store).join(files, "fid", "left")
    samples = points.groupBy("file", "filemtime", "year").agg({"X_LON": "sum", "Y_LAT": "sum", "time": "count", "HR": "sum"})
    tables = [samples, files.drop("fid"), Store(spark, store).failed, Store(spark, store).drop_list, spark.read.parquet(f"{store}/layers").groupBy("kind", "layer", "Resolution").agg({"N": "sum"})]
    round_ = lambda v: round(v, 6) if isinstance(v, float) else v
    return [sorted((tuple(map(round_, r)) for r in t.collect()), key=str) for t in tables]


def test_kept_and_new_files(spark, data_root, tmp_path):
    root, store = os.path.join(data_root, "odd"), str(tmp_path / "store")
    sink.init_store(spark, root, store)
    given = Store(prepare(spark), root)
    stale = maintenance.stale_files(given.files, given.landing, given.drop_list)
    left = given.files.join(stale.select("fid"), "fid", "left_anti")
    manifest = nightly.catalog.scan_manifest(given.landing)
    cands = nightly.catalog.batch_candidates(manifest, left, given.failed)
    uploads = given.landing.join(cands.selectExpr("file AS path"), "path", "left_semi")
    failed = {r.file for r in ingest.failures(cands, uploads).collect()}
    got = refresh(spark, root, store).collect()
    assert sorted(r.file for r in got if r.origin == "new") == sorted(r.file for r in cands.collect() if r.file not in failed)
    gone = [r.fid for r in stale.collect()] or [-1]
    kept = duck(root).execute(f"""
        SELECT f.file, count(DISTINCT p.time) FROM track_files f LEFT JOIN track_points p USING (fid)
        WHERE f.dataset IS DISTINCT FROM 'Google location history' AND f.fid NOT IN ({', '.join(map(str, gone))})
        GROUP BY f.fid, f.file""").fetchall()
    assert sorted((r.file, r.n_times) for r in got if r.origin == "kept") == sorted(kept)
