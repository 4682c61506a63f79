"""Jobs whose results no SQL statement states: properties, accuracy bounds and brute-force parses."""

from __future__ import annotations

import datetime as dt
import os
import xml.etree.ElementTree as ET

from waymark.operators import names
from waymark.operators.catalog import select_batch
from waymark.plans import ingest, sources
from waymark.sources import landing


def _root(data_root, scale="sf0.01"):
    return os.path.join(data_root, scale)


def test_select_batch_properties(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(f"/u/f{i:03d}.gpx", t0 + dt.timedelta(hours=i % 50)) for i in range(200)]
    pend = spark.createDataFrame(rows, "file string, filemtime timestamp")
    a = select_batch(pend, 70, 70, seed=7).collect()
    b = select_batch(pend, 70, 70, seed=7).collect()
    assert sorted(a) == sorted(b) and len(a) == 140 and len({r.file for r in a}) == 140
    newest = sorted(rows, key=lambda r: (-r[1].timestamp(), r[0]))[:70]
    assert {f for f, _ in newest} <= {r.file for r in a}
    small = spark.createDataFrame(rows[:60], "file string, filemtime timestamp")
    assert {r.file for r in select_batch(small, 70, 70, seed=1).collect()} == {f for f, _ in rows[:60]}


def test_failure_ledger_keeps_old_rows_and_adds_failures(spark, data_root):
    root = _root(data_root)
    ledger = {r.file: r for r in ingest.failure_ledger(spark, root).collect()}
    old = {r.file: r for r in spark.read.parquet(os.path.join(root, "failed_files.parquet")).collect()}
    for f, r in old.items():
        assert (ledger[f].dataset, ledger[f].reason) == (r.dataset, r.reason)
    new = set(ledger) - set(old)
    assert new
    unpacked = {r.file: r.status for r in sources.unpack_archives(spark, root).collect()}
    for f in new:
        assert f in unpacked


def test_synonym_audit_counts(spark):
    # Made-up samples for the test: canonical and alias heart-rate variability columns.
    df = spark.createDataFrame(
        [(1, 10.0, None), (1, None, 11.0), (2, 12.0, 12.0), (3, None, None)], "fid long, RMSSD double, `RMSSD.ms` double"
    )
    r = {x.alias: x for x in names.synonym_audit(df).collect()}["RMSSD.ms"]
    assert (r.rows_both, r.rows_canonical_only, r.rows_alias_only, r.files_to_reingest) == (1, 1, 1, 2)
    assert (r.canonical_min, r.alias_max) == (10.0, 12.0)


def test_store_report_sections(spark, data_root):
    from waymark.plans import stats

    rep = stats.store_report(spark, _root(data_root))
    sections = {r.section for r in rep.select("section").distinct().collect()}
    assert {"totals", "activities", "files_per_year:year", "file_types:filetype"} <= sections
