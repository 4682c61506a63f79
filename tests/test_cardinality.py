"""Distinct counts per year against exact ones, and updates that read changed years only."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from waymark.plans import cardinality
from waymark.session import prepare
from waymark.sinks import store as sink


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_counts_follow_the_store(spark, data_root, tmp_path, monkeypatch, scale):
    store, folder = str(tmp_path / "store"), str(tmp_path / "profile")
    sink.init_store(prepare(spark), os.path.join(data_root, scale), store)

    def check():
        got = {(r.year, r.column): (r.n_values, r.approx_distinct)
               for r in cardinality.refresh_yearly_cardinality(spark, store, folder).collect()}
        points = sink.read_points(spark, store)
        names = [c for c in points.columns if c not in ("fid", "year")]
        counts = [f(F.col(c)).alias(f"{k}{i}") for i, c in enumerate(names) for k, f in (("n", F.count), ("d", F.count_distinct))]
        exact = points.groupBy("year").agg(*counts).collect() + points.agg(F.lit(None).alias("year"), *counts).collect()
        assert got.keys() == {(r.year, c) for r in exact for c in names}
        for r in exact:
            for i, c in enumerate(names):
                n, d = got[r.year, c]
                assert n == r[f"n{i}"] and abs(d - r[f"d{i}"]) <= 0.08 * r[f"d{i}"], (r.year, c)

    check()
    part = lambda: {d: sorted(os.listdir(f"{folder}/year_profile.parquet/{d}")) for d in os.listdir(f"{folder}/year_profile.parquet") if d.startswith("year=")}
    before, read = part(), []
    sketches = cardinality.column_sketches
    monkeypatch.setattr(cardinality, "column_sketches", lambda p: read.append({r.year for r in p.select("year").distinct().collect()}) or sketches(p))
    check()
    assert part() == before and not read

    points = sink.read_points(spark, store)
    gone = points.groupBy("fid").agg(F.countDistinct("year").alias("n"), F.min("year").alias("y")).filter("n = 1").orderBy("fid").first()
    sink.delete_fids(spark, store, spark.createDataFrame([(gone.fid,)], "fid long"))
    check()
    assert {y for ys in read for y in ys} <= {gone.y}
    assert {d for d in before if part().get(d) != before[d]} == {f"year={gone.y}"}

    late = points.limit(1).drop("year").withColumn("late", F.lit(1.5))
    sink.append_points(spark, store, late)
    sink.append_evolving(spark, late.select("fid").distinct(), f"{store}/track_files.parquet")
    check()
