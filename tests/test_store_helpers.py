"""Control tables, synonym folding, channel casts and grid layer freshness."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from waymark.sinks import store as sink
from waymark.sources.store import read_control_table


def test_control_tables_round_trip(spark, tmp_path):
    schema = "file string, dataset string, reason string"
    assert read_control_table(spark, str(tmp_path / "absent.csv"), schema).count() == 0
    df = spark.createDataFrame([("/a.gpx", "GPX repo", "empty file"), ("/b.fit", None, None)], schema)
    for name in ("ledger.csv", "ledger.parquet"):
        path = str(tmp_path / name)
        sink.write_control_table(spark, df, path)
        back = read_control_table(spark, path, schema)
        assert sorted(back.collect()) == sorted(df.collect())


def test_append_evolving_casts_shared_columns_and_adds_new(spark, tmp_path):
    path = str(tmp_path / "points")
    first = spark.createDataFrame([(1, dt.datetime(2020, 1, 1), 120.0)], "fid long, time timestamp, HR double")
    sink.append_evolving(spark, sink.with_year(first), path, ["year"])
    # The second batch brings HR as text and a new column.
    second = spark.createDataFrame([(2, dt.datetime(2021, 1, 1), "130", 5.0)], "fid long, time timestamp, HR string, GRIT double")
    table = sink.append_evolving(spark, sink.with_year(second), path, ["year"])
    assert dict(table.dtypes)["HR"] == "double"
    rows = {r.fid: r for r in table.collect()}
    assert rows[2].HR == 130.0 and rows[2].GRIT == 5.0
    assert rows[1].GRIT is None and rows[1].year == 2020


def test_partitions_are_written_without_a_sort(spark, tmp_path):
    from waymark.sinks import store as sink

    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    with sink.partition_writes(spark, partitionOverwriteMode="dynamic"):
        assert int(spark.conf.get(key)) > 30
        assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "dynamic"
        spark.range(300).selectExpr("id", "id % 100 AS year").write.partitionBy("year").parquet(str(tmp_path / "t"))
    assert spark.conf.get(key) == before
    assert spark.read.parquet(str(tmp_path / "t")).groupBy("year").count().filter("count = 3").count() == 100


def test_tasks_after_a_shuffle_stay_small(spark):
    from waymark.session import prepare

    key = "spark.sql.adaptive.coalescePartitions.parallelismFirst"
    before = spark.conf.get(key)
    prepare(spark).conf.set(key, "false")
    try:
        rows = spark.range(3_000_000).selectExpr("id", "rand(1) AS x").repartition("id")  # about 15 MB
        assert rows.selectExpr("spark_partition_id() AS p").distinct().count() > 4
    finally:
        spark.conf.set(key, before)
