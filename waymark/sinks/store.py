"""Writing the store: year-partitioned samples, the file table and control tables.

A store folder holds ``track_points.parquet`` partitioned by ``year`` (UTC
year of ``time``), ``track_files.parquet`` and the control tables. Writes use
Spark's own modes only:

* appends add part files (``mode("append")``); new columns are merged on read
  (``mergeSchema``), shared columns are cast to their stored types first;
* rewrites of some years use dynamic partition overwrite, so untouched years
  are never rewritten; a year whose rows are all deleted is overwritten with
  no rows, and the folder that this leaves is removed;
* rows that a rewrite reads from its own target are first written to a
  staging table under ``spark.checkpoint.dir`` (a shared folder on a
  cluster), which also cuts the lineage, so a lost executor recomputes from
  the staged copy rather than from partitions being replaced.

Every rewrite is idempotent: rerunning it after a stop finds nothing more to
change. An append notes its file ids first, then writes the samples, then the
file rows. ``recover`` removes noted samples that got no file row, and
completes a replacement of years or of the file table that was stopped.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waymark.session import stage
from waymark.sources.store import DROP_LIST, FAILED, FILES, POINTS, table_path

CODEC = "zstd"
PENDING = "pending_files"  # ids of the last append, noted before its samples are written
COPY = "_copy"  # ends the name of a whole new table that stands beside the old one while replacing it
REPLACED = [FILES, FAILED, DROP_LIST]  # tables that are replaced whole
PARTS = "_parts"  # ends the name of a table that lists the partitions still to be replaced


OPEN_FILES = "64"  # partitions that one task writes at once


@contextmanager
def partition_writes(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Write partitioned tables with a file open for each partition, so that no task sorts all its rows first.

    ``settings`` are further ``spark.sql.sources`` settings for these writes.
    """
    wanted = {"spark.sql.maxConcurrentOutputFileWriters": OPEN_FILES} | {f"spark.sql.sources.{k}": v for k, v in settings.items()}
    before = {k: spark.conf.get(k) for k in wanted}
    try:
        for k, v in wanted.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has just written."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def replace_table(spark: SparkSession, store: str, name: str, rows: DataFrame) -> None:
    """Replace a table of the store. A complete copy stands beside it until the new table is whole."""
    copy = table_path(store, name + COPY)
    rows.write.mode("overwrite").option("compression", CODEC).parquet(copy)
    spark.read.parquet(copy).write.mode("overwrite").option("compression", CODEC).parquet(table_path(store, name))
    _remove(spark, copy)


def append_points(spark: SparkSession, store: str, rows: DataFrame) -> None:
    """Append new samples; stored rows stay as they are. Their file rows must follow."""
    rows = stage(spark, with_year(rows), "new-points")
    rows.select("fid").distinct().write.mode("overwrite").parquet(table_path(store, PENDING))
    append_evolving(spark, rows, table_path(store, POINTS), ["year"])


def recover(spark: SparkSession, store: str) -> None:
    """Undo what a stopped run left half done. Without such a run nothing changes."""
    files, pending = table_path(store, FILES), table_path(store, PENDING)
    put_partitions(spark, store, POINTS, "year")
    for name in REPLACED:
        table, copy = table_path(store, name), table_path(store, name + COPY)
        if path_exists(spark, f"{copy}/_SUCCESS") and not path_exists(spark, f"{table}/_SUCCESS"):
            spark.read.parquet(copy).write.mode("overwrite").option("compression", CODEC).parquet(table)
    if path_exists(spark, f"{pending}/_SUCCESS"):
        known = spark.read.option("mergeSchema", "true").parquet(files).select("fid")
        lost = stage(spark, spark.read.parquet(pending).join(known, "fid", "left_anti"), "lost")
        if lost.limit(1).count():
            delete_fids(spark, store, lost)


def read_points(spark: SparkSession, store: str) -> DataFrame:
    """The stored samples with every column ever appended (``mergeSchema``)."""
    return spark.read.option("mergeSchema", "true").parquet(table_path(store, POINTS))


def with_year(points: DataFrame) -> DataFrame:
    return points.withColumn("year", F.year("time"))


def init_store(spark: SparkSession, source_root: str, store: str) -> None:
    """First write of a store from flat tables: samples partitioned by year, files and ledger as they are."""
    src_points = spark.read.parquet(table_path(source_root, POINTS))
    with partition_writes(spark):
        with_year(src_points).write.option("compression", CODEC).partitionBy("year").parquet(table_path(store, POINTS))
    for name in (FILES, FAILED, "ignore_points", DROP_LIST):
        src = table_path(source_root, name)
        if path_exists(spark, src):
            spark.read.parquet(src).write.option("compression", CODEC).parquet(table_path(store, name))


def conform(df: DataFrame, stored: StructType) -> DataFrame:
    """Cast columns shared with the stored schema to the stored types (case-insensitive names)."""
    types = {f.name.lower(): (f.name, f.dataType) for f in stored.fields}
    cols = []
    for c in df.columns:
        hit = types.get(c.lower())
        if hit is None:
            cols.append(F.col(f"`{c}`"))
        else:
            cols.append(F.col(f"`{c}`").cast(hit[1]).alias(hit[0]))
    return df.select(*cols)


def append_evolving(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Create the table at ``path`` or append to it; new columns read as null in older rows."""
    writer_df = df
    if path_exists(spark, path):
        stored = spark.read.option("mergeSchema", "true").parquet(path).schema
        writer_df = conform(df, stored)
        mode = "append"
    else:
        mode = "errorifexists"
    w = writer_df.write.mode(mode).option("compression", CODEC)
    if partition_by:
        w = w.partitionBy(*partition_by)
    with partition_writes(spark):
        w.parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path)


def replace_partitions(spark: SparkSession, store: str, name: str, column: str, rows: DataFrame, values: list) -> None:
    """Replace the partitions of a table whose ``column`` is in ``values`` with ``rows``, which hold only those.

    The new rows are first written whole beside the table, so that a later call of ``put_partitions`` can finish a
    stopped replacement.
    """
    copy = table_path(store, name + COPY)
    rows.write.mode("overwrite").option("compression", CODEC).parquet(copy)
    kind = rows.schema[column].dataType.simpleString()
    spark.createDataFrame([(v,) for v in values], f"{column} {kind}").write.mode("overwrite").parquet(table_path(store, name + PARTS))
    put_partitions(spark, store, name, column)
    _remove(spark, copy)


def put_partitions(spark: SparkSession, store: str, name: str, column: str) -> None:
    """Move copied rows into the partitions that are still to be replaced. Without such partitions nothing changes."""
    target, parts = table_path(store, name), table_path(store, name + PARTS)
    values = [r[0] for r in spark.read.parquet(parts).collect()] if path_exists(spark, f"{parts}/_SUCCESS") else []
    if not values:
        return
    rows = spark.read.parquet(table_path(store, name + COPY))
    with partition_writes(spark, partitionOverwriteMode="dynamic"):
        rows.write.mode("overwrite").option("compression", CODEC).partitionBy(column).parquet(target)
    kept = {r[0] for r in rows.select(column).distinct().collect()}
    empty = rows.limit(0).drop(column)
    for v in values:
        if v not in kept:
            part = f"{target}/{column}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}"
            empty.write.mode("overwrite").option("compression", CODEC).parquet(part)
            _remove(spark, part)
    spark.createDataFrame([], f"{column} {rows.schema[column].dataType.simpleString()}").write.mode("overwrite").parquet(parts)


def delete_fids(spark: SparkSession, store: str, fids: DataFrame) -> list:
    """Cascading delete of ``fids`` (one column ``fid``) from samples, then from files.

    Only the years holding deleted samples are read and rewritten. Returns
    the years touched.
    """
    fids = fids.select("fid").distinct()
    points = read_points(spark, store)
    touched = [r[0] for r in points.join(fids, "fid", "left_semi").select("year").distinct().collect()]
    if touched:
        in_years = points.filter(F.col("year").isin([y for y in touched if y is not None]) |
                                 (F.col("year").isNull() if None in touched else F.lit(False)))
        survivors = in_years.join(fids, "fid", "left_anti")
        replace_partitions(spark, store, POINTS, "year", survivors, touched)
    files_path = table_path(store, FILES)
    files = spark.read.option("mergeSchema", "true").parquet(files_path)
    if files.join(fids, "fid", "left_semi").limit(1).count():
        replace_table(spark, store, FILES, files.join(fids, "fid", "left_anti"))
    return touched


def upsert_years(spark: SparkSession, store: str, new_rows: DataFrame) -> list:
    """Merge new samples into their years: distinct union with the stored rows of those years only."""
    new_rows = with_year(new_rows)
    target = table_path(store, POINTS)
    if not path_exists(spark, target):
        with partition_writes(spark):
            new_rows.distinct().write.option("compression", CODEC).partitionBy("year").parquet(target)
        return [r[0] for r in new_rows.select("year").distinct().collect()]
    points = read_points(spark, store)
    touched = [r[0] for r in new_rows.select("year").distinct().collect()]
    stored = points.filter(F.col("year").isin([y for y in touched if y is not None]))
    merged = stored.unionByName(conform(new_rows, points.schema), allowMissingColumns=True).distinct()
    replace_partitions(spark, store, POINTS, "year", merged, touched)
    return touched


def write_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace a small control table (the failure ledger, the ignore list) through a staged copy."""
    staged = stage(spark, df, "control")
    staged.write.mode("overwrite").option("compression", CODEC).parquet(path)
    return spark.read.parquet(path)


def write_control_table(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Replace a control table; ``.csv`` paths are written as one ``;``-separated file with a header."""
    staged = stage(spark, df, "control")
    if path.lower().endswith(".csv"):
        staged.coalesce(1).write.mode("overwrite").option("header", "true").option("sep", ";").csv(path)
    else:
        staged.write.mode("overwrite").option("compression", CODEC).parquet(path)
