"""Store maintenance jobs: purge stale files, cascading deletes, year upserts, history import, appends.

The list-producing steps read any store folder; the steps that change a
store take its folder (``store``) and rewrite only what they touch (see
``waymark.sinks.store``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.paths import floor_seconds
from waymark.operators import asof
from waymark.operators.duplicates import superseded_files
from waymark.params import AS_OF
from waymark.session import prepare, stage
from waymark.sinks import store as sink
from waymark.sources.store import FILES, HISTORY_DATASET, Store, table_path

REASONS = ["superseded", "changed", "dropped"]


def stale_files(files: DataFrame, landing: DataFrame, drop_list: DataFrame) -> DataFrame:
    """``fid, file, reason``: superseded by a newer copy, changed at the source, or named on the drop list.

    Files missing from the landing listing are not checked, since the listing
    covers new uploads only. The first matching reason wins.
    """
    sup = superseded_files(files).select("fid", F.lit(0).alias("_r"))
    listing = landing.select(F.col("path").alias("file"), floor_seconds("modificationTime").alias("_m")).distinct()
    changed = files.join(listing, "file").filter(F.col("_m") != F.col("filemtime")).select("fid", F.lit(1).alias("_r"))
    dropped = files.join(drop_list.select("file").distinct(), "file", "left_semi").select("fid", F.lit(2).alias("_r"))
    hits = sup.unionByName(changed).unionByName(dropped).groupBy("fid").agg(F.min("_r").alias("_r"))
    reason = F.element_at(F.array(*[F.lit(r) for r in REASONS]), F.col("_r") + 1)
    return hits.join(files.select("fid", "file"), "fid").select("fid", "file", reason.alias("reason"))


def purge_stale_files(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Stored files to purge and why; with ``store`` given, they are deleted from that store.

    After a stop, a rerun deletes what is left of them and adds nothing.
    """
    if store is not None:
        sink.recover(prepare(spark), store)
    st = Store(prepare(spark), root)
    stale = stale_files(st.files, st.landing.select("path", "modificationTime"), st.drop_list)
    if store is None:
        return stale
    staged = stage(spark, stale, "stale")
    sink.delete_fids(spark, store, staged.select("fid"))
    return staged


def year_summary(points: DataFrame) -> DataFrame:
    """``year, rows, files`` of a sample table."""
    return points.groupBy(F.year("time").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("fid").alias("files")
    )


def delete_files(spark: SparkSession, store: str, fids: DataFrame | None = None) -> DataFrame:
    """Delete files (default: those on the store's drop list) from samples and files; summarise what remains."""
    sink.recover(prepare(spark), store)
    st = Store(spark, store)
    if fids is None:
        fids = st.files.join(st.drop_list.select("file").distinct(), "file", "left_semi").select("fid")
    sink.delete_fids(spark, store, stage(spark, fids.select("fid"), "fids"))
    return year_summary(sink.read_points(spark, store))


def history_rows(st: Store) -> DataFrame:
    return asof.import_history(st.history, st.points, st.files)


def upsert_year_partitions(spark: SparkSession, store: str, history_root: str | None = None) -> DataFrame:
    """Merge the pending location-history rows into the year partitions they touch; summarise per year."""
    st = Store(prepare(spark), history_root or store)
    points_store = Store(spark, store)
    new_rows = asof.import_history(st.history, sink.read_points(spark, store).drop("year"), points_store.files)
    sink.upsert_years(spark, store, stage(spark, new_rows, "history-rows"))
    return year_summary(sink.read_points(spark, store))


HISTORY_VALUES = ["time", "X_LON", "Y_LAT", "ALT", "speed", "Accuracy", "Name"]


def content_key(rows: DataFrame) -> tuple:
    """Row count and sum of row hashes: equal for equal rows in any order."""
    digest = F.xxhash64(*HISTORY_VALUES).cast("decimal(20,0)")
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(digest)).first())


def import_location_history(spark: SparkSession, store: str, history: DataFrame, source_file: str,
                            source_mtime, source_hash: str) -> DataFrame:
    """Replace the previous history import in ``store`` with the gap-filling rows of ``history``.

    Order: undo a stopped run, stage the new rows, append them, register their one
    file row, then remove the previous import. Stopped anywhere, a rerun ends in the same store.
    Where the one stored import already holds these rows, nothing is written.
    """
    sink.recover(spark, store)
    files = spark.read.option("mergeSchema", "true").parquet(table_path(store, FILES))
    points = sink.read_points(spark, store).drop("year")
    rows = stage(spark, asof.import_history(history, points, files), "history")
    old = stage(spark, files.filter(F.col("dataset") == HISTORY_DATASET).select("fid"), "old-history")
    known = old.limit(2).collect()
    if len(known) == 1:
        stored = points.filter(F.col("fid") == known[0].fid)
        if content_key(stored) == content_key(rows):
            return rows.withColumn("fid", F.lit(known[0].fid))
    sink.append_points(spark, store, rows)
    fid = rows.select("fid").limit(1)
    row = fid.select(
        "fid", F.lit(source_file).alias("file"), F.lit(source_mtime).cast("timestamp").alias("filemtime"),
        F.lit(AS_OF).cast("timestamp").alias("parsed"), F.lit("Rds").alias("filetype"),
        F.lit(source_hash).alias("filehash"), F.lit(HISTORY_DATASET).alias("dataset"),
    )
    sink.append_evolving(spark, row, table_path(store, FILES))
    sink.delete_fids(spark, store, old)
    return rows


def append_with_schema_evolution(spark: SparkSession, store: str, batch: DataFrame) -> DataFrame:
    """Append a batch of samples whose columns differ from the stored ones; report the resulting columns.

    Shared columns are cast to their stored types; new columns read as null
    in older rows. Returns ``column, data_type, n_values`` of the table.
    """
    table = sink.append_evolving(spark, stage(spark, sink.with_year(batch), "append"),
                                 table_path(store, "track_points"), ["year"])
    counts = table.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(table.columns)])
    items = [F.struct(F.lit(c).alias("column"), F.lit(t.simpleString()).alias("data_type"), F.col(f"c{i}").alias("n_values"))
             for i, (c, t) in enumerate((f.name, f.dataType) for f in table.schema.fields)]
    return counts.select(F.explode(F.array(*items)).alias("s")).select("s.*")
