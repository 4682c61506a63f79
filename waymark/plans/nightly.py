"""The nightly run: bring a store up to date with its uploads, in steps that a later run can take up.

A small table in the store lists the finished steps of the current run. A run that was stopped is continued at
the step it stopped in, and every step can be repeated without harm. So the store ends in the same state
whether a run was stopped or not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.operators import catalog, stats
from waymark.params import AS_OF
from waymark.plans import ingest, maintenance, presence
from waymark.session import prepare, stage
from waymark.sinks import store as sink
from waymark.sources.store import DROP_LIST, FAILED, HISTORY_DATASET, Store, table_path

STEPS = "nightly_steps"
REPORT = "store_report"


def finished_steps(spark: SparkSession, store: str) -> dict[str, int]:
    """The finished steps of the run in progress, each with the largest file id stored when it ended."""
    path = table_path(store, STEPS)
    if not sink.path_exists(spark, path):
        return {}
    return {r.step: r.top_fid for r in spark.read.schema("step string, top_fid long").parquet(path).collect()}


def note_step(spark: SparkSession, store: str, step: str, mode: str = "append") -> None:
    """Add a finished step to the table, or start a new one with it."""
    st = Store(spark, store)
    fids = st.files.select("fid").union(sink.read_points(spark, store).select("fid"))
    row = fids.agg(F.coalesce(F.max("fid"), F.lit(0)).cast("long").alias("top_fid")).select(F.lit(step).alias("step"), "top_fid")
    row.coalesce(1).write.mode(mode).parquet(table_path(store, STEPS))


def purge(spark: SparkSession, store: str, uploads: DataFrame) -> None:
    """Delete outdated, changed and dropped files."""
    st = Store(spark, store)
    stale = maintenance.stale_files(st.files, uploads.select("path", "modificationTime"), st.drop_list)
    sink.delete_fids(spark, store, stage(spark, stale, "stale").select("fid"))


def clear_drop_list(spark: SparkSession, store: str) -> None:
    sink.replace_table(spark, store, DROP_LIST, Store(spark, store).drop_list.limit(0))


def ingest_pending(spark: SparkSession, store: str, uploads: DataFrame, as_of: dt.datetime) -> None:
    """Store every pending upload that parses; the others go on the failure ledger."""
    st = Store(spark, store)
    manifest = catalog.scan_manifest(uploads.select("path", "modificationTime", "length"))
    cands = stage(spark, catalog.batch_candidates(manifest, st.files, st.failed), "pending")
    if cands.limit(1).count():
        failed = ingest.save_batch(spark, store, cands, uploads, as_of)
        sink.replace_table(spark, store, FAILED, ingest.update_ledger(st.failed, failed))


def write_report(spark: SparkSession, store: str, uploads: DataFrame) -> None:
    st = Store(spark, store)
    manifest = catalog.scan_manifest(uploads.select("path", "modificationTime", "length"))
    report = stats.store_report(sink.read_points(spark, store).drop("year"), st.files, manifest, uploads.select("length"))
    sink.write_table(spark, report, table_path(store, REPORT))


def stored_files(spark: SparkSession, store: str, kept_up_to: int) -> DataFrame:
    """Every stored file but history imports, with the number and range of its sample times.

    ``origin`` is 'kept' for file ids up to ``kept_up_to`` and 'new' above.
    """
    files = Store(spark, store).files.filter(~F.col("dataset").eqNullSafe(HISTORY_DATASET))
    times = sink.read_points(spark, store).groupBy("fid").agg(
        F.count_distinct("time").alias("n_times"), F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )
    return files.join(times, "fid", "left").select(
        "file", "filemtime", "filetype", "dataset",
        F.when(F.col("fid") > kept_up_to, "new").otherwise("kept").alias("origin"),
        F.coalesce("n_times", F.lit(0)).cast("bigint").alias("n_times"), "first_time", "last_time",
    )


def nightly_refresh(spark: SparkSession, store: str, uploads: DataFrame, history: DataFrame, history_file: str,
                    layers_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Purge outdated files, ingest all pending uploads, renew the history import, report, and export old layers.

    ``uploads`` is the complete listing of the landing area with its contents, and ``history`` the phone positions
    of ``history_file``. Returns the stored files. A second run on the same uploads changes nothing.
    """
    sink.recover(prepare(spark), store)
    steps = {
        "purge": lambda: purge(spark, store, uploads),
        "drop list": lambda: clear_drop_list(spark, store),
        "ingest": lambda: ingest_pending(spark, store, uploads, as_of),
        "history": lambda: maintenance.import_location_history(spark, store, history, history_file, as_of, history_key(history)),
        "report": lambda: write_report(spark, store, uploads),
        "layers": lambda: presence.export_grid_layers(spark, store, layers_dir),
    }
    done = finished_steps(spark, store)
    if set(steps) <= set(done):  # the last run came to its end
        done = {}
    for step, act in steps.items():
        if step not in done:
            act()
            note_step(spark, store, step, "append" if done else "overwrite")
            done = finished_steps(spark, store)
    return stored_files(spark, store, done["purge"])


def history_key(history: DataFrame) -> str:
    """A checksum of phone positions in any order."""
    count, total = history.agg(F.count(F.lit(1)), F.sum(F.xxhash64("*").cast("decimal(20,0)"))).first()
    return f"{count:x}-{int(total or 0) % (1 << 64):016x}"
