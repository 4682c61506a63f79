"""Incremental ingest: register pending uploads, keep the failure ledger, append samples and files.

``ingest_new_files`` is the whole run against a store folder: list the
landing area, choose the batch, unpack and parse it, normalise the rows,
derive projected coordinates and step kinematics, append samples (year
partitions, evolving schema) before file rows, and write the failure ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.geo import with_mercator
from waymark.operators import catalog, normalize, profile
from waymark.operators.numbering import number_rows
from waymark.operators.tracks import mask_sentinels, step_kinematics
from waymark.params import AS_OF
from waymark.plans import sources
from waymark.session import prepare, stage
from waymark.sinks import store as sink
from waymark.sources import landing as landing_src
from waymark.sources.store import FAILED, FILES, Store, table_path

READABLE_TYPES = ["gpx", "fit", "json"]


def attempted(st: Store) -> DataFrame:
    """Pending uploads minus device exports already stored: ``file, filemtime, dataset``."""
    manifest = catalog.scan_manifest(st.landing.select("path", "modificationTime", "length"))
    return catalog.batch_candidates(manifest, st.files, st.failed)


def register(cands: DataFrame, unpacked: DataFrame, files: DataFrame, as_of: dt.datetime) -> DataFrame:
    """New file rows: fid above every stored fid, numbered by path; type and hash from the unpacked payload."""
    ok = cands.join(unpacked.filter(F.col("status") == "ok").select("file", "filetype", "content_hash"), "file")
    top = files.agg(F.coalesce(F.max("fid"), F.lit(0)).alias("_top"))
    numbered = number_rows(ok, ["file"], "_n")
    return numbered.crossJoin(F.broadcast(top)).select(
        (F.col("_top") + F.col("_n")).cast("bigint").alias("fid"),
        "file", "filemtime", F.lit(as_of).cast("timestamp").alias("parsed"),
        "filetype", F.col("content_hash").alias("filehash"), "dataset",
    )


def register_files(spark: SparkSession, root: str) -> DataFrame:
    """File ids and registration metadata for the uploads an ingest run would attempt."""
    st = Store(prepare(spark), root)
    cands = attempted(st)
    unpacked = landing_src.unpack_archives(st.landing.join(cands.select(F.col("file").alias("path")), "path", "left_semi"))
    return register(cands, unpacked, st.files, AS_OF)


def failures(cands: DataFrame, uploads: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """``file, dataset, reason`` for attempted uploads that yield no stored samples.

    ``rows`` are the parsed rows of ``uploads`` when the caller already has
    them (before untimed files are removed); otherwise they are parsed here.
    """
    unpacked = landing_src.unpack_archives(uploads)
    rows = sources.reader_rows(uploads) if rows is None else rows
    kept, dropped = normalize.drop_untimed_files(rows)
    with_rows = kept.select("file").distinct()
    status = cands.join(unpacked, "file", "left")
    reason = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(~F.coalesce(F.col("filetype").isin(*READABLE_TYPES), F.lit(False)), F.lit("unsupported type"))
        .when(F.col("_untimed").isNotNull(), F.lit("untimed samples"))
        .when(F.col("_has_rows").isNull(), F.lit("no samples"))
    )
    flagged = (
        status.join(dropped.select("file", F.lit(True).alias("_untimed")), "file", "left")
        .join(with_rows.select("file", F.lit(True).alias("_has_rows")), "file", "left")
        .select("file", "dataset", reason.alias("reason"))
    )
    return flagged.filter(F.col("reason").isNotNull())


def update_ledger(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct union by file; an existing ledger row keeps its dataset and reason."""
    fresh = new.join(old.select("file"), "file", "left_anti")
    return old.select("file", "dataset", "reason").unionByName(fresh.select("file", "dataset", "reason")).dropDuplicates(["file"])


def failure_ledger(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """The failure ledger after this run's attempts; written to ``out_path`` when given."""
    st = Store(prepare(spark), root)
    cands = attempted(st)
    uploads = st.landing.join(cands.select(F.col("file").alias("path")), "path", "left_semi")
    ledger = update_ledger(st.failed, failures(cands, uploads))
    if out_path is None:
        return ledger
    return sink.write_table(spark, ledger, out_path)


def store_totals(points: DataFrame, files: DataFrame) -> DataFrame:
    """One row: sample rows, distinct days, distinct files and variables of a store state."""
    p = points.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.to_date("time")).alias("days"))
    f = files.agg(F.count_distinct("fid").alias("files"))
    variables = len(points.columns) + len(files.columns) - 1
    return p.crossJoin(f).withColumn("variables", F.lit(variables).cast("bigint"))


def ingest_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows, files, distinct days and variables added between two one-row store totals."""
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in before.columns])
    return after.crossJoin(b).select(
        *[(F.col(c) - F.col(f"b_{c}")).alias(f"{c}_added") for c in ["rows", "files", "days", "variables"]]
    )


def normalised_samples(uploads: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Parsed, normalised samples of the uploads: widened fields, tidy labels, sentinel fixes masked.

    ``rows`` are the already parsed (and staged) rows of ``uploads``, if any.
    """
    rows = sources.parsed_uploads(uploads) if rows is None else rows
    kept, _ = normalize.drop_untimed_files(rows)
    kept = stage(uploads.sparkSession, kept, "parsed")
    names = normalize.normalize_names(kept.select(F.explode(F.map_keys("extras")).alias("name")))
    wide = normalize.widen_extras(kept, names, normalize.infer_numeric(kept))
    wide, _ = normalize.prune_columns(wide)
    return normalize.cast_channels(profile.clean_strings(wide)).drop("year")


def save_batch(spark: SparkSession, store: str, cands: DataFrame, uploads: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Append the samples and file rows of the uploads ``cands`` names; returns those that failed, with the reason."""
    before_files = Store(spark, store).files
    batch_uploads = uploads.join(cands.select(F.col("file").alias("path")), "path", "left_semi")

    # Parse the batch once: the samples and the failure ledger both read these rows.
    parsed = stage(spark, sources.parsed_uploads(batch_uploads), "parsed-batch")
    samples = stage(spark, normalised_samples(batch_uploads, parsed), "samples")
    if not samples.limit(1).count():
        return failures(cands, batch_uploads, parsed)
    unpacked = landing_src.unpack_archives(batch_uploads)
    with_samples = cands.join(samples.select("file").distinct(), "file", "left_semi")
    taken = before_files.select("fid").union(sink.read_points(spark, store).select("fid"))
    new_files = stage(spark, register(with_samples, unpacked, taken, as_of), "new-files")

    pts = samples.join(new_files.select("fid", "file", "filetype"), "file").drop("file", "seq")
    # A batch without any fix has its coordinate columns pruned; the derived columns still need them.
    pts = pts.withColumns({c: F.lit(None).cast("double") for c in ("X_LON", "Y_LAT") if c not in pts.columns})
    pts = mask_sentinels(pts)
    pts = with_mercator(pts)
    pts = step_kinematics(pts).drop("filetype")
    sink.append_points(spark, store, pts)
    counts = samples.groupBy("file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("X_LON").isNotNull() & F.col("Y_LAT").isNotNull()).alias("locations"),
        F.min("time").alias("filedatastart"), F.max("time").alias("filedataend"),
    )
    sink.append_evolving(spark, new_files.join(counts, "file", "left"), table_path(store, FILES))

    return failures(cands, batch_uploads, parsed)


def ingest_new_files(spark: SparkSession, store: str, uploads: DataFrame, as_of: dt.datetime = AS_OF,
                     newest: int = 70, sample: int = 70, seed: int = 42) -> DataFrame:
    """One incremental ingest run into ``store``; returns the rows, files, days and variables added."""
    sink.recover(prepare(spark), store)
    st = Store(spark, store)
    before_files = st.files
    # The totals are taken before anything is written, since the writes replace files they were read from.
    before = stage(spark, store_totals(sink.read_points(spark, store).drop("year"), before_files), "before")
    manifest = catalog.scan_manifest(uploads.select("path", "modificationTime", "length"))
    cands = catalog.batch_candidates(manifest, before_files, st.failed)
    batch = catalog.select_batch(cands, newest, sample, seed).select("file")
    cands = stage(spark, cands.join(batch, "file", "left_semi"), "batch")
    if cands.limit(1).count() == 0:
        return ingest_delta(before, before)
    failed = save_batch(spark, store, cands, uploads, as_of)
    sink.replace_table(spark, store, FAILED, update_ledger(st.failed, failed))

    after_points = sink.read_points(spark, store).drop("year")
    after_files = spark.read.option("mergeSchema", "true").parquet(table_path(store, FILES))
    return ingest_delta(before, store_totals(after_points, after_files))


def retry_outcomes(spark: SparkSession, st: Store, uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``file, outcome, n_rows`` for every file on the ledger, and the candidates ``file, filemtime, dataset`` tried again."""
    ledger = st.failed.select("file").distinct()
    there = uploads.join(ledger.select(F.col("file").alias("path")), "path", "left_semi")
    manifest = catalog.scan_manifest(there.select("path", "modificationTime", "length"))
    cands = stage(spark, catalog.batch_candidates(manifest, st.files, st.failed.limit(0)), "retried")
    tried = there.join(cands.select(F.col("file").alias("path")), "path", "left_semi")
    rows = stage(spark, sources.reader_rows(tried).select("file", "time"), "retried-rows")
    failed = failures(cands, tried, rows).select("file", F.lit(True).alias("_failed"))
    outcome = (
        F.when(F.col("_there").isNull(), "gone").when(F.col("_tried").isNull(), "skipped")
        .when(F.col("_failed"), "failed").otherwise("recovered")
    )
    judged = (
        ledger.join(there.select(F.col("path").alias("file"), F.lit(True).alias("_there")).distinct(), "file", "left")
        .join(cands.select("file", F.lit(True).alias("_tried")).distinct(), "file", "left")
        .join(failed.distinct(), "file", "left")
        .join(rows.groupBy("file").count(), "file", "left")
        .select("file", outcome.alias("outcome"), F.coalesce("count", F.lit(0)).alias("n"))
    )
    n_rows = F.when(F.col("outcome") == "recovered", F.col("n")).otherwise(0).cast("bigint").alias("n_rows")
    return judged.select("file", "outcome", n_rows), cands


def retry_failed_uploads(spark: SparkSession, store: str, uploads: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Try every upload on the ledger of ``store`` again; those that now parse are stored and leave the ledger.

    The ledger is written last. After a stop in between, the next run finds the files stored and skips them; their
    ledger rows then stay, without effect.
    """
    sink.recover(prepare(spark), store)
    st = Store(spark, store)
    outcomes, cands = retry_outcomes(spark, st, uploads)
    outcomes = stage(spark, outcomes, "outcomes")
    recovered = outcomes.filter("outcome = 'recovered'")
    if recovered.limit(1).count():
        save_batch(spark, store, stage(spark, cands.join(recovered, "file", "left_semi"), "recovered"), uploads, as_of)
        sink.replace_table(spark, store, FAILED, st.failed.join(recovered, "file", "left_anti"))
    return outcomes


def split_batch(rows: DataFrame, uploads: DataFrame, files: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """File rows and distinct samples of a parsed batch ``file, time, X_LON, Y_LAT, channels``.

    New file ids lie above those of ``files``. Both tables name the same ids.
    """
    spark = rows.sparkSession
    # Spark compares arrays but not maps, so the channels are compared as sorted entries.
    flat = rows.withColumn("channels", F.array_sort(F.map_entries("channels")))
    counted = flat.groupBy("file", "time", "X_LON", "Y_LAT", "channels").agg(F.count("*").alias("_n"))
    counted = stage(spark, counted, "distinct-samples")
    per_file = counted.groupBy("file").agg(
        F.sum("_n").alias("records"),
        F.sum(F.when(F.col("X_LON").isNotNull() & F.col("Y_LAT").isNotNull(), F.col("_n")).otherwise(0)).alias("locations"),
        F.min("time").alias("filedatastart"), F.max("time").alias("filedataend"), F.count("*").alias("samples"),
    )
    manifest = catalog.scan_manifest(uploads.select("path", "modificationTime", "length"))
    cands = manifest.select("file", "filemtime", catalog.dataset_of("file").alias("dataset")).join(per_file, "file", "left_semi")
    new = stage(spark, register(cands, landing_src.unpack_archives(uploads), files, as_of), "split-files")
    samples = counted.join(new.select("file", "fid"), "file").select(
        "fid", "time", "X_LON", "Y_LAT", F.map_from_entries("channels").alias("channels")
    )
    return new.join(per_file, "file").select(*new.columns, *per_file.columns[1:]), samples


def split_tables(spark: SparkSession, root: str, samples_path: str | None = None) -> DataFrame:
    """File rows of the sensor uploads; their distinct samples are written to ``samples_path``, a new path, when given."""
    st = Store(prepare(spark), root)
    files, samples = split_batch(sources.channel_rows(st.sensor_uploads), st.sensor_uploads, st.files, AS_OF)
    if samples_path is not None:
        samples.write.parquet(samples_path)
    return files.select(
        "fid", "file", "filemtime", "parsed", "filetype", "filehash", "dataset", "records", "locations",
        "filedatastart", "filedataend", "samples",
    )
