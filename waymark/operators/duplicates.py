"""Duplicate and stale stored files: self joins, interval joins and hash groups over file metadata.

Per-file time ranges come from one aggregation of the samples (``min``,
``max``, ``count`` are combinable, so a file holding a third of all samples
is reduced map-side before the shuffle). Everything after that works on one
row per file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.paths import activity_key, base_name
from waymark.operators.components import connected_components
from waymark.sources.store import GARMIN_ORIGINAL, GC_IMPORTS, HISTORY_DATASET

# Interval joins replicate each range over the buckets it spans; one hour keeps
# candidate pairs close to true overlaps while long ranges stay cheap to replicate.
OVERLAP_BUCKET_SECONDS = 3600
SAME_DAY_MIN_ROWS = 1000
SAME_KEY_MIN_ROWS = 10
OLD_AFTER_DAYS = 300


def file_ranges(points: DataFrame) -> DataFrame:
    """``fid, start, end, n_rows`` per fid from the stored samples (repeated rows counted)."""
    return points.groupBy("fid").agg(
        F.min("time").alias("start"), F.max("time").alias("end"), F.count(F.lit(1)).alias("n_rows")
    )


def cutoff_instant(as_of: dt.datetime, days: int) -> F.Column:
    return F.lit(as_of - dt.timedelta(days=days))


def superseded_files(files: DataFrame) -> DataFrame:
    """Rows whose path also appears with a later mtime; ties at the latest mtime all survive."""
    latest = files.groupBy("file").agg(F.max("filemtime").alias("_latest"))
    return (
        files.join(latest, "file")
        .filter(F.col("filemtime") < F.col("_latest"))
        .select("fid", "file", "filemtime")
    )


def history_refresh(files: DataFrame) -> DataFrame:
    """History imports, with ``outdated`` true for all but the latest by ``parsed`` (then larger fid)."""
    hist = files.filter(F.col("dataset") == HISTORY_DATASET).select("fid", "file", "parsed")
    latest = hist.agg(F.max(F.struct("parsed", "fid")).alias("_k")).select(F.col("_k.fid").alias("_latest"))
    return hist.crossJoin(F.broadcast(latest)).select(
        "fid", "file", "parsed", (F.col("fid") != F.col("_latest")).alias("outdated")
    )


def name_key(filetype_col: str = "filetype", path_col: str = "file") -> F.Column:
    """Activity name key: GPX drops the first 'activity_' and cuts at the next '_' or '.'; FIT cuts at '_ACTIVITY'."""
    b = base_name(path_col)
    gpx = F.regexp_extract(F.regexp_replace(b, r"^(.*?)activity_", "$1"), r"^([^_.]*)", 1)
    fit = F.substring_index(b, "_ACTIVITY", 1)
    return F.when(F.col(filetype_col) == "gpx", gpx).when(F.col(filetype_col) == "fit", fit)


def same_day_duplicates(files: DataFrame, points: DataFrame, min_rows: int = SAME_DAY_MIN_ROWS) -> DataFrame:
    """GPX files of the training-log imports that repeat a FIT recording of the same day.

    Per file-day: distinct ``(fid, time, SubSport)`` count and time range, on
    days whose import files have exactly two file types. A GPX and a FIT
    with equal name keys, equal ranges and over ``min_rows`` rows each pair
    up when the GPX has a single ``(day, SubSport)`` over all its points.
    """
    gc = files.filter(F.col("dataset") == GC_IMPORTS).select(
        "fid", "filetype", name_key().alias("key")
    )
    gc_b = gc
    pts = points.select("fid", "time", "SubSport").join(gc_b.select("fid"), "fid", "left_semi")
    pts = pts.withColumn("day", F.to_date("time"))
    per_day = (
        pts.dropDuplicates(["fid", "time", "SubSport"])
        .groupBy("fid", "day")
        .agg(F.count(F.lit(1)).alias("n"), F.min("time").alias("lo"), F.max("time").alias("hi"))
        .join(gc_b, "fid")
    )
    two_types = (
        per_day.groupBy("day").agg(F.count_distinct("filetype").alias("_types"))
        .filter(F.col("_types") == 2).select("day")
    )
    one_label = (
        pts.select("fid", "day", "SubSport").distinct()
        .groupBy("fid").agg(F.count(F.lit(1)).alias("_labels"))
        .filter(F.col("_labels") == 1).select("fid")
    )
    big = per_day.join(two_types, "day", "left_semi").filter(F.col("n") > min_rows)
    g = big.filter(F.col("filetype") == "gpx").join(one_label, "fid", "left_semi").alias("g")
    f = big.filter(F.col("filetype") == "fit").alias("f")
    pairs = g.join(
        f,
        (F.col("g.day") == F.col("f.day"))
        & (F.col("g.key") == F.col("f.key"))
        & (F.col("g.lo") == F.col("f.lo"))
        & (F.col("g.hi") == F.col("f.hi")),
    )
    return pairs.select(
        F.col("g.fid").alias("gpx_fid"), F.col("f.fid").alias("fit_fid"), F.col("g.day").alias("day")
    )


def same_key_duplicates(files: DataFrame, points: DataFrame, min_rows: int = SAME_KEY_MIN_ROWS) -> DataFrame:
    """GPX files whose FIT twin (same dataset and activity key) covers their time range."""
    cand = files.filter(F.lower("file").contains("activity")).select(
        "fid", "filetype", "dataset", activity_key("file").alias("key")
    ).filter(F.col("key").isNotNull())
    groups = cand.groupBy("dataset", "key").agg(
        F.count_if(F.col("filetype") == "gpx").alias("_g"), F.count_if(F.col("filetype") == "fit").alias("_f")
    ).filter((F.col("_g") == 1) & (F.col("_f") == 1))
    twins = cand.join(groups, ["dataset", "key"], "left_semi").filter(F.col("filetype").isin("gpx", "fit"))
    twins_b = twins
    ranges = file_ranges(points.select("fid", "time").join(twins_b.select("fid"), "fid", "left_semi"))
    r = twins_b.join(ranges, "fid")
    g = r.filter(F.col("filetype") == "gpx").alias("g")
    f = r.filter(F.col("filetype") == "fit").alias("f")
    cond = (
        F.col("g.key").eqNullSafe(F.col("f.key"))
        & F.col("g.dataset").eqNullSafe(F.col("f.dataset"))
        & (F.col("f.start") <= F.col("g.start"))
        & (F.col("g.end") <= F.col("f.end"))
        & (F.col("f.n_rows") > min_rows)
        & (F.col("f.n_rows") >= F.col("g.n_rows"))
    )
    return g.join(f, cond).select(
        F.col("g.fid").alias("gpx_fid"), F.col("f.fid").alias("fit_fid"), F.col("g.key").alias("key")
    )


def hash_duplicates(files: DataFrame, points: DataFrame, as_of: dt.datetime, days: int = OLD_AFTER_DAYS) -> DataFrame:
    """Byte-identical older files; the single archive copy of a group is marked for removal."""
    ranges = file_ranges(points.select("fid", "time"))
    old = (
        files.select("fid", "filehash", "dataset")
        .join(ranges, "fid")
        .filter((F.col("start") < cutoff_instant(as_of, days)) | (F.col("end") < cutoff_instant(as_of, days)))
    )
    groups = old.groupBy("filehash").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("dataset") == GARMIN_ORIGINAL).alias("_archive")
    ).filter(F.col("_n") >= 2)
    action = (
        F.when(F.col("_archive") != 1, F.lit("report"))
        .when(F.col("dataset") == GARMIN_ORIGINAL, F.lit("remove"))
        .otherwise(F.lit("keep"))
    )
    return old.join(groups, "filehash").select("filehash", "fid", "dataset", action.alias("action"))


def overlap_candidates(files: DataFrame, points: DataFrame) -> DataFrame:
    """``fid, start, end`` of stored files other than JSON and TCX that have samples."""
    keep = files.filter(~F.col("filetype").isin("json", "tcx")).select("fid")
    ranges = file_ranges(points.select("fid", "time"))
    return ranges.join(keep, "fid", "left_semi").select("fid", "start", "end")


def _with_degrees(pairs: DataFrame) -> DataFrame:
    ends = pairs.select(F.col("fid_a").alias("fid")).unionAll(pairs.select(F.col("fid_b").alias("fid")))
    deg = ends.groupBy("fid").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.join(deg.withColumnsRenamed({"fid": "fid_a", "n": "n_a"}), "fid_a")
        .join(deg.withColumnsRenamed({"fid": "fid_b", "n": "n_b"}), "fid_b")
        .select("fid_a", "fid_b", "n_a", "n_b")
    )


def time_blocks(ranges: DataFrame, bucket_seconds: int = OVERLAP_BUCKET_SECONDS) -> DataFrame:
    """The blocks of time that each range touches, at its own level and the longer ones that other ranges live at.

    Blocks double in length from level to level. A range lives at the level (``level``) whose blocks are just longer than
    itself, so it touches at most two blocks (``block``) of each level (``at``), however long it is. ``first`` is the
    first of them.
    """
    bucket = lambda c: F.floor(F.unix_seconds(c) / F.lit(bucket_seconds))
    spans = ranges.select("fid", "start", "end", bucket("start").alias("b0"), bucket("end").alias("b1"))
    spans = spans.withColumn("level", F.length(F.bin(F.col("b1") - F.col("b0"))))
    used = spans.agg(F.collect_set("level").alias("used"))  # one row with at most 64 levels
    above = F.explode(F.filter("used", lambda at: at >= F.col("level")))
    levels = spans.crossJoin(F.broadcast(used)).withColumn("at", above)
    levels = levels.withColumn("first", F.expr("shiftright(b0, at)"))
    block = F.explode(F.sequence("first", F.expr("shiftright(b1, at)")))
    return levels.select("fid", "start", "end", "level", "at", "first", block.alias("block"))


def overlapping_pairs(ranges: DataFrame, bucket_seconds: int = OVERLAP_BUCKET_SECONDS) -> DataFrame:
    """Unordered pairs ``fid_a < fid_b`` of closed ranges that meet.

    Two ranges that meet share a block of time at the longer one's level, and count in the first such block only.
    """
    blocks = time_blocks(ranges, bucket_seconds)
    a, c = blocks.alias("a"), blocks.filter("at = level").alias("c")
    cond = (
        (F.col("a.at") == F.col("c.at"))
        & (F.col("a.block") == F.col("c.block"))
        & ((F.col("a.level") < F.col("c.level")) | (F.col("a.fid") < F.col("c.fid")))
        & (F.col("a.start") <= F.col("c.end"))
        & (F.col("c.start") <= F.col("a.end"))
        & (F.col("a.block") == F.greatest(F.col("a.first"), F.col("c.first")))
    )
    return a.join(c, cond).select(F.least("a.fid", "c.fid").alias("fid_a"), F.greatest("a.fid", "c.fid").alias("fid_b"))


def endpoint_pairs(ranges: DataFrame) -> DataFrame:
    """Pairs ``fid_a < fid_b`` where b starts or ends exactly when a ends (equi-joins on instants)."""
    a = ranges.select(F.col("fid").alias("fid_a"), F.col("end").alias("t"))
    by_start = ranges.select(F.col("fid").alias("fid_b"), F.col("start").alias("t"))
    by_end = ranges.select(F.col("fid").alias("fid_b"), F.col("end").alias("t"))
    hits = a.join(by_start, "t").unionByName(a.join(by_end, "t"))
    return hits.filter(F.col("fid_a") < F.col("fid_b")).select("fid_a", "fid_b").distinct()


def overlapping_files(files: DataFrame, points: DataFrame, mode: str = "overlap") -> DataFrame:
    """Pairs of stored files whose recording ranges meet, with each file's partner count."""
    ranges = overlap_candidates(files, points)
    if mode == "overlap":
        pairs = overlapping_pairs(ranges)
    elif mode == "endpoint":
        pairs = endpoint_pairs(ranges)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return _with_degrees(pairs)


def identical_tracks(files: DataFrame, points: DataFrame, as_of: dt.datetime, days: int = OLD_AFTER_DAYS) -> DataFrame:
    """Overlapping pairs of older files: equal bytes, and equal distinct ordered (time, lon, lat) lists.

    Two sorted distinct lists are equal exactly when the sets are equal, so
    the test is a join of the two files' distinct triples (null-safe on the
    coordinates) counting matches; no file is ever collected into one row.
    Pairs whose sizes or time ranges differ are settled before that join.
    """
    ranges = overlap_candidates(files, points)
    old = ranges.filter(F.col("end") < cutoff_instant(as_of, days))
    pairs = overlapping_pairs(old)
    pair_fids = pairs.select(F.col("fid_a").alias("fid")).union(pairs.select(F.col("fid_b").alias("fid"))).distinct()
    triples = points.select("fid", "time", "X_LON", "Y_LAT").join(pair_fids, "fid", "left_semi").distinct()
    sizes = triples.groupBy("fid").agg(F.count(F.lit(1)).alias("n"))
    # Equal sets have equal sizes and equal time ranges, so only pairs agreeing on both are
    # compared point by point; a long file overlapping many others is never replicated per partner.
    shape = sizes.join(old.select("fid", "start", "end"), "fid")
    sa = shape.select(*[F.col(c).alias(f"{c}_a") for c in shape.columns])
    sb = shape.select(*[F.col(c).alias(f"{c}_b") for c in shape.columns])
    alike = (
        pairs.join(sa, "fid_a").join(sb, "fid_b")
        .filter((F.col("n_a") == F.col("n_b")) & (F.col("start_a") == F.col("start_b")) & (F.col("end_a") == F.col("end_b")))
        .select("fid_a", "fid_b", "n_a")
    )
    ta = triples.alias("ta")
    left = alike.join(ta, F.col("fid_a") == F.col("ta.fid"))
    tb = triples.alias("tb")
    matched = left.join(
        tb,
        (F.col("fid_b") == F.col("tb.fid"))
        & (F.col("ta.time") == F.col("tb.time"))
        & F.col("ta.X_LON").eqNullSafe(F.col("tb.X_LON"))
        & F.col("ta.Y_LAT").eqNullSafe(F.col("tb.Y_LAT")),
    ).groupBy("fid_a", "fid_b").agg(F.count(F.lit(1)).alias("m"))
    checked = alike.join(matched, ["fid_a", "fid_b"], "left").select(
        "fid_a", "fid_b", (F.coalesce(F.col("m"), F.lit(0)) == F.col("n_a")).alias("_same")
    )
    hashes = files.select("fid", "filehash")
    out = (
        pairs.join(checked, ["fid_a", "fid_b"], "left")
        .join(hashes.withColumnsRenamed({"fid": "fid_a", "filehash": "h_a"}), "fid_a", "left")
        .join(hashes.withColumnsRenamed({"fid": "fid_b", "filehash": "h_b"}), "fid_b", "left")
    )
    return out.select(
        "fid_a", "fid_b",
        F.coalesce(F.col("h_a") == F.col("h_b"), F.lit(False)).alias("same_hash"),
        F.coalesce(F.col("_same"), F.lit(False)).alias("same_track"),
    )


def duplicate_links(spark: SparkSession, files: DataFrame, points: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``a, b``: files that some check holds for the same recording. Files with one hash are all linked to the smallest."""
    hashed = hash_duplicates(files, points, as_of)
    least = hashed.groupBy("filehash").agg(F.min("fid").alias("a"))
    same_bytes = hashed.join(least, "filehash").select("a", F.col("fid").alias("b"))
    twins = same_day_duplicates(files, points).select("gpx_fid", "fit_fid")
    keyed = same_key_duplicates(files, points).select("gpx_fid", "fit_fid")
    tracks = identical_tracks(files, points, as_of).filter("same_track").select("fid_a", "fid_b")
    return same_bytes.union(twins).union(keyed).union(tracks).filter("a <> b").distinct()


def cleanup_plan(spark: SparkSession, files: DataFrame, points: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``fid, file, group_id, n_files, keep``: the groups of linked files, with the one to keep of each.

    A file from outside the device archive is kept before one from it, then a FIT file, then the one with most samples,
    then the smallest ``fid``. Files without a link have no row.
    """
    groups = connected_components(spark, duplicate_links(spark, files, points, as_of))
    rows = points.groupBy("fid").agg(F.count("*").alias("rows"))
    found = groups.withColumnRenamed("node", "fid").join(files, "fid").join(rows, "fid", "left")
    rank = F.struct(
        F.coalesce(F.col("dataset") == GARMIN_ORIGINAL, F.lit(False)).alias("archived"),
        (~F.coalesce(F.col("filetype") == "fit", F.lit(False))).alias("other_type"),
        (-F.coalesce("rows", F.lit(0))).alias("fewer"),
        "fid",
    )
    best = found.groupBy("root").agg(F.count("*").alias("n_files"), F.min(rank).alias("best"))
    return found.join(best, "root").select(
        "fid", "file", F.col("root").alias("group_id"), "n_files", (F.col("best.fid") == F.col("fid")).alias("keep")
    )
