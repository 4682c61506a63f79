"""Retention and filing plans for the landing area.

Each operator returns a plan table (what to remove or where to move a file);
nothing here deletes, moves or writes a source file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.paths import activity_key, base_name, file_ext
from waymark.operators.catalog import EXPORTS_PART, stored_import_keys
from waymark.params import KEY_FLOOR, RETENTION_DAYS

KEEP_NEWEST_EXPORTS = 300
PHONE_SOURCE = "/srv/tracks/phone/"
ARCHIVE_ROOT = "/srv/tracks/GISdata/GPX/"


def redundant_exports(landing: DataFrame, files: DataFrame, keep: int = KEEP_NEWEST_EXPORTS) -> DataFrame:
    """Device exports already stored from the training-log imports, sparing the ``keep`` highest keys.

    The spare threshold is the ``keep``-th highest key, found by a top-k
    selection; with ``keep`` or fewer exports nothing is flagged.
    """
    exports = landing.filter(F.col("path").contains(EXPORTS_PART)).select(
        F.col("path").alias("file"), activity_key("path").alias("key"), "length"
    )
    top = exports.filter(F.col("key").isNotNull()).orderBy(F.col("key").desc()).limit(keep)
    limits = top.agg(F.min("key").alias("_spare_from")).crossJoin(exports.agg(F.count(F.lit(1)).alias("_n")))
    flagged = exports.crossJoin(F.broadcast(limits)).filter(
        (F.col("_n") > keep) & (F.col("key") < F.col("_spare_from"))
    )
    return flagged.join(stored_import_keys(files), "key", "left_semi").select("file", "key", "length")


def expired_by_date(landing: DataFrame, as_of: dt.datetime, days: int = RETENTION_DAYS) -> DataFrame:
    """JSON uploads whose base name carries a valid ``yyyy-MM-dd`` date before the retention cutoff."""
    cutoff = (as_of - dt.timedelta(days=days)).date()
    text = F.regexp_extract(base_name("path"), r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    d = F.try_to_date(text, "yyyy-MM-dd")
    return (
        landing.filter(file_ext("path") == "json")
        .select(F.col("path").alias("file"), F.when(text != "", d).alias("file_date"), "length")
        .filter(F.col("file_date") < F.lit(cutoff))
    )


def expired_by_key(
    landing: DataFrame,
    files: DataFrame,
    points: DataFrame,
    as_of: dt.datetime,
    days: int = RETENTION_DAYS,
    floor: int = KEY_FLOOR,
) -> DataFrame:
    """Activity uploads whose key is below the largest key of old single-day FIT recordings."""
    cutoff_t = F.lit(as_of - dt.timedelta(days=days))
    refs = files.filter((F.col("filetype") == "fit") & F.lower("file").contains("activity")).select(
        "fid", activity_key("file").alias("key")
    )
    refs_b = refs
    ranges = (
        points.select("fid", "time").join(refs_b.select("fid"), "fid", "left_semi")
        .groupBy("fid").agg(F.min("time").alias("lo"), F.max("time").alias("hi"))
    )
    single_day = ranges.filter((F.to_date("lo") == F.to_date("hi")) & (F.col("hi") < cutoff_t))
    cutoff = refs_b.join(single_day, "fid").agg(F.max("key").alias("cutoff")).filter(
        F.col("cutoff").isNotNull() & (F.col("cutoff") > F.lit(floor))
    )
    cand = landing.filter(
        F.lower("path").contains("activity") & file_ext("path").isin("fit", "tcx", "json")
    ).select(F.col("path").alias("file"), activity_key("path").alias("key"))
    return (
        cand.crossJoin(F.broadcast(cutoff))
        .filter(F.col("key") < F.col("cutoff"))
        .select("file", "key", "cutoff")
    )


def archive_plan(landing: DataFrame, source: str = PHONE_SOURCE, root: str = ARCHIVE_ROOT) -> DataFrame:
    """Where each dated phone export goes in the yearly archive; the newest day is held back.

    ``redundant`` is true when the archive already holds the target with the
    same bytes. Only pairs of equal length are hashed; all other contents stay unread.
    """
    src = landing.filter(
        F.col("path").startswith(source)
        & ~F.expr(f"substring(path, {len(source) + 1})").contains("/")
    )
    b = base_name("path")
    stem = F.when(F.instr(b, ".") > 0, F.regexp_extract(b, r"^(.*)\.[^.]*$", 1)).otherwise(b)
    digits = F.regexp_extract(stem, r"_([0-9]{8})$", 1)
    cand = src.select(
        F.col("path").alias("file"),
        b.alias("base"),
        file_ext("path").alias("ext"),
        F.regexp_extract(stem, r"^(.*)_[0-9]{8}$", 1).alias("prefix"),
        F.when(digits != "", F.try_to_date(digits, "yyyyMMdd")).alias("d"),
        "length",
    ).filter(F.col("d").isNotNull())
    newest = cand.agg(F.max("d").alias("_newest"))
    year = F.date_format("d", "yyyy")
    target = (
        F.when(F.col("ext") == "csv", F.concat(F.lit(root), year, F.lit("/csv/"), F.col("base")))
        .when(
            F.col("ext") == "gpx",
            F.concat(F.lit(root), year, F.lit("/"), F.date_format("d", "yyyy-MM-dd"), F.lit("_"), F.col("prefix"), F.lit(".gpx")),
        )
    )
    plan = (
        cand.crossJoin(F.broadcast(newest))
        .filter(F.col("d") < F.col("_newest"))
        .select("file", target.alias("target"), "length")
        .filter(F.col("target").isNotNull())
    )
    held = landing.select(F.col("path").alias("target"), "length")
    pairs = plan.join(held, ["target", "length"]).select("file", "target")
    named = pairs.select(F.explode(F.array("file", "target")).alias("path")).distinct()
    hashed = landing.join(named, "path", "left_semi").select("path", F.sha2("content", 256).alias("hash"))
    same = (
        pairs.join(hashed.select(F.col("path").alias("file"), "hash"), "file")
        .join(hashed.select(F.col("path").alias("target"), "hash"), ["target", "hash"])
        .select("file", F.lit(True).alias("same"))
    )
    return plan.join(same, "file", "left").select("file", "target", F.coalesce("same", F.lit(False)).alias("redundant"))
