"""The landing area as a manifest, and the choice of which uploads an ingest run parses.

Every operator here works on file metadata only (path, mtime, length); none
reads ``content``, so on a binary-file listing the Parquet/listing scan prunes
the payload column and the work stays proportional to the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.paths import activity_key, file_ext, floor_seconds
from waymark.sources.store import GARMIN_ORIGINAL, GC_ACTIVITIES, GC_IMPORTS, GPX_REPO

# Extensions the ingest never parses (compared lower-cased).
SKIPPED_EXTENSIONS = ["csv", "txt", "geojson", "xls", "sh", "pdf", "hrm"]
# Path parts (exact case) that mark planned routes and point collections.
EXCLUDED_PATH_PARTS = ["/Points/", "/Plans/"]

# Dataset rules in order; when several match, the last one wins.
DATASET_RULES = [
    ("/GISdata/", GPX_REPO, False),
    ("/original/", GARMIN_ORIGINAL, False),
    ("GoldenCheetah/.*/imports", GC_IMPORTS, True),
    ("GoldenCheetah/.*/activities", GC_ACTIVITIES, True),
]

# Device exports that may duplicate a training-log import.
EXPORTS_PART = "/Garmin_Exports/"


def scan_manifest(landing: DataFrame) -> DataFrame:
    """``file, filemtime, file_ext, length`` for every upload; mtime floored to whole seconds."""
    return landing.select(
        F.col("path").alias("file"),
        floor_seconds("modificationTime").alias("filemtime"),
        file_ext("path").alias("file_ext"),
        F.col("length"),
    )


def dataset_of(path: Column | str) -> Column:
    """The dataset label of a path: the last matching rule wins, null when none matches."""
    p = F.col(path) if isinstance(path, str) else path
    out = F.lit(None).cast("string")
    for pattern, label, is_regex in DATASET_RULES:
        hit = p.rlike(pattern) if is_regex else p.contains(pattern)
        out = F.when(hit, F.lit(label)).otherwise(out)
    return out


def classify_dataset(manifest: DataFrame) -> DataFrame:
    """``file, dataset`` for every manifest row."""
    return manifest.select("file", dataset_of("file").alias("dataset"))


def parseable(manifest: DataFrame) -> Column:
    """True for uploads the ingest may parse."""
    ext_ok = ~F.coalesce(F.col("file_ext").isin(*SKIPPED_EXTENSIONS), F.lit(False))
    path_ok = ~F.col("file").contains(EXCLUDED_PATH_PARTS[0]) & ~F.col("file").contains(EXCLUDED_PATH_PARTS[1])
    return ext_ok & path_ok


def filter_sources(manifest: DataFrame) -> DataFrame:
    """Manifest rows the ingest may parse: no skipped extension and no excluded path part."""
    return manifest.filter(parseable(manifest))


def pending_files(manifest: DataFrame, files: DataFrame, failed: DataFrame) -> DataFrame:
    """Parseable uploads not failed before and not stored with the same (path, mtime) pair.

    Returns ``file, filemtime, dataset``. An edited file (stored under another
    mtime) stays pending.
    """
    cand = filter_sources(manifest).select("file", "filemtime")
    cand = cand.join(failed.select("file").distinct(), "file", "left_anti")
    stored = files.select("file", "filemtime").distinct()
    cand = cand.join(stored, ["file", "filemtime"], "left_anti")
    return cand.select("file", "filemtime", dataset_of("file").alias("dataset"))


def stored_import_keys(files: DataFrame) -> DataFrame:
    """Distinct activity keys of stored training-log imports."""
    return (
        files.filter(F.col("dataset") == GC_IMPORTS)
        .select(activity_key("file").alias("key"))
        .filter(F.col("key").isNotNull())
        .distinct()
    )


def skip_known_activities(pending: DataFrame, files: DataFrame) -> DataFrame:
    """Pending device exports whose activity key is already stored from the training-log imports."""
    cand = pending.filter(F.col("file").contains(EXPORTS_PART)).select(
        "file", activity_key("file").alias("key")
    )
    return cand.join(stored_import_keys(files), "key", "left_semi").select("file", "key")


def select_batch(pending: DataFrame, newest: int = 70, sample: int = 70, seed: int = 42) -> DataFrame:
    """The ``newest`` latest pending files plus ``sample`` others drawn without replacement.

    Both picks are top-k selections (``TakeOrderedAndProject``): the random
    draw orders by a seeded hash of the path, so it is reproducible for a seed
    and never needs the whole listing on one task.
    """
    base = pending.select("file", "filemtime")
    head = base.orderBy(F.col("filemtime").desc(), F.col("file").asc()).limit(newest)
    rest = base.join(head.select("file"), "file", "left_anti")
    drawn = rest.orderBy(F.xxhash64(F.col("file"), F.lit(seed)), F.col("file")).limit(sample)
    return head.unionByName(drawn)


def batch_candidates(manifest: DataFrame, files: DataFrame, failed: DataFrame) -> DataFrame:
    """Pending uploads minus device exports already stored: what an ingest run attempts."""
    pend = pending_files(manifest, files, failed)
    known = skip_known_activities(pend, files).select("file")
    return pend.join(known, "file", "left_anti")
