"""Landing-area jobs: the manifest, which uploads are pending, the next batch, and retention plans.

Each job takes ``(spark, root)`` with ``root`` the folder holding the store
and landing tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waymark.operators import catalog, retention
from waymark.params import AS_OF
from waymark.session import prepare
from waymark.sources.store import Store


def _store(spark: SparkSession, root: str) -> Store:
    return Store(prepare(spark), root)


def manifest(st: Store) -> DataFrame:
    """The landing listing without payload bytes."""
    return catalog.scan_manifest(st.landing.select("path", "modificationTime", "length"))


def scan_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every upload with its mtime to the second, lower-case extension and size."""
    return manifest(_store(spark, root))


def filter_sources(spark: SparkSession, root: str) -> DataFrame:
    """Uploads the ingest may parse."""
    return catalog.filter_sources(manifest(_store(spark, root))).select("file")


def classify_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Each upload's dataset label from its path."""
    return catalog.classify_dataset(manifest(_store(spark, root)))


def pending(st: Store) -> DataFrame:
    return catalog.pending_files(manifest(st), st.files, st.failed)


def pending_files(spark: SparkSession, root: str) -> DataFrame:
    """Uploads still to ingest: parseable, not failed before, not stored with this mtime."""
    return pending(_store(spark, root))


def skip_known_activities(spark: SparkSession, root: str) -> DataFrame:
    """Pending device exports whose activity is already stored."""
    st = _store(spark, root)
    return catalog.skip_known_activities(pending(st), st.files)


def select_batch(spark: SparkSession, root: str, newest: int = 70, sample: int = 70, seed: int = 42) -> DataFrame:
    """The next ingest batch: newest pending files plus a seeded random draw of the rest."""
    st = _store(spark, root)
    cand = catalog.batch_candidates(manifest(st), st.files, st.failed)
    return catalog.select_batch(cand, newest, sample, seed)


def redundant_exports(spark: SparkSession, root: str) -> DataFrame:
    """Removal plan for device exports already stored, sparing the newest 300."""
    st = _store(spark, root)
    return retention.redundant_exports(st.landing.select("path", "length"), st.files)


def expired_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Removal plan for dated wellness JSON files older than the retention window."""
    return retention.expired_by_date(_store(spark, root).landing.select("path", "length"), AS_OF)


def expired_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Removal plan for activity uploads whose key is below the retention cutoff."""
    st = _store(spark, root)
    return retention.expired_by_key(st.landing.select("path"), st.files, st.points, AS_OF)


def archive_plan(spark: SparkSession, root: str) -> DataFrame:
    """Move plan filing phone exports into the yearly archive."""
    return retention.archive_plan(_store(spark, root).landing)


# DuckDB statements stating the results of the jobs above over views named like the tables.
_MANIFEST_CTE = """
WITH m AS (
  SELECT path AS file, date_trunc('second', modificationTime) AS filemtime,
         CASE WHEN strpos(regexp_extract(path, '[^/]*$'), '.') > 0
              THEN lower(regexp_extract(regexp_extract(path, '[^/]*$'), '[^.]*$')) END AS file_ext,
         length
  FROM landing_files
)
"""

_DATASET_CASE = """CASE
  WHEN regexp_matches({p}, 'GoldenCheetah/.*/activities') THEN 'GoldenCheetah activities'
  WHEN regexp_matches({p}, 'GoldenCheetah/.*/imports') THEN 'GoldenCheetah imports'
  WHEN strpos({p}, '/original/') > 0 THEN 'Garmin Original'
  WHEN strpos({p}, '/GISdata/') > 0 THEN 'GPX repo'
END"""

_KEY = "TRY_CAST(NULLIF(regexp_extract(regexp_extract({p}, '[^/]*$'), '[0-9]{{9,}}'), '') AS BIGINT)"

SCAN_MANIFEST_SQL = _MANIFEST_CTE + "SELECT file, filemtime, file_ext, length FROM m"

_FILTERED_CTE = _MANIFEST_CTE + """, kept AS (
  SELECT * FROM m
  WHERE coalesce(file_ext NOT IN ('csv', 'txt', 'geojson', 'xls', 'sh', 'pdf', 'hrm'), true)
    AND strpos(file, '/Points/') = 0 AND strpos(file, '/Plans/') = 0
)
"""

FILTER_SOURCES_SQL = _FILTERED_CTE + "SELECT file FROM kept"

CLASSIFY_DATASET_SQL = "SELECT path AS file, " + _DATASET_CASE.format(p="path") + " AS dataset FROM landing_files"

_PENDING_CTE = _FILTERED_CTE + """, pend AS (
  SELECT k.file, k.filemtime, """ + _DATASET_CASE.format(p="k.file") + """ AS dataset
  FROM kept k
  WHERE k.file NOT IN (SELECT file FROM failed_files)
    AND NOT EXISTS (SELECT 1 FROM track_files f WHERE f.file = k.file AND f.filemtime = k.filemtime)
), known AS (
  SELECT file, """ + _KEY.format(p="file") + """ AS key FROM pend
  WHERE strpos(file, '/Garmin_Exports/') > 0
    AND """ + _KEY.format(p="file") + """ IN (
      SELECT """ + _KEY.format(p="file") + """ FROM track_files WHERE dataset = 'GoldenCheetah imports')
)
"""

PENDING_FILES_SQL = _PENDING_CTE + "SELECT file, filemtime, dataset FROM pend"

SKIP_KNOWN_ACTIVITIES_SQL = _PENDING_CTE + "SELECT file, key FROM known"

REDUNDANT_EXPORTS_SQL = """
WITH e AS (
  SELECT path AS file, """ + _KEY.format(p="path") + """ AS key, length FROM landing_files
  WHERE strpos(path, '/Garmin_Exports/') > 0
),
lim AS (
  SELECT (SELECT count(*) FROM e) AS n,
         (SELECT min(key) FROM (SELECT key FROM e WHERE key IS NOT NULL ORDER BY key DESC LIMIT 300)) AS spare_from
)
SELECT e.file, e.key, e.length FROM e, lim
WHERE lim.n > 300 AND e.key < lim.spare_from
  AND e.key IN (SELECT """ + _KEY.format(p="file") + """ FROM track_files WHERE dataset = 'GoldenCheetah imports')
"""

EXPIRED_BY_DATE_SQL = """
WITH c AS (
  SELECT path AS file, length,
         TRY_CAST(NULLIF(regexp_extract(regexp_extract(path, '[^/]*$'), '[0-9]{4}-[0-9]{2}-[0-9]{2}'), '') AS DATE) AS file_date
  FROM landing_files
  WHERE strpos(regexp_extract(path, '[^/]*$'), '.') > 0
    AND lower(regexp_extract(regexp_extract(path, '[^/]*$'), '[^.]*$')) = 'json'
)
SELECT file, file_date, length FROM c WHERE file_date < DATE '2026-01-01' - INTERVAL 300 DAY
"""

EXPIRED_BY_KEY_SQL = """
WITH refs AS (
  SELECT f.fid, """ + _KEY.format(p="f.file") + """ AS key FROM track_files f
  WHERE f.filetype = 'fit' AND strpos(lower(f.file), 'activity') > 0
),
r AS (
  SELECT fid, min(time) AS lo, max(time) AS hi FROM track_points WHERE fid IN (SELECT fid FROM refs) GROUP BY fid
),
cut AS (
  SELECT max(refs.key) AS cutoff FROM refs JOIN r USING (fid)
  WHERE CAST(r.lo AS DATE) = CAST(r.hi AS DATE) AND r.hi < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 300 DAY
),
c AS (
  SELECT path AS file, """ + _KEY.format(p="path") + """ AS key FROM landing_files
  WHERE strpos(lower(path), 'activity') > 0
    AND strpos(regexp_extract(path, '[^/]*$'), '.') > 0
    AND lower(regexp_extract(regexp_extract(path, '[^/]*$'), '[^.]*$')) IN ('fit', 'tcx', 'json')
)
SELECT c.file, c.key, cut.cutoff FROM c, cut
WHERE cut.cutoff IS NOT NULL AND cut.cutoff > 11699424969 AND c.key < cut.cutoff
"""

ARCHIVE_PLAN_SQL = """
WITH src AS (
  SELECT path AS file, content, regexp_extract(path, '[^/]*$') AS base FROM landing_files
  WHERE starts_with(path, '/srv/tracks/phone/') AND strpos(substr(path, 19), '/') = 0
),
s2 AS (
  SELECT *, CASE WHEN strpos(base, '.') > 0 THEN regexp_extract(base, '^(.*)\\.[^.]*$', 1) ELSE base END AS stem,
         CASE WHEN strpos(base, '.') > 0 THEN lower(regexp_extract(base, '[^.]*$')) END AS ext
  FROM src
),
cand AS (
  SELECT file, content, base, ext, regexp_extract(stem, '^(.*)_[0-9]{8}$', 1) AS prefix,
         TRY_STRPTIME(NULLIF(regexp_extract(stem, '_([0-9]{8})$', 1), ''), '%Y%m%d')::DATE AS d
  FROM s2
),
ok AS (SELECT * FROM cand WHERE d IS NOT NULL),
plan AS (
  SELECT file, content,
    CASE WHEN ext = 'csv' THEN '/srv/tracks/GISdata/GPX/' || strftime(d, '%Y') || '/csv/' || base
         WHEN ext = 'gpx' THEN '/srv/tracks/GISdata/GPX/' || strftime(d, '%Y') || '/' || strftime(d, '%Y-%m-%d') || '_' || prefix || '.gpx'
    END AS target
  FROM ok WHERE d < (SELECT max(d) FROM ok)
)
SELECT p.file, p.target, coalesce(p.content = l.content, false) AS redundant
FROM plan p LEFT JOIN landing_files l ON l.path = p.target
WHERE p.target IS NOT NULL
"""
