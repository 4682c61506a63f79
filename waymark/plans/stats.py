"""Store statistics jobs: activities, file counts, crosstabs, yearly counts, totals, monitoring, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waymark.operators import stats
from waymark.params import AS_OF
from waymark.plans.catalog import manifest
from waymark.session import prepare
from waymark.sources.store import MONITORING_HR, MONITORING_RR, Store


def _store(spark: SparkSession, root: str) -> Store:
    return Store(prepare(spark), root)


def find_activities(spark: SparkSession, root: str, Sport="running", SubSport=None, Name=None) -> DataFrame:
    """File-days whose samples carry the given activity labels."""
    st = _store(spark, root)
    return stats.find_activities(st.points, st.files, Sport=Sport, SubSport=SubSport, Name=Name)


def file_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Files by inner type, by outer extension, and uploads by extension."""
    st = _store(spark, root)
    return stats.file_type_counts(st.files, manifest(st))


def activity_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled file counts for four label pairs."""
    st = _store(spark, root)
    return stats.activity_crosstab(stats.file_labels(st.points, st.files))


def activity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Files per activity label triple, nulls kept."""
    st = _store(spark, root)
    return stats.activity_counts(stats.file_labels(st.points, st.files))


def files_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Files per year and type, and per year."""
    st = _store(spark, root)
    return stats.files_per_year(st.points, st.files)


def store_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows, files, days, variables and source bytes of the store."""
    st = _store(spark, root)
    return stats.store_totals(st.points, st.files, st.landing.select("length"))


def recent_monitoring(spark: SparkSession, root: str) -> DataFrame:
    """Recent rows per wellness table and whether the table looks stale."""
    st = _store(spark, root)
    tables = {MONITORING_HR: st.table(MONITORING_HR), MONITORING_RR: st.table(MONITORING_RR)}
    return stats.recent_monitoring(tables, AS_OF)


def check_store_invariants(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the file table's rules."""
    return stats.check_store_invariants(_store(spark, root).files)


def store_report(spark: SparkSession, root: str) -> DataFrame:
    """The nightly statistics report as one long table."""
    st = _store(spark, root)
    return stats.store_report(st.points, st.files, manifest(st), st.landing.select("length"))


# DuckDB statements stating the results of the jobs above over views named like the tables.
FIND_ACTIVITIES_SQL = """
SELECT d.fid, d.day, f.file, f.dataset
FROM (SELECT DISTINCT fid, CAST(time AS DATE) AS day FROM track_points WHERE Sport = 'running') d
LEFT JOIN track_files f ON f.fid = d.fid
"""

FILE_TYPE_COUNTS_SQL = """
SELECT 'filetype' AS basis, filetype AS value, count(DISTINCT fid) AS files FROM track_files GROUP BY filetype
UNION ALL
SELECT 'extension', CASE WHEN strpos(regexp_extract(file, '[^/]*$'), '.') > 0
                         THEN lower(regexp_extract(regexp_extract(file, '[^/]*$'), '[^.]*$')) END, count(DISTINCT fid)
FROM track_files GROUP BY 2
UNION ALL
SELECT 'upload', CASE WHEN strpos(regexp_extract(path, '[^/]*$'), '.') > 0
                      THEN lower(regexp_extract(regexp_extract(path, '[^/]*$'), '[^.]*$')) END, count(*)
FROM landing_files GROUP BY 2
"""

_LABELS_CTE = """
WITH l AS (
  SELECT coalesce(p.fid, f.fid) AS fid, p.Name, p.Sport, p.SubSport, f.dataset, f.filetype
  FROM (SELECT DISTINCT fid, Name, Sport, SubSport FROM track_points) p
  FULL JOIN track_files f ON f.fid = p.fid
)
"""

ACTIVITY_COUNTS_SQL = _LABELS_CTE + """
SELECT Name, SubSport, Sport, count(DISTINCT fid) AS files FROM l GROUP BY Name, SubSport, Sport
"""


def _crosstab_part(a: str, b: str) -> str:
    return f"""
SELECT '{a} × {b}' AS pair, da.a, db.b, coalesce(c.files, 0) AS files
FROM (SELECT DISTINCT CAST({a} AS VARCHAR) AS a FROM l WHERE {a} IS NOT NULL AND {b} IS NOT NULL) da
CROSS JOIN (SELECT DISTINCT CAST({b} AS VARCHAR) AS b FROM l WHERE {a} IS NOT NULL AND {b} IS NOT NULL) db
LEFT JOIN (SELECT CAST({a} AS VARCHAR) AS a, CAST({b} AS VARCHAR) AS b, count(DISTINCT fid) AS files
           FROM l WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY 1, 2) c ON c.a = da.a AND c.b = db.b"""


ACTIVITY_CROSSTAB_SQL = _LABELS_CTE + "\nUNION ALL\n".join(_crosstab_part(a, b) for a, b in stats.CROSSTAB_PAIRS)

FILES_PER_YEAR_SQL = """
WITH t AS (
  SELECT DISTINCT p.fid, CAST(year(p.time) AS INTEGER) AS year, f.filetype
  FROM track_points p LEFT JOIN track_files f ON f.fid = p.fid
)
SELECT 'year_type' AS level, year, filetype, count(DISTINCT fid) AS files FROM t GROUP BY year, filetype
UNION ALL
SELECT 'year', year, NULL, count(DISTINCT fid) FROM t GROUP BY year
"""

STORE_TOTALS_SQL = """
SELECT (SELECT count(*) FROM track_points) AS rows,
       (SELECT count(DISTINCT fid) FROM track_files) AS files,
       (SELECT count(DISTINCT CAST(time AS DATE)) FROM track_points) AS days,
       (SELECT count(*) FROM (DESCRIBE track_points)) + (SELECT count(*) FROM (DESCRIBE track_files)) - 1 AS variables,
       (SELECT sum(length) FROM landing_files) AS source_bytes
"""

RECENT_MONITORING_SQL = """
SELECT 'monitoring_hr' AS "table",
       count(*) FILTER (WHERE timestamp >= TIMESTAMPTZ '2025-11-01 00:00:00+00'
                          AND timestamp < TIMESTAMPTZ '2026-01-01 00:00:00+00') AS recent_rows,
       count(*) FILTER (WHERE timestamp >= TIMESTAMPTZ '2025-11-01 00:00:00+00'
                          AND timestamp < TIMESTAMPTZ '2026-01-01 00:00:00+00') <= 1 AS stale,
       max(timestamp) AS latest
FROM monitoring_hr
UNION ALL
SELECT 'monitoring_rr',
       count(*) FILTER (WHERE timestamp >= TIMESTAMPTZ '2025-11-01 00:00:00+00'
                          AND timestamp < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
       count(*) FILTER (WHERE timestamp >= TIMESTAMPTZ '2025-11-01 00:00:00+00'
                          AND timestamp < TIMESTAMPTZ '2026-01-01 00:00:00+00') <= 1,
       max(timestamp)
FROM monitoring_rr
"""

CHECK_STORE_INVARIANTS_SQL = """
SELECT 'duplicate_fid' AS "check", count(*) AS violations FROM track_files
WHERE fid IN (SELECT fid FROM track_files GROUP BY fid HAVING count(*) > 1)
UNION ALL
SELECT 'duplicate_file', count(*) FROM track_files
WHERE file IN (SELECT file FROM track_files GROUP BY file HAVING count(*) > 1)
UNION ALL
SELECT 'planned_route', count(*) FROM track_files WHERE strpos(file, '/Plans/') > 0 OR strpos(file, '/ROUT/') > 0
"""
