"""Duplicate-detection jobs over the stored files: superseded copies, twins, hash groups, overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waymark.operators import duplicates
from waymark.params import AS_OF
from waymark.session import prepare
from waymark.sources.store import Store


def _store(spark: SparkSession, root: str) -> Store:
    return Store(prepare(spark), root)


def superseded_files(spark: SparkSession, root: str) -> DataFrame:
    """Stored files replaced by a newer copy at the same path."""
    return duplicates.superseded_files(_store(spark, root).files)


def history_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Location-history imports, all but the latest marked outdated.

    With ``store`` given, the outdated imports are deleted from that store
    with their samples (only the years they touch are rewritten).
    """
    from waymark.session import stage
    from waymark.sinks.store import delete_fids, recover

    if store is not None:
        recover(spark, store)
    flags = duplicates.history_refresh(_store(spark, root).files)
    if store is None:
        return flags
    staged = stage(spark, flags, "history-flags")
    delete_fids(spark, store, staged.filter("outdated").select("fid"))
    return staged


def same_day_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """GPX imports that repeat a FIT recording of the same day."""
    st = _store(spark, root)
    return duplicates.same_day_duplicates(st.files, st.points)


def same_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """GPX files covered by a FIT twin with the same activity key."""
    st = _store(spark, root)
    return duplicates.same_key_duplicates(st.files, st.points)


def hash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Byte-identical older files, with the archive copy marked for removal."""
    st = _store(spark, root)
    return duplicates.hash_duplicates(st.files, st.points, AS_OF)


def overlapping_files(spark: SparkSession, root: str, mode: str = "overlap") -> DataFrame:
    """Pairs of stored files whose recording ranges meet."""
    st = _store(spark, root)
    return duplicates.overlapping_files(st.files, st.points, mode)


def identical_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Older overlapping pairs: same bytes, same track."""
    st = _store(spark, root)
    return duplicates.identical_tracks(st.files, st.points, AS_OF)


def source_cleanup_plan(spark: SparkSession, root: str) -> DataFrame:
    """Groups of files that hold one recording, with the file to keep; nothing is removed."""
    st = _store(spark, root)
    return duplicates.cleanup_plan(spark, st.files, st.points, AS_OF)


# DuckDB statements stating the results of the jobs above over views named like the tables.
SUPERSEDED_FILES_SQL = """
SELECT f.fid, f.file, f.filemtime FROM track_files f
WHERE EXISTS (SELECT 1 FROM track_files g WHERE g.file = f.file AND g.filemtime > f.filemtime)
"""

HISTORY_REFRESH_SQL = """
WITH h AS (SELECT fid, file, parsed FROM track_files WHERE dataset = 'Google location history'),
top AS (SELECT fid FROM h ORDER BY parsed DESC, fid DESC LIMIT 1)
SELECT fid, file, parsed, fid <> (SELECT fid FROM top) AS outdated FROM h
"""

SAME_DAY_DUPLICATES_SQL = """
WITH gc AS (
  SELECT fid, filetype,
    CASE WHEN filetype = 'gpx'
           THEN regexp_extract(regexp_replace(regexp_extract(file, '[^/]*$'), 'activity_', ''), '^[^_.]*')
         WHEN filetype = 'fit'
           THEN split_part(regexp_extract(file, '[^/]*$'), '_ACTIVITY', 1) END AS key
  FROM track_files WHERE dataset = 'GoldenCheetah imports'
),
p AS (
  SELECT DISTINCT fid, time, SubSport, CAST(time AS DATE) AS day FROM track_points WHERE fid IN (SELECT fid FROM gc)
),
fd AS (
  SELECT p.fid, p.day, gc.filetype, gc.key, count(*) AS n, min(time) AS lo, max(time) AS hi
  FROM p JOIN gc USING (fid) GROUP BY ALL
),
days AS (SELECT day FROM fd GROUP BY day HAVING count(DISTINCT filetype) = 2),
one AS (SELECT fid FROM (SELECT DISTINCT fid, day, SubSport FROM p) GROUP BY fid HAVING count(*) = 1),
big AS (SELECT * FROM fd WHERE day IN (SELECT day FROM days) AND n > 1000)
SELECT g.fid AS gpx_fid, f.fid AS fit_fid, g.day
FROM big g JOIN big f ON g.day = f.day AND g.key = f.key AND g.lo = f.lo AND g.hi = f.hi
WHERE g.filetype = 'gpx' AND f.filetype = 'fit' AND g.fid IN (SELECT fid FROM one)
"""

SAME_KEY_DUPLICATES_SQL = """
WITH c AS (
  SELECT fid, filetype, dataset,
         TRY_CAST(NULLIF(regexp_extract(regexp_extract(file, '[^/]*$'), '[0-9]{9,}'), '') AS BIGINT) AS key
  FROM track_files WHERE strpos(lower(file), 'activity') > 0
),
g AS (
  SELECT dataset, key FROM c WHERE key IS NOT NULL GROUP BY dataset, key
  HAVING count(*) FILTER (WHERE filetype = 'gpx') = 1 AND count(*) FILTER (WHERE filetype = 'fit') = 1
),
t AS (
  SELECT c.* FROM c JOIN g ON c.key = g.key AND c.dataset IS NOT DISTINCT FROM g.dataset
  WHERE c.filetype IN ('gpx', 'fit')
),
r AS (SELECT fid, min(time) AS lo, max(time) AS hi, count(*) AS n FROM track_points GROUP BY fid),
tr AS (SELECT t.*, r.lo, r.hi, r.n FROM t JOIN r USING (fid))
SELECT a.fid AS gpx_fid, b.fid AS fit_fid, a.key
FROM tr a JOIN tr b ON a.key = b.key AND a.dataset IS NOT DISTINCT FROM b.dataset
WHERE a.filetype = 'gpx' AND b.filetype = 'fit'
  AND b.lo <= a.lo AND a.hi <= b.hi AND b.n > 10 AND b.n >= a.n
"""

HASH_DUPLICATES_SQL = """
WITH r AS (SELECT fid, min(time) AS lo, max(time) AS hi FROM track_points GROUP BY fid),
q AS (
  SELECT f.fid, f.filehash, f.dataset FROM track_files f JOIN r USING (fid)
  WHERE r.lo < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 300 DAY
     OR r.hi < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 300 DAY
),
g AS (
  SELECT filehash, count(*) FILTER (WHERE dataset = 'Garmin Original') AS arch FROM q
  GROUP BY filehash HAVING count(*) >= 2
)
SELECT q.filehash, q.fid, q.dataset,
  CASE WHEN g.arch <> 1 THEN 'report' WHEN q.dataset = 'Garmin Original' THEN 'remove' ELSE 'keep' END AS action
FROM q JOIN g USING (filehash)
"""

_OVERLAP_CTE = """
WITH r AS (
  SELECT p.fid, min(p.time) AS lo, max(p.time) AS hi FROM track_points p
  WHERE p.fid IN (SELECT fid FROM track_files WHERE filetype NOT IN ('json', 'tcx')) GROUP BY p.fid
),
pairs AS (
  SELECT a.fid AS fid_a, b.fid AS fid_b FROM r a JOIN r b ON a.fid < b.fid AND a.lo <= b.hi AND b.lo <= a.hi
)
"""

OVERLAPPING_FILES_SQL = _OVERLAP_CTE + """,
deg AS (SELECT fid, count(*) AS n FROM (SELECT fid_a AS fid FROM pairs UNION ALL SELECT fid_b FROM pairs) GROUP BY fid)
SELECT fid_a, fid_b, da.n AS n_a, db.n AS n_b
FROM pairs JOIN deg da ON da.fid = fid_a JOIN deg db ON db.fid = fid_b
"""

IDENTICAL_TRACKS_SQL = """
WITH r AS (
  SELECT p.fid, min(p.time) AS lo, max(p.time) AS hi FROM track_points p
  WHERE p.fid IN (SELECT fid FROM track_files WHERE filetype NOT IN ('json', 'tcx')) GROUP BY p.fid
),
o AS (SELECT * FROM r WHERE hi < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 300 DAY),
pairs AS (
  SELECT a.fid AS fid_a, b.fid AS fid_b FROM o a JOIN o b ON a.fid < b.fid AND a.lo <= b.hi AND b.lo <= a.hi
),
tl AS (
  SELECT fid, list((time, X_LON, Y_LAT) ORDER BY time, X_LON, Y_LAT) AS line
  FROM (SELECT DISTINCT fid, time, X_LON, Y_LAT FROM track_points) GROUP BY fid
)
SELECT fid_a, fid_b, coalesce(fa.filehash = fb.filehash, false) AS same_hash,
       coalesce(la.line IS NOT DISTINCT FROM lb.line, false) AS same_track
FROM pairs
LEFT JOIN track_files fa ON fa.fid = fid_a LEFT JOIN track_files fb ON fb.fid = fid_b
LEFT JOIN tl la ON la.fid = fid_a LEFT JOIN tl lb ON lb.fid = fid_b
"""

SOURCE_CLEANUP_PLAN_SQL = f"""
WITH RECURSIVE links AS (
  SELECT a.fid AS a, b.fid AS b FROM ({HASH_DUPLICATES_SQL}) a JOIN ({HASH_DUPLICATES_SQL}) b USING (filehash)
  UNION SELECT gpx_fid, fit_fid FROM ({SAME_DAY_DUPLICATES_SQL})
  UNION SELECT gpx_fid, fit_fid FROM ({SAME_KEY_DUPLICATES_SQL})
  UNION SELECT fid_a, fid_b FROM ({IDENTICAL_TRACKS_SQL}) WHERE same_track
),
both_ways AS MATERIALIZED (SELECT a, b FROM links WHERE a <> b UNION SELECT b, a FROM links WHERE a <> b),
reach(fid, other) AS (
  SELECT a, a FROM both_ways UNION SELECT r.fid, l.b FROM reach r JOIN both_ways l ON l.a = r.other
),
g AS (SELECT fid, min(other) AS group_id, count(*) AS n_files FROM reach GROUP BY fid),
n AS (SELECT fid, count(*) AS n FROM track_points GROUP BY fid)
SELECT fid, file, group_id, n_files, row_number() OVER (
  PARTITION BY group_id ORDER BY coalesce(dataset = 'Garmin Original', false), coalesce(filetype = 'fit', false) DESC,
  coalesce(n, 0) DESC, fid) = 1 AS keep
FROM g JOIN track_files USING (fid) LEFT JOIN n USING (fid)
"""
