"""Jobs joining samples to times and places: nearest stored time, history gap fill, waypoints, flagged cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.operators import asof, spatial
from waymark.session import prepare, scratch_path
from waymark.sinks.gpx import write_gpx
from waymark.sources.store import Store


def _store(spark: SparkSession, root: str) -> Store:
    return Store(prepare(spark), root)


def nearest_time_join(spark: SparkSession, root: str) -> DataFrame:
    """Each phone position with the nearest stored sample time and the gap in seconds."""
    st = _store(spark, root)
    left = st.history.select("Time", "X_LON", "Y_LAT")
    out = asof.nearest_time(left, asof.stored_times(st.points, st.files))
    return out.select("Time", "X_LON", "Y_LAT", "nearest_time", "gap_seconds")


def import_location_history(spark: SparkSession, root: str) -> DataFrame:
    """Phone positions that fill the gaps between recorded samples, as samples of one new history file."""
    st = _store(spark, root)
    return asof.import_history(st.history, st.points, st.files)


def tracks_near_waypoints(spark: SparkSession, root: str, pad: float = spatial.WAYPOINT_PAD,
                          region: str | None = None, name_pattern: str | None = None) -> DataFrame:
    """Which files pass within ``pad`` Mercator metres of each waypoint."""
    st = _store(spark, root)
    return spatial.tracks_near_waypoints(st.points, st.waypoints, pad, region, name_pattern)


def points_in_flagged_cells(spark: SparkSession, root: str) -> DataFrame:
    """Samples inside each hand-flagged grid cell, with their files."""
    st = _store(spark, root)
    return spatial.points_in_flagged_cells(st.points, st.files, st.flagged)


def update_ignore_list(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The new ignore list after adding location-history cells wholesale.

    When ``out_dir`` is given the new list is written there as
    ``ignore_points.parquet`` and the review queue as ``review_cells.parquet``;
    the returned frame reads the written list back.
    """
    st = _store(spark, root)
    new_list, review = spatial.update_ignore_list(st.points, st.files, st.flagged, st.ignore)
    if out_dir is None:
        return new_list
    target = f"{out_dir.rstrip('/')}/ignore_points.parquet"
    new_list.write.mode("overwrite").parquet(target)
    review.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/review_cells.parquet")
    return spark.read.parquet(target)


def waypoint_track_points(st: Store) -> DataFrame:
    """Distinct located samples of every file passing near a waypoint."""
    fids = spatial.tracks_near_waypoints(st.points, st.waypoints).select("fid").distinct()
    located = st.points.filter(F.col("X_LON").isNotNull() & F.col("Y_LAT").isNotNull())
    # File ids are few, so samples are not shuffled for them; equal samples then meet by time, not in one task for a whole file.
    return located.join(F.broadcast(fids), "fid", "left_semi").repartition("fid", "time").distinct()


def export_waypoint_tracks(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write one GPX document per file passing near a waypoint; report points and time range per file."""
    st = _store(spark, root)
    pts = waypoint_track_points(st)
    write_gpx(pts.select("fid", "time", "X_LON", "Y_LAT", "ALT"), out_dir or scratch_path(spark, "waypoint-gpx"))
    return pts.groupBy("fid").agg(
        F.count(F.lit(1)).alias("n_points"), F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )


# DuckDB statements stating the results of the jobs above over views named like the tables.
_STORED_TIMES = """(SELECT DISTINCT time FROM track_points
  WHERE fid NOT IN (SELECT fid FROM track_files WHERE dataset = 'Google location history'))"""

NEAREST_TIME_JOIN_SQL = """
WITH r AS """ + _STORED_TIMES + """,
lh AS (SELECT Time, X_LON, Y_LAT FROM location_history),
p AS (SELECT lh.*, r.time AS prev_t FROM lh ASOF LEFT JOIN r ON lh.Time >= r.time),
pn AS (SELECT p.*, r.time AS next_t FROM p ASOF LEFT JOIN r ON p.Time <= r.time)
SELECT Time, X_LON, Y_LAT,
  CASE WHEN next_t IS NULL OR (prev_t IS NOT NULL AND epoch_us(Time) - epoch_us(prev_t) <= epoch_us(next_t) - epoch_us(Time))
       THEN prev_t ELSE next_t END AS nearest_time,
  abs(epoch_us(CASE WHEN next_t IS NULL OR (prev_t IS NOT NULL AND epoch_us(Time) - epoch_us(prev_t) <= epoch_us(next_t) - epoch_us(Time))
       THEN prev_t ELSE next_t END) - epoch_us(Time)) / 1e6 AS gap_seconds
FROM pn
"""

IMPORT_LOCATION_HISTORY_SQL = """
WITH r AS """ + _STORED_TIMES + """,
h AS (SELECT DISTINCT * FROM location_history),
p AS (SELECT h.*, r.time AS prev_t FROM h ASOF LEFT JOIN r ON h.Time >= r.time),
pn AS (SELECT p.*, r.time AS next_t FROM p ASOF LEFT JOIN r ON p.Time <= r.time),
kept AS (
  SELECT * FROM pn
  WHERE (prev_t IS NULL OR epoch_us(Time) - epoch_us(prev_t) >= 240000000)
    AND (next_t IS NULL OR epoch_us(next_t) - epoch_us(Time) >= 240000000)
)
SELECT (SELECT max(fid) FROM (SELECT fid FROM track_files UNION ALL SELECT fid FROM track_points)) + 1 AS fid,
       Time AS time, X_LON, Y_LAT, Altitude AS ALT, Velocity AS speed, Accuracy, Main_activity AS Name
FROM kept
"""

_PROJECTED = """(SELECT fid, time, X_LON, Y_LAT, 6378137 * radians(X_LON) AS pX,
        6378137 * ln(tan(pi() / 4 + radians(Y_LAT) / 2)) AS pY
 FROM track_points WHERE X_LON IS NOT NULL AND Y_LAT IS NOT NULL AND abs(Y_LAT) < 90)"""

_NEAR_WAYPOINTS = """SELECT DISTINCT w.name, w.Region, w.X, w.Y, p.fid
FROM (SELECT DISTINCT name, Region, X, Y FROM waypoints) w JOIN """ + _PROJECTED + """ p
  ON abs(p.pX - w.X) < 30 AND abs(p.pY - w.Y) < 30"""

TRACKS_NEAR_WAYPOINTS_SQL = _NEAR_WAYPOINTS

POINTS_IN_FLAGGED_CELLS_SQL = """
SELECT c.X, c.Y, c.Resolution, p.fid, p.time, p.X_LON, p.Y_LAT, f.dataset, f.file
FROM (SELECT DISTINCT X, Y, Resolution FROM flagged_cells) c
JOIN (SELECT DISTINCT * FROM """ + _PROJECTED + """) p
  ON abs(p.pX - c.X) < c.Resolution / 2 AND abs(p.pY - c.Y) < c.Resolution / 2
LEFT JOIN track_files f ON f.fid = p.fid
"""

UPDATE_IGNORE_LIST_SQL = """
WITH p AS (
  SELECT q.*, f.dataset FROM """ + _PROJECTED + """ q LEFT JOIN track_files f ON f.fid = q.fid
  WHERE abs(q.pX) > 0.0001 AND abs(q.pY) > 0.0001
),
hits AS (
  SELECT c.X, c.Y, c.Resolution, p.* EXCLUDE (pX, pY)
  FROM (SELECT DISTINCT X, Y, Resolution FROM flagged_cells) c
  JOIN p ON abs(p.pX - c.X) < c.Resolution / 2 AND abs(p.pY - c.Y) < c.Resolution / 2
),
cells AS (SELECT X, Y, Resolution FROM hits GROUP BY ALL HAVING bool_or(coalesce(dataset = 'Google location history', false)))
SELECT DISTINCT fid, time, X_LON, Y_LAT FROM (
  SELECT fid, time, X_LON, Y_LAT FROM ignore_points
  UNION ALL
  SELECT h.fid, h.time, h.X_LON, h.Y_LAT FROM hits h JOIN cells USING (X, Y, Resolution)
)
"""

EXPORT_WAYPOINT_TRACKS_SQL = """
WITH f AS (SELECT DISTINCT fid FROM (""" + _NEAR_WAYPOINTS + """)),
d AS (SELECT DISTINCT * FROM track_points WHERE X_LON IS NOT NULL AND Y_LAT IS NOT NULL AND fid IN (SELECT fid FROM f))
SELECT fid, count(*) AS n_points, min(time) AS first_time, max(time) AS last_time FROM d GROUP BY fid
"""
