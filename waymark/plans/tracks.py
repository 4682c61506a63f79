"""Per-sample and per-file track jobs: projection, masking, kinematics, lines, quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.operators import quality, tracks
from waymark.params import AS_OF
from waymark.session import prepare
from waymark.sources.store import Store


def _store(spark: SparkSession, root: str) -> Store:
    return Store(prepare(spark), root)


def project_mercator(spark: SparkSession, root: str) -> DataFrame:
    """Every stored sample with Web Mercator metres added."""
    return tracks.project_mercator(_store(spark, root).points)


def mask_invalid_coords(spark: SparkSession, root: str) -> DataFrame:
    """Every stored sample, with FIT and TCX sentinel fixes turned into missing fixes."""
    st = _store(spark, root)
    return tracks.mask_invalid_coords(st.points, st.files)


def track_kinematics(spark: SparkSession, root: str) -> DataFrame:
    """Step distance, time step and speed between consecutive located samples of each file."""
    st = _store(spark, root)
    return tracks.track_kinematics(st.points, st.files)


def track_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each stored file's located points as one ordered line."""
    st = _store(spark, root)
    return tracks.track_lines(st.points, st.files)


def history_day_lines(spark: SparkSession, root: str) -> DataFrame:
    """The location history as one line per day, each starting where the one before ends."""
    st = _store(spark, root)
    return tracks.history_day_lines(st.points, st.files)


def file_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-file sample count, located count and time range from the stored samples."""
    pts = _store(spark, root).points
    return pts.groupBy("fid").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("X_LON").isNotNull() & F.col("Y_LAT").isNotNull()).alias("locations"),
        F.min("time").alias("filedatastart"),
        F.max("time").alias("filedataend"),
    )


def altitude_outliers(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    return quality.altitude_outliers(st.points, st.files)


def speed_outliers(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    return quality.speed_outliers(st.points, st.files)


def speed_outlier_points(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    return quality.speed_outlier_points(st.points, st.files)


def jump_outliers(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    return quality.jump_outliers(st.points, st.files)


def tail_histogram(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    return quality.tail_histogram(st.points, st.files)


def time_anomalies(spark: SparkSession, root: str) -> DataFrame:
    st = _store(spark, root)
    return quality.time_anomalies(st.points, st.files, AS_OF)


# DuckDB statements stating the results of the jobs above over views named like the tables.
PROJECT_MERCATOR_SQL = """
SELECT fid, time, X_LON, Y_LAT,
  CASE WHEN X_LON IS NOT NULL AND Y_LAT IS NOT NULL AND abs(Y_LAT) < 90 THEN 6378137 * radians(X_LON) END AS X,
  CASE WHEN X_LON IS NOT NULL AND Y_LAT IS NOT NULL AND abs(Y_LAT) < 90
       THEN 6378137 * ln(tan(pi() / 4 + radians(Y_LAT) / 2)) END AS Y
FROM track_points
"""

MASK_INVALID_COORDS_SQL = """
SELECT p.fid, p.time,
  CASE WHEN f.filetype IN ('fit', 'tcx') AND (p.X_LON >= 179.99 OR p.Y_LAT >= 179.99) THEN NULL ELSE p.X_LON END AS X_LON,
  CASE WHEN f.filetype IN ('fit', 'tcx') AND (p.X_LON >= 179.99 OR p.Y_LAT >= 179.99) THEN NULL ELSE p.Y_LAT END AS Y_LAT
FROM track_points p LEFT JOIN track_files f ON f.fid = p.fid
"""

FILE_STATS_SQL = """
SELECT fid, count(*) AS records, count(*) FILTER (WHERE X_LON IS NOT NULL AND Y_LAT IS NOT NULL) AS locations,
       min(time) AS filedatastart, max(time) AS filedataend
FROM track_points GROUP BY fid
"""

_KINEMATICS_CTE = """
WITH d AS (
  SELECT DISTINCT * FROM track_points
  WHERE fid NOT IN (SELECT fid FROM track_files WHERE dataset = 'Google location history') {gpx}
),
w AS (
  SELECT fid, time, X_LON, Y_LAT, (X_LON IS NOT NULL AND Y_LAT IS NOT NULL) AS loc,
    last_value(CASE WHEN X_LON IS NOT NULL AND Y_LAT IS NOT NULL THEN time END IGNORE NULLS) OVER win AS pt,
    last_value(CASE WHEN X_LON IS NOT NULL AND Y_LAT IS NOT NULL THEN X_LON END IGNORE NULLS) OVER win AS px,
    last_value(CASE WHEN X_LON IS NOT NULL AND Y_LAT IS NOT NULL THEN Y_LAT END IGNORE NULLS) OVER win AS py
  FROM d
  WINDOW win AS (PARTITION BY fid ORDER BY time, X_LON, Y_LAT ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
a AS (
  SELECT *, (radians(py) + radians(Y_LAT)) / 2 AS ff, (radians(py) - radians(Y_LAT)) / 2 AS gg,
         (radians(px) - radians(X_LON)) / 2 AS ll,
         (epoch_us(time) - epoch_us(pt)) / 1e6 AS dt
  FROM w
),
b AS (
  SELECT *, sin(gg)^2 * cos(ll)^2 + cos(ff)^2 * sin(ll)^2 AS s,
            cos(gg)^2 * cos(ll)^2 + sin(ff)^2 * sin(ll)^2 AS c
  FROM a
),
c2 AS (
  SELECT *, CASE WHEN px = X_LON AND py = Y_LAT THEN 0.0 ELSE
    2 * atan(sqrt(s / c)) * 6378137 * (1
      + (1 / 298.257223563) * (3 * (sqrt(s * c) / atan(sqrt(s / c))) - 1) / (2 * c) * sin(ff)^2 * cos(gg)^2
      - (1 / 298.257223563) * (3 * (sqrt(s * c) / atan(sqrt(s / c))) + 1) / (2 * s) * cos(ff)^2 * sin(gg)^2)
    END AS dist
  FROM b
),
k AS (
  SELECT fid, time, X_LON, Y_LAT,
    CASE WHEN NOT loc THEN NULL WHEN pt IS NULL THEN 0.0 ELSE dist END AS dist_2D,
    CASE WHEN NOT loc THEN NULL WHEN pt IS NULL THEN 0.0 ELSE dt END AS timediff,
    CASE WHEN NOT loc THEN NULL WHEN pt IS NULL THEN 'nan'::DOUBLE
         WHEN dt = 0 AND dist = 0 THEN 'nan'::DOUBLE WHEN dt = 0 THEN 'inf'::DOUBLE
         ELSE (dist / 1000) / (dt / 3600) END AS kph_2D
  FROM c2
)
"""

_GPX_ONLY = "AND fid IN (SELECT fid FROM track_files WHERE filetype = 'gpx')"

TRACK_KINEMATICS_SQL = _KINEMATICS_CTE.format(gpx="") + (
    "SELECT fid, time, X_LON, Y_LAT, dist_2D, timediff, kph_2D FROM k"
)

SPEED_OUTLIER_POINTS_SQL = _KINEMATICS_CTE.format(gpx=_GPX_ONLY) + """
SELECT fid, time, X_LON, Y_LAT, kph_2D, dist_2D, timediff FROM k WHERE kph_2D > 150 AND NOT isnan(kph_2D)
"""

SPEED_OUTLIERS_SQL = _KINEMATICS_CTE.format(gpx=_GPX_ONLY) + """
SELECT k.fid, f.file, count(*) AS n_outliers, max(kph_2D) AS max_kph,
       count(*) FILTER (WHERE kph_2D = 'inf'::DOUBLE) AS n_infinite
FROM k JOIN track_files f ON f.fid = k.fid
WHERE kph_2D > 150 AND NOT isnan(kph_2D) GROUP BY k.fid, f.file
"""

JUMP_OUTLIERS_SQL = _KINEMATICS_CTE.format(gpx=_GPX_ONLY) + """
SELECT k.fid, f.file, count(*) AS n_outliers, max(dist_2D) AS max_dist
FROM k JOIN track_files f ON f.fid = k.fid
WHERE dist_2D > 6000 AND NOT isnan(dist_2D) GROUP BY k.fid, f.file
"""

TAIL_HISTOGRAM_SQL = _KINEMATICS_CTE.format(gpx=_GPX_ONLY) + """
, v AS (
  SELECT 'kph_2D' AS metric, kph_2D AS v FROM k WHERE kph_2D > 100 AND NOT isnan(kph_2D) AND NOT isinf(kph_2D)
  UNION ALL
  SELECT 'dist_2D', dist_2D FROM k WHERE dist_2D > 1000 AND NOT isnan(dist_2D) AND NOT isinf(dist_2D)
),
r AS (SELECT metric, min(v) AS lo, max(v) AS hi FROM v GROUP BY metric),
bins AS (SELECT metric, lo, hi, unnest(range(1, 31)) AS bin FROM r),
cnt AS (
  SELECT v.metric, CASE WHEN r.hi = r.lo THEN 1
                        ELSE least(CAST(floor((v.v - r.lo) / ((r.hi - r.lo) / 30.0)) AS INTEGER) + 1, 30) END AS bin,
         count(*) AS n
  FROM v JOIN r USING (metric) GROUP BY ALL
)
SELECT bins.metric, CAST(bins.bin AS INTEGER) AS bin, lo + (bins.bin - 1) * ((hi - lo) / 30.0) AS lower,
       lo + bins.bin * ((hi - lo) / 30.0) AS upper, coalesce(cnt.n, 0) AS count
FROM bins LEFT JOIN cnt ON cnt.metric = bins.metric AND cnt.bin = bins.bin
"""

ALTITUDE_OUTLIERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM track_points WHERE fid IN (SELECT fid FROM track_files WHERE filetype = 'gpx'))
SELECT d.fid, f.file, count(*) AS n_outliers, max(ALT) AS max_alt
FROM d JOIN track_files f ON f.fid = d.fid WHERE ALT > 5000 OR ALT < -500 GROUP BY d.fid, f.file
"""

TIME_ANOMALIES_SQL = """
SELECT fid, 'no_points' AS issue, 0 AS n_rows FROM track_files
WHERE fid NOT IN (SELECT fid FROM track_points)
UNION ALL
SELECT fid, 'future', count(*) FROM track_points WHERE time > TIMESTAMPTZ '2026-01-01 00:00:00+00' GROUP BY fid
"""

HISTORY_DAY_LINES_SQL = """
WITH u AS (
  SELECT DISTINCT fid, time, X_LON, Y_LAT FROM track_points
  WHERE X_LON IS NOT NULL AND Y_LAT IS NOT NULL
    AND fid IN (SELECT fid FROM track_files WHERE dataset = 'Google location history')
),
d AS (
  SELECT fid, CAST(time AS DATE) AS day, list({'time': time, 'X_LON': X_LON, 'Y_LAT': Y_LAT} ORDER BY time, X_LON, Y_LAT) AS line
  FROM u GROUP BY ALL
),
b AS (SELECT fid, day, line, lag(line[-1]) OVER (PARTITION BY fid ORDER BY day) AS before FROM d),
j AS (SELECT fid, day, CASE WHEN before IS NULL THEN line ELSE list_prepend(before, line) END AS line FROM b)
SELECT fid, day, len(line) AS n_points, line FROM j
"""

TRACK_LINES_SQL = """
WITH u AS (
  SELECT DISTINCT fid, time, X_LON, Y_LAT FROM track_points
  WHERE X_LON IS NOT NULL AND Y_LAT IS NOT NULL
    AND fid IN (SELECT fid FROM track_files WHERE dataset IS DISTINCT FROM 'Google location history')
)
SELECT fid, count(*) AS n_points,
       list({'time': time, 'X_LON': X_LON, 'Y_LAT': Y_LAT} ORDER BY time, X_LON, Y_LAT) AS line
FROM u GROUP BY fid
"""
