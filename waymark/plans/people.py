"""Jobs about the people behind the files: timelines, fitness, outings, power and places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.paths import file_ext
from waymark.operators import diary, haunts, people, power, sports
from waymark.operators.tracks import without_history
from waymark.params import AS_OF
from waymark.plans.presence import load_grid_points
from waymark.plans.sources import ingest_sensor_channels
from waymark.session import prepare, stage
from waymark.sources.store import Store


def personal_timeline(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """One clean sample per person and instant; written as a table of its own when ``out_path``, a new path, is given."""
    st = Store(prepare(spark), root)
    merged = people.timeline(st.points, st.files, st.owners, st.ignore)
    if out_path is None:
        return merged
    merged.write.parquet(out_path)
    return spark.read.parquet(out_path)


def locate_samples(spark: SparkSession, root: str) -> DataFrame:
    """Samples without a position, such as indoor heart rates, with the place where their person was at that time."""
    return people.locate(stage(spark, personal_timeline(spark, root).select("person", "time", "X_LON", "Y_LAT"), "timeline"))


def fitness_trend(spark: SparkSession, root: str) -> DataFrame:
    """Training load, fitness, fatigue and form of each person, day by day."""
    return people.fitness(people.daily_load(personal_timeline(spark, root), AS_OF))


def group_outings(spark: SparkSession, root: str) -> DataFrame:
    """Recordings of different people that share places and minutes."""
    return people.outings(load_grid_points(spark, root), Store(spark, root).owners)


def training_diary(spark: SparkSession, root: str) -> DataFrame:
    """One entry per outing and person: distance, ascent, heart rate and sport, location history left out."""
    st = Store(prepare(spark), root)
    return diary.diary(people.timeline(without_history(st.points, st.files), st.files, st.owners, st.ignore))


def frequent_places(spark: SparkSession, root: str) -> DataFrame:
    """The places where each person was on at least ten days."""
    return haunts.frequent_places(personal_timeline(spark, root))


def power_curve(spark: SparkSession, root: str) -> DataFrame:
    """The highest average power each person held for 5 seconds to 20 minutes, year by year.

    Rides hold power as ``WATTS``; a side series named ``power`` is not the ride's own.
    """
    watts, other = F.col("channels")["WATTS"], F.col("channels")["power"]
    own = F.when(file_ext("file") == "json", watts).otherwise(F.coalesce(watts, other))
    return power.power_curve(ingest_sensor_channels(spark, root).select("file", "time", own.alias("watts")))


def guess_missing_sports(spark: SparkSession, root: str) -> DataFrame:
    """A sport for every stored recording, guessed from labelled ones of other times, beside its known one."""
    st = Store(prepare(spark), root)
    return sports.guess_sports(st.points, st.files)


# DuckDB statements stating the results of the jobs above over views named like the tables.
PERSONAL_TIMELINE_SQL = """
WITH p AS (
  SELECT o.person, coalesce(f.dataset = 'Google location history', false) AS h, p.*
  FROM track_points p LEFT JOIN file_owners o USING (fid) LEFT JOIN track_files f USING (fid)
  WHERE NOT EXISTS (SELECT 1 FROM ignore_points i WHERE i.fid = p.fid AND i.time = p.time
                    AND i.X_LON = p.X_LON AND i.Y_LAT = p.Y_LAT)
),
xy AS (
  SELECT DISTINCT ON (person, time) person, time, X_LON, Y_LAT FROM p
  WHERE X_LON < 179.99 AND Y_LAT < 179.99 AND NOT (X_LON = 0 AND Y_LAT = 0)
  ORDER BY person, time, h, fid, X_LON, Y_LAT
)
SELECT p.person, p.time, any_value(xy.X_LON) AS X_LON, any_value(xy.Y_LAT) AS Y_LAT,
  first(ALT ORDER BY h, fid, ALT) FILTER (WHERE ALT IS NOT NULL AND NOT isnan(ALT)) AS ALT,
  first(HR ORDER BY h, fid, HR) FILTER (WHERE HR IS NOT NULL AND NOT isnan(HR)) AS HR,
  first(CAD ORDER BY h, fid, CAD) FILTER (WHERE CAD IS NOT NULL AND NOT isnan(CAD)) AS CAD,
  first(TEMP ORDER BY h, fid, TEMP) FILTER (WHERE TEMP IS NOT NULL AND NOT isnan(TEMP)) AS TEMP,
  first(Name ORDER BY h, fid, Name) FILTER (WHERE Name IS NOT NULL) AS Name,
  first(Sport ORDER BY h, fid, Sport) FILTER (WHERE Sport IS NOT NULL) AS Sport,
  first(SubSport ORDER BY h, fid, SubSport) FILTER (WHERE SubSport IS NOT NULL) AS SubSport,
  count(DISTINCT fid) AS n_files
FROM p LEFT JOIN xy ON xy.time = p.time AND xy.person IS NOT DISTINCT FROM p.person
GROUP BY p.person, p.time
"""

LOCATE_SAMPLES_SQL = f"""
WITH t AS ({PERSONAL_TIMELINE_SQL}),
g AS (SELECT person, time, X_LON, Y_LAT FROM t WHERE person IS NOT NULL AND X_LON IS NOT NULL),
n AS (SELECT person, time FROM t WHERE person IS NOT NULL AND X_LON IS NULL),
b AS (SELECT n.*, g.time AS t0, g.X_LON AS x0, g.Y_LAT AS y0 FROM n ASOF LEFT JOIN g ON n.person = g.person AND n.time >= g.time),
c AS (SELECT b.*, g.time AS t1, g.X_LON AS x1, g.Y_LAT AS y1 FROM b ASOF LEFT JOIN g ON b.person = g.person AND b.time <= g.time),
d AS (SELECT *, (epoch_us(time) - epoch_us(t0)) / 1e6 AS d0, (epoch_us(t1) - epoch_us(time)) / 1e6 AS d1 FROM c),
e AS (SELECT *, d1 IS NULL OR d0 <= d1 AS earlier, least(d0, d1) AS d FROM d)
SELECT person, time, CASE WHEN d >= 240 THEN NULL WHEN earlier THEN x0 ELSE x1 END AS X_LON,
       CASE WHEN d >= 240 THEN NULL WHEN earlier THEN y0 ELSE y1 END AS Y_LAT,
       CASE WHEN d < 240 THEN d END AS gap_seconds
FROM e
"""

FITNESS_TREND_SQL = f"""
WITH t AS ({PERSONAL_TIMELINE_SQL}),
s AS (
  SELECT person, time, greatest(0, least(1, (HR - 60) / 130)) AS h,
         (epoch_us(lead(time) OVER (PARTITION BY person ORDER BY time)) - epoch_us(time)) / 6e7 AS m
  FROM t WHERE HR > 0 AND time < TIMESTAMPTZ '2026-01-01 00:00:00+00'
),
d AS (
  SELECT person, CAST(time AS DATE) AS day, sum(CASE WHEN m <= 1 THEN m ELSE 0 END) AS minutes,
         sum(CASE WHEN m <= 1 THEN m * h * 0.64 * exp(1.92 * h) ELSE 0 END) AS load
  FROM s GROUP BY ALL
),
days AS (
  SELECT person, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d GROUP BY person
),
e AS (
  SELECT days.person, days.day, coalesce(minutes, 0) AS minutes, coalesce(load, 0) AS load
  FROM days LEFT JOIN d ON d.day = days.day AND d.person IS NOT DISTINCT FROM days.person
),
f AS (
  SELECT e.person, e.day, e.minutes, e.load,
         sum(coalesce(d.load, 0) / 42 * pow(41 / 42, e.day - d.day)) AS fitness,
         sum(coalesce(d.load, 0) / 7 * pow(6 / 7, e.day - d.day)) AS fatigue
  FROM e JOIN d ON d.person IS NOT DISTINCT FROM e.person AND d.day <= e.day GROUP BY ALL
)
SELECT *, coalesce(lag(fitness - fatigue) OVER (PARTITION BY person ORDER BY day), 0) AS form FROM f
"""

GROUP_OUTINGS_SQL = """
WITH gp AS (
  SELECT p.fid, o.person, p.time, 6378137 * radians(p.X_LON) AS X, 6378137 * ln(tan(pi() / 4 + radians(p.Y_LAT) / 2)) AS Y
  FROM track_points p JOIN file_owners o USING (fid)
  WHERE o.person IS NOT NULL AND p.X_LON IS NOT NULL AND abs(p.Y_LAT) < 90
    AND NOT EXISTS (SELECT 1 FROM ignore_points i WHERE i.fid = p.fid AND i.time = p.time
                    AND i.X_LON = p.X_LON AND i.Y_LAT = p.Y_LAT)
),
b AS (
  SELECT DISTINCT fid, person, floor(X / 100) AS x, floor(Y / 100) AS y, date_trunc('minute', time) AS t
  FROM gp WHERE abs(X) > 0.0001 AND abs(Y) > 0.0001
),
n AS (SELECT fid, count(*) AS n FROM b GROUP BY fid)
SELECT a.fid AS fid_a, b.fid AS fid_b, a.person AS person_a, b.person AS person_b, any_value(na.n) AS bins_a,
       any_value(nb.n) AS bins_b, count(*) AS shared_bins, min(a.t) AS first_time, max(a.t) AS last_time
FROM b a JOIN b USING (x, y, t) JOIN n na ON na.fid = a.fid JOIN n nb ON nb.fid = b.fid
WHERE a.fid < b.fid AND a.person <> b.person GROUP BY ALL
"""

TRAINING_DIARY_SQL = f"""
WITH t AS ({PERSONAL_TIMELINE_SQL.replace("WHERE NOT", "WHERE f.dataset IS DISTINCT FROM 'Google location history' AND NOT", 1)}),
g AS (SELECT *, epoch_us(time) - epoch_us(lag(time) OVER (PARTITION BY person ORDER BY time)) > 1800000000 AS pause FROM t),
o AS (SELECT *, count(*) FILTER (WHERE pause) OVER (PARTITION BY person ORDER BY time) AS outing FROM g),
p AS (
  SELECT person, outing, X_LON, Y_LAT, lag(X_LON) OVER w AS px, lag(Y_LAT) OVER w AS py,
         (epoch_us(time) - epoch_us(lag(time) OVER w)) / 1e6 AS dt
  FROM o WHERE X_LON IS NOT NULL WINDOW w AS (PARTITION BY person, outing ORDER BY time)
),
a AS (
  SELECT *, radians(py + Y_LAT) / 2 AS ff, radians(py - Y_LAT) / 2 AS gg, radians(px - X_LON) / 2 AS ll
  FROM p WHERE px <> X_LON OR py <> Y_LAT
),
b AS (
  SELECT *, sin(gg)^2 * cos(ll)^2 + cos(ff)^2 * sin(ll)^2 AS s, cos(gg)^2 * cos(ll)^2 + sin(ff)^2 * sin(ll)^2 AS c FROM a
),
m AS (
  SELECT person, outing, dt, 2 * atan(sqrt(s / c)) * 6378137 * (1
      + (1 / 298.257223563) * (3 * (sqrt(s * c) / atan(sqrt(s / c))) - 1) / (2 * c) * sin(ff)^2 * cos(gg)^2
      - (1 / 298.257223563) * (3 * (sqrt(s * c) / atan(sqrt(s / c))) + 1) / (2 * s) * cos(ff)^2 * sin(gg)^2) AS d
  FROM b
),
d AS (SELECT person, outing, sum(d) AS distance FROM m WHERE d * 3.6 <= 150 * dt GROUP BY ALL),
n AS (SELECT person, outing, Sport, count(*) AS n FROM o WHERE Sport IS NOT NULL GROUP BY ALL),
k AS (SELECT person, outing, first(Sport ORDER BY n DESC, Sport) AS sport FROM n GROUP BY ALL),
e AS (
  SELECT person, outing, min(time) AS start_time, max(time) AS end_time,
         avg(HR) FILTER (WHERE HR > 0) AS mean_hr, max(HR) FILTER (WHERE HR > 0) AS max_hr,
         list({{'mark': ALT, 'gain': 0.0::DOUBLE}} ORDER BY time) FILTER (WHERE ALT BETWEEN -500 AND 5000) AS alts
  FROM o GROUP BY ALL
)
SELECT e.person, start_time, end_time, coalesce(distance, 0) AS distance,
       list_reduce(alts, lambda s, x: CASE WHEN x.mark < s.mark THEN {{'mark': x.mark, 'gain': s.gain}}
         WHEN round(x.mark - s.mark, 2) >= 5 THEN {{'mark': x.mark, 'gain': s.gain + x.mark - s.mark}} ELSE s END).gain AS ascent,
       mean_hr, max_hr, sport
FROM e LEFT JOIN d ON d.outing = e.outing AND d.person IS NOT DISTINCT FROM e.person
       LEFT JOIN k ON k.outing = e.outing AND k.person IS NOT DISTINCT FROM e.person
"""

FREQUENT_PLACES_SQL = f"""
WITH RECURSIVE t AS ({PERSONAL_TIMELINE_SQL}),
v AS (
  SELECT DISTINCT person, floor(6378137 * radians(X_LON) / 200) AS x,
         floor(6378137 * ln(tan(pi() / 4 + radians(Y_LAT) / 2)) / 200) AS y, CAST(time AS DATE) AS day
  FROM t WHERE X_LON IS NOT NULL AND abs(Y_LAT) < 90
),
c AS (SELECT row_number() OVER (ORDER BY person, x, y) AS id, person, x, y, count(*) AS n FROM v GROUP BY person, x, y HAVING count(*) >= 10),
r AS (
  SELECT id, id AS root FROM c
  UNION
  SELECT b.id, r.root FROM r JOIN c a ON a.id = r.id
  JOIN c b ON b.person IS NOT DISTINCT FROM a.person AND abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1
),
p AS (SELECT c.*, q.root FROM c JOIN (SELECT id, min(root) AS root FROM r GROUP BY id) q USING (id)),
s AS (
  SELECT root, count(DISTINCT day) AS days, min(day) AS first_day, max(day) AS last_day
  FROM p JOIN v ON v.x = p.x AND v.y = p.y AND v.person IS NOT DISTINCT FROM p.person GROUP BY root
)
SELECT any_value(person) AS person, first(x ORDER BY n DESC, x, y) * 200 + 100 AS X, first(y ORDER BY n DESC, x, y) * 200 + 100 AS Y,
       count(*) AS cells, any_value(days) AS days, any_value(first_day) AS first_day, any_value(last_day) AS last_day
FROM p JOIN s USING (root) GROUP BY root
"""
