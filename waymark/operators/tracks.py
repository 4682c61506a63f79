"""Trajectories: sentinel masking, projection, step kinematics and ordered lines.

Step kinematics compare each located sample with the previous located sample
of the same file. A single file may be very large (a phone history spans
years), so the window is partitioned by ``(fid, chunk)`` where a chunk is a
fixed span of time (a UTC day by default). The last located point of every
earlier chunk is carried in from a small per-chunk summary, so no task has to
hold a whole file and the result equals an unsplit window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waymark.functions.geo import andoyer_distance, ieee_divide, with_mercator
from waymark.sources.store import HISTORY_DATASET

# Coordinates at or above this value mean "no fix" in FIT and TCX files.
SENTINEL_DEGREES = 179.99
SENTINEL_FILETYPES = ["fit", "tcx"]

ORDER = ["time", "X_LON", "Y_LAT"]


def is_located(lon="X_LON", lat="Y_LAT"):
    return F.col(lon).isNotNull() & F.col(lat).isNotNull()


def mask_sentinels(df: DataFrame, filetype_col: str = "filetype", limit: float = SENTINEL_DEGREES) -> DataFrame:
    """Null both coordinates of FIT and TCX samples whose latitude or longitude is a sentinel."""
    bad = F.col(filetype_col).isin(*SENTINEL_FILETYPES) & (
        (F.col("X_LON") >= limit) | (F.col("Y_LAT") >= limit)
    )
    bad = F.coalesce(bad, F.lit(False))
    return df.withColumns(
        {
            "X_LON": F.when(bad, F.lit(None).cast("double")).otherwise(F.col("X_LON")),
            "Y_LAT": F.when(bad, F.lit(None).cast("double")).otherwise(F.col("Y_LAT")),
        }
    )


def mask_invalid_coords(points: DataFrame, files: DataFrame) -> DataFrame:
    """Stored samples with sentinel fixes of FIT and TCX files turned into missing fixes."""
    types = files.select("fid", "filetype")
    joined = points.select("fid", "time", "X_LON", "Y_LAT").join(types, "fid", "left")
    return mask_sentinels(joined).select("fid", "time", "X_LON", "Y_LAT")


def project_mercator(points: DataFrame) -> DataFrame:
    """Add Web Mercator ``X``, ``Y`` metres, keeping degrees."""
    return with_mercator(points.select("fid", "time", "X_LON", "Y_LAT"))


def without_history(points: DataFrame, files: DataFrame) -> DataFrame:
    """Drop samples of location-history imports (kept out of per-file track work)."""
    hist = files.filter(F.col("dataset") == HISTORY_DATASET).select("fid")
    return points.join(hist, "fid", "left_anti")


def step_kinematics(points: DataFrame, chunk_seconds: int = 86400, dedupe: bool = False) -> DataFrame:
    """``dist_2D`` metres, ``timediff`` seconds and ``kph_2D`` since the previous located sample.

    ``points`` holds ``fid, time, X_LON, Y_LAT`` (extra columns pass through).
    The first located sample of a file gets 0, 0, NaN; unlocated samples get
    nulls. Rows are ordered by ``time, X_LON, Y_LAT`` within a file. With
    ``dedupe`` exact repeated rows collapse first; the ``(fid, chunk)``
    shuffle already clusters equal rows, so that costs no extra exchange.
    """
    pts = points.withColumn("_chunk", F.floor(F.unix_seconds("time") / F.lit(chunk_seconds)))
    pts = pts.repartition("fid", "_chunk")
    if dedupe:
        pts = pts.dropDuplicates()
    loc = is_located()
    here = F.struct(*[F.col(c) for c in ORDER])

    # Last located point of each chunk, then the last one of any earlier chunk. The row count keeps
    # this summary on the same (deduplicated) rows as the main branch, so both share one shuffle.
    per_chunk = pts.groupBy("fid", "_chunk").agg(F.max(F.when(loc, here)).alias("_last"), F.count(F.lit(1)).alias("_n"))
    carry_w = Window.partitionBy("fid").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(
        "fid", "_chunk", F.last("_last", ignorenulls=True).over(carry_w).alias("_carry")
    )

    w = Window.partitionBy("fid", "_chunk").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last(F.when(loc, here), ignorenulls=True).over(w)
    pts = pts.withColumn("_prev", prev).join(carry, ["fid", "_chunk"], "left")
    p = F.coalesce(F.col("_prev"), F.col("_carry"))

    # Distance and time step are columns of their own first, so the speed and the first/unlocated
    # cases below refer to them instead of repeating the trigonometry in every branch.
    pts = pts.withColumns(
        {
            "_p": p,
            "_d": andoyer_distance(p["X_LON"], p["Y_LAT"], F.col("X_LON"), F.col("Y_LAT")),
            "_dt": (F.unix_micros("time") - F.unix_micros(p["time"])).cast("double") / 1e6,
        }
    )
    loc = is_located()
    first = loc & F.col("_p").isNull()
    dist_c = F.when(first, F.lit(0.0)).when(loc, F.col("_d"))
    dt_c = F.when(first, F.lit(0.0)).when(loc, F.col("_dt"))
    kph = F.when(first, F.lit(float("nan"))).when(loc, ieee_divide(F.col("_d") / 1000.0, F.col("_dt") / 3600.0))
    out = pts.withColumns({"dist_2D": dist_c, "timediff": dt_c, "kph_2D": kph}).drop("_p", "_d", "_dt")
    return out.drop("_chunk", "_prev", "_carry")


def track_kinematics(points: DataFrame, files: DataFrame) -> DataFrame:
    """Step kinematics over distinct stored samples, location history excluded."""
    pts = without_history(points, files)
    k = step_kinematics(pts, dedupe=True)
    return k.select("fid", "time", "X_LON", "Y_LAT", "dist_2D", "timediff", "kph_2D")


def track_lines(points: DataFrame, files: DataFrame) -> DataFrame:
    """Each stored file's distinct located points as one line ordered by time, then degrees.

    Duplicates are removed by a distributed aggregate before the per-file
    collect, so the collect sees each point once.
    """
    keep = files.filter(~F.coalesce(F.col("dataset") == HISTORY_DATASET, F.lit(False))).select("fid")
    pts = points.filter(is_located()).select("fid", *ORDER).join(keep, "fid", "left_semi")
    uniq = pts.distinct()
    lines = uniq.groupBy("fid").agg(F.array_sort(F.collect_list(F.struct(*ORDER))).alias("line"))
    return lines.select("fid", F.size("line").cast("bigint").alias("n_points"), "line")


def history_day_lines(points: DataFrame, files: DataFrame) -> DataFrame:
    """The located points of each location-history import as one line per UTC day.

    A line starts with the last point of the day before that has any, so the lines put end to end are the whole
    track, and no task holds more than one day of it.
    """
    history = files.filter(F.col("dataset") == HISTORY_DATASET).select("fid")
    pts = points.filter(is_located()).select("fid", *ORDER).join(history, "fid", "left_semi").distinct()
    days = pts.groupBy("fid", F.to_date("time").alias("day")).agg(F.array_sort(F.collect_list(F.struct(*ORDER))).alias("line"))
    before = F.lag(F.element_at("line", -1)).over(Window.partitionBy("fid").orderBy("day"))
    line = F.when(F.col("before").isNull(), F.col("line")).otherwise(F.concat(F.array("before"), "line"))
    lines = days.withColumn("before", before).withColumn("line", line)
    return lines.select("fid", "day", F.size("line").cast("bigint").alias("n_points"), "line")
