"""Data-quality checks: implausible altitudes, speeds and jumps, tail histograms, time anomalies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.operators.tracks import track_kinematics
from waymark.session import stage

ALT_HIGH = 5000.0
ALT_LOW = -500.0
SPEED_LIMIT_KPH = 150.0
JUMP_LIMIT_M = 6000.0


def _gpx_files(files: DataFrame) -> DataFrame:
    return files.filter(F.col("filetype") == "gpx").select("fid", "file")


def altitude_outliers(points: DataFrame, files: DataFrame, high=ALT_HIGH, low=ALT_LOW) -> DataFrame:
    """GPX files with altitudes above ``high`` or below ``low``: how many distinct rows and the highest."""
    gpx = _gpx_files(files)
    rows = points.join(gpx.select("fid"), "fid", "left_semi").dropDuplicates()
    bad = rows.filter((F.col("ALT") > high) | (F.col("ALT") < low))
    agg = bad.groupBy("fid").agg(F.count(F.lit(1)).alias("n_outliers"), F.max("ALT").alias("max_alt"))
    return agg.join(gpx, "fid").select("fid", "file", "n_outliers", "max_alt")


def gpx_kinematics(points: DataFrame, files: DataFrame) -> DataFrame:
    """Step kinematics restricted to GPX files.

    Samples at one time and place make steps of 0 m, which pass every limit, so their other columns are not read.
    """
    gpx = _gpx_files(files).select("fid")
    return track_kinematics(points.select("fid", "time", "X_LON", "Y_LAT").join(gpx, "fid", "left_semi"), files)


def speed_outlier_points(points: DataFrame, files: DataFrame, limit=SPEED_LIMIT_KPH) -> DataFrame:
    """Samples of GPX files whose step speed exceeds ``limit`` (NaN excluded, Infinity included)."""
    k = gpx_kinematics(points, files)
    bad = k.filter((F.col("kph_2D") > limit) & ~F.isnan("kph_2D"))
    return bad.select("fid", "time", "X_LON", "Y_LAT", "kph_2D", "dist_2D", "timediff")


def speed_outliers(points: DataFrame, files: DataFrame, limit=SPEED_LIMIT_KPH) -> DataFrame:
    """GPX files with implausible step speeds: count, maximum and number of infinite speeds."""
    bad = speed_outlier_points(points, files, limit)
    agg = bad.groupBy("fid").agg(
        F.count(F.lit(1)).alias("n_outliers"),
        F.max("kph_2D").alias("max_kph"),
        F.count_if(F.col("kph_2D") == float("inf")).alias("n_infinite"),
    )
    return agg.join(_gpx_files(files), "fid").select(
        "fid", "file", "n_outliers", "max_kph", "n_infinite"
    )


def jump_outliers(points: DataFrame, files: DataFrame, limit=JUMP_LIMIT_M) -> DataFrame:
    """GPX files with steps longer than ``limit`` metres: count and longest."""
    k = gpx_kinematics(points, files)
    bad = k.filter((F.col("dist_2D") > limit) & ~F.isnan("dist_2D"))
    agg = bad.groupBy("fid").agg(F.count(F.lit(1)).alias("n_outliers"), F.max("dist_2D").alias("max_dist"))
    return agg.join(_gpx_files(files), "fid").select("fid", "file", "n_outliers", "max_dist")


def equal_width_histogram(values: DataFrame, metric_col: str, value_col: str, bins: int = 30) -> DataFrame:
    """Per metric, ``bins`` equal-width bins over ``[min, max]``; empty bins are reported with count 0.

    Bin ``i`` holds ``[lower, upper)``; the last bin also holds the maximum.
    """
    v = values.select(F.col(metric_col).alias("metric"), F.col(value_col).alias("v"))
    rng = v.groupBy("metric").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) / width).cast("int") + 1, F.lit(bins))
    )
    counts = v.join(F.broadcast(rng), "metric").groupBy("metric", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = rng.select(
        "metric", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    return (
        grid.join(counts, ["metric", "bin"], "left")
        .select(
            "metric",
            F.col("bin").cast("int").alias("bin"),
            (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
            (F.col("lo") + F.col("bin") * width).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )


def _finite(c: str):
    return ~F.isnan(c) & (F.abs(F.col(c)) != float("inf"))


def tail_histogram(points: DataFrame, files: DataFrame, speed_above=100.0, dist_above=1000.0, bins=30) -> DataFrame:
    """Histogram of the high tail of step speeds and step distances of GPX files."""
    k = gpx_kinematics(points, files)
    vals = k.select(
        F.explode(
            F.array(
                F.struct(F.lit("kph_2D").alias("metric"),
                         F.when(_finite("kph_2D") & (F.col("kph_2D") > speed_above), F.col("kph_2D")).alias("v")),
                F.struct(F.lit("dist_2D").alias("metric"),
                         F.when(_finite("dist_2D") & (F.col("dist_2D") > dist_above), F.col("dist_2D")).alias("v")),
            )
        ).alias("m")
    ).select("m.metric", "m.v").filter(F.col("v").isNotNull())
    # The histogram reads the few values of the tail three times.
    vals = stage(points.sparkSession, vals, "tail-values")
    return equal_width_histogram(vals, "metric", "v", bins)


def time_anomalies(points: DataFrame, files: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Stored files without samples, and files (stored or orphan) with samples after ``as_of``."""
    counts = points.groupBy("fid").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("time") > F.lit(as_of)).alias("n_future")
    )
    no_points = files.select("fid").join(counts, "fid", "left_anti").select(
        "fid", F.lit("no_points").alias("issue"), F.lit(0).cast("bigint").alias("n_rows")
    )
    future = counts.filter(F.col("n_future") > 0).select(
        "fid", F.lit("future").alias("issue"), F.col("n_future").alias("n_rows")
    )
    return no_points.unionByName(future)
