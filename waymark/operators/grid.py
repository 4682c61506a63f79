"""Presence grids: where and when was this person, at many space and time resolutions.

The pipeline is ``grid_points`` -> ``spacetime_bins`` -> ``static_grid`` or
``temporal_grid`` -> ``grid_layers``. Each resolution is a literal struct in an
exploded array, so one scan of the samples feeds every resolution. Time buckets
never reach over midnight (UTC), so samples are shuffled once by day and only
then fanned out: equal bins meet without a shuffle of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.geo import mercator_x, mercator_y
from waymark.functions.timebucket import (
    ALL_RESOLUTIONS,
    STATIC_RESOLUTIONS,
    TEMPORAL_RESOLUTIONS,
    bucket_start_seconds,
    resolution_array,
)
from waymark.sources.store import GARMIN_ORIGINAL, GPX_REPO, HISTORY_DATASET

# Datasets that make up the "Other" layer; every other dataset, null included, is "Train".
OTHER_DATASETS = [GPX_REPO, HISTORY_DATASET, GARMIN_ORIGINAL]

POINT_KEYS = ["fid", "time", "X_LON", "Y_LAT"]


def located(points: DataFrame) -> DataFrame:
    """Samples with both coordinates and a latitude that projects."""
    return points.filter(
        F.col("X_LON").isNotNull() & F.col("Y_LAT").isNotNull() & (F.abs(F.col("Y_LAT")) < 90.0)
    )


def exclude_ignored(points: DataFrame, ignore: DataFrame) -> DataFrame:
    """Drop samples that exactly match a reviewed point on fid, time and degrees."""
    keys = ignore.select(*POINT_KEYS).dropDuplicates()
    return points.join(keys, POINT_KEYS, "left_anti")


def attach_dataset(points: DataFrame, files: DataFrame) -> DataFrame:
    """Add each sample's dataset label; samples whose file is unknown get null."""
    labels = files.select("fid", "dataset")
    return points.join(labels, "fid", "left")


def grid_points(points: DataFrame, files: DataFrame, ignore: DataFrame | None = None) -> DataFrame:
    """Located, projected samples with their dataset, ignore list applied.

    Returns ``fid, time, X, Y, dataset, Sport``. Points at the projection's
    origin (``|X|`` or ``|Y|`` under 0.1 mm) are treated as missing fixes.
    """
    pts = located(points.select(*POINT_KEYS, "Sport"))
    if ignore is not None:
        pts = exclude_ignored(pts, ignore)
    pts = pts.withColumns({"X": mercator_x("X_LON"), "Y": mercator_y("Y_LAT")}).filter(
        (F.abs(F.col("X")) > 0.0001) & (F.abs(F.col("Y")) > 0.0001)
    )
    pts = attach_dataset(pts, files)
    return pts.select("fid", "time", "X", "Y", "dataset", "Sport")


def snap(value, res):
    """Centre of the cell of side ``res`` holding ``value`` (floor towards minus infinity)."""
    res = res.cast("double")
    return F.floor(value / res).cast("double") * res + res / 2.0


BIN_KEYS = ["Resolution", "dataset", "X", "Y", "time", "Sport"]


def binned_points(gp: DataFrame, resolutions=ALL_RESOLUTIONS, carry=()) -> DataFrame:
    """Every grid point at every resolution: ``Resolution, dataset, X, Y, time, Sport`` before deduplication.

    Columns named in ``carry`` stay, after the others.
    """
    r = F.explode(resolution_array(resolutions)).alias("r")
    t = F.unix_seconds("time")
    return gp.select("X", "Y", "dataset", "Sport", *carry, t.alias("t"), r).select(
        F.col("r.Resolution").alias("Resolution"),
        "dataset",
        snap(F.col("X"), F.col("r.Resolution")).alias("X"),
        snap(F.col("Y"), F.col("r.Resolution")).alias("Y"),
        F.timestamp_seconds(bucket_start_seconds(F.col("t"), F.col("r.w"), F.col("r.p"))).alias("time"),
        "Sport",
        *carry,
    )


def binned_by_day(gp: DataFrame, resolutions=ALL_RESOLUTIONS, in_order: bool = False) -> DataFrame:
    """``binned_points`` with their UTC ``day``, all rows of a day in one partition.

    With ``in_order`` a partition holds days that follow each other.
    """
    days = gp.withColumn("day", F.floor(F.unix_seconds("time") / 86400))
    days = days.repartitionByRange("day") if in_order else days.repartition("day")
    return binned_points(days, resolutions, carry=("day",))


def daily_bins(gp: DataFrame, resolutions=ALL_RESOLUTIONS, in_order: bool = False) -> DataFrame:
    """``spacetime_bins`` with their ``day``; grouping by it too needs no shuffle."""
    return binned_by_day(gp, resolutions, in_order).dropDuplicates([*BIN_KEYS, "day"])


def spacetime_bins(gp: DataFrame, resolutions=ALL_RESOLUTIONS) -> DataFrame:
    """Distinct ``(Resolution, dataset, X, Y, time, Sport)`` bins; nulls are values of their own."""
    return daily_bins(gp, resolutions).drop("day")


def static_grid(bins: DataFrame, *more: str) -> DataFrame:
    """Per cell and dataset, and columns named in ``more``: number of bins, first and last time bucket."""
    return bins.groupBy("Resolution", "X", "Y", "dataset", *more).agg(
        F.count(F.lit(1)).alias("N"),
        F.max("time").alias("Last_time"),
        F.min("time").alias("First_time"),
    )


def temporal_grid(bins: DataFrame) -> DataFrame:
    """Per cell, dataset and time bucket: number of distinct sports (null is one). A ``day`` of the bins stays."""
    day = [c for c in bins.columns if c == "day"]
    return bins.groupBy("Resolution", "X", "Y", "dataset", "time", *day).agg(F.count(F.lit(1)).alias("N"))


def layer_of(dataset) -> F.Column:
    """'Other' for the three personal-archive datasets, else 'Train' (null dataset included)."""
    return F.when(F.col(dataset).isin(*OTHER_DATASETS), F.lit("Other")).otherwise(F.lit("Train"))


def grid_layers(grid: DataFrame) -> DataFrame:
    """Every grid row appears in layer ALL and in exactly one of Other and Train."""
    return grid.withColumn("layer", F.explode(F.array(F.lit("ALL"), layer_of("dataset"))))


def static_cells(gp: DataFrame, resolutions=STATIC_RESOLUTIONS) -> DataFrame:
    """The static grid before it is copied into layers."""
    return static_grid(spacetime_bins(gp, resolutions))


def temporal_cells(gp: DataFrame, resolutions=TEMPORAL_RESOLUTIONS) -> DataFrame:
    """The temporal grid before it is copied into layers."""
    return temporal_grid(daily_bins(gp, resolutions)).drop("day")


def static_presence(gp: DataFrame, resolutions=STATIC_RESOLUTIONS) -> DataFrame:
    """The layered static grid: ``layer, Resolution, X, Y, dataset, N, First_time, Last_time``."""
    g = grid_layers(static_cells(gp, resolutions))
    return g.select("layer", "Resolution", "X", "Y", "dataset", "N", "First_time", "Last_time")


def temporal_presence(gp: DataFrame, resolutions=TEMPORAL_RESOLUTIONS) -> DataFrame:
    """The layered temporal grid: ``layer, Resolution, X, Y, dataset, time, N``."""
    g = grid_layers(temporal_cells(gp, resolutions))
    return g.select("layer", "Resolution", "X", "Y", "dataset", "time", "N")


def grid_summary(gp: DataFrame, resolutions=ALL_RESOLUTIONS) -> DataFrame:
    """Per resolution: grid points, bins, distinct cells and distinct cell-times.

    One pass: bins are counted with the number of points in each, so the
    point total is the sum of those counts at any resolution. Distinct cells
    and cell-times come from successive aggregations (bin, then cell-time,
    then cell). The first two stay within a day, so only cells are shuffled.
    """
    bins = binned_by_day(gp, resolutions).groupBy(*BIN_KEYS, "day").agg(F.count(F.lit(1)).alias("np"))
    cell_times = bins.groupBy("Resolution", "X", "Y", "time", "day").agg(
        F.count(F.lit(1)).alias("nb"), F.sum("np").alias("np")
    )
    cells = cell_times.groupBy("Resolution", "X", "Y").agg(
        F.sum("nb").alias("nb"), F.count(F.lit(1)).alias("nct"), F.sum("np").alias("np")
    )
    return cells.groupBy("Resolution").agg(
        F.sum("np").cast("bigint").alias("points"),
        F.sum("nb").cast("bigint").alias("bins"),
        F.count(F.lit(1)).alias("cells"),
        F.sum("nct").cast("bigint").alias("cell_times"),
    )
