"""A stored presence grid for files that come and go: only months whose files changed are counted again.

Time buckets never reach over midnight, so the cells of a day can be counted on their own, and a cell's values are the
sum, the least and the greatest of those of its days. ``presence_months`` holds the cells of every day, partitioned by
month, and ``presence_month_files`` the counted files with the months of their samples. A month counts only while that
list names it. It leaves the list before it is rewritten, so an update that was stopped can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.timebucket import STATIC_RESOLUTIONS
from waymark.operators import grid
from waymark.session import stage
from waymark.sinks import store as sink
from waymark.sources.store import table_path

CELLS, COUNTED = "presence_months", "presence_month_files"
CELLS_SCHEMA = "Resolution int, X double, Y double, dataset string, N long, First_time timestamp, Last_time timestamp, month int"
COUNTED_SCHEMA = "fid long, month int"


def month_of(time: str) -> Column:
    """The UTC month as ``yyyymm``, 0 without a time."""
    return F.coalesce(F.year(time) * 100 + F.month(time), F.lit(0))


def counted_files(spark: SparkSession, folder: str) -> DataFrame:
    path = table_path(folder, COUNTED)
    there = sink.path_exists(spark, f"{path}/_SUCCESS")
    return spark.read.schema(COUNTED_SCHEMA).parquet(path) if there else spark.createDataFrame([], COUNTED_SCHEMA)


def update_grid(spark: SparkSession, folder: str, points: DataFrame, files: DataFrame, ignore: DataFrame) -> None:
    """Bring the grid in ``folder`` up to the given samples. A file's samples must not change under its id."""
    known, keys = counted_files(spark, folder), ["fid", "month"]
    now = stage(spark, points.select(F.col("fid").cast("long"), month_of("time").alias("month")).distinct(), "file-months")
    differ = now.join(known, keys, "left_anti").union(known.join(now, keys, "left_anti"))
    months = [r.month for r in differ.select("month").distinct().collect()]
    if not months:
        return
    sink.write_table(spark, known.filter(~F.col("month").isin(months)), table_path(folder, COUNTED))

    touched = grid.grid_points(points.filter(month_of("time").isin(months)), files, ignore)
    cells = grid.static_grid(grid.daily_bins(touched, STATIC_RESOLUTIONS, in_order=True), "day").drop("day")
    # A row without a cell for each month, so that months without any cells are replaced too.
    blank = spark.createDataFrame([(m,) for m in months], "month int")
    rows = cells.withColumn("month", month_of("First_time")).unionByName(blank, allowMissingColumns=True)
    with sink.partition_writes(spark, partitionOverwriteMode="dynamic"):
        rows.write.mode("overwrite").option("compression", sink.CODEC).partitionBy("month").parquet(table_path(folder, CELLS))
    sink.write_table(spark, now, table_path(folder, COUNTED))


def stored_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The grid in ``folder`` with its layers, as ``static_presence_grid`` gives it."""
    months = [r.month for r in counted_files(spark, folder).select("month").distinct().collect()]
    days = spark.read.schema(CELLS_SCHEMA).parquet(table_path(folder, CELLS)) if months else spark.createDataFrame([], CELLS_SCHEMA)
    cells = days.filter(F.col("month").isin(months) & F.col("Resolution").isNotNull()).groupBy("Resolution", "X", "Y", "dataset").agg(
        F.sum("N").alias("N"), F.min("First_time").alias("First_time"), F.max("Last_time").alias("Last_time")
    )
    return grid.grid_layers(cells).select("layer", "Resolution", "X", "Y", "dataset", "N", "First_time", "Last_time")
