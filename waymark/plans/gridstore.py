"""A stored presence grid that grows with the store: only map areas whose samples changed are rewritten.

A grid folder holds two tables. ``presence_grid`` has the cells, without layers, partitioned by map area, a square of
``AREA`` metres. ``presence_files`` lists the counted files and the areas they touch. An update compares that list with
the files that the store holds now, and counts the areas of new and vanished files again from the samples that lie in
them. Bins are many times the samples, so they are not stored. The list is written last, so an update that was stopped
can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.timebucket import STATIC_RESOLUTIONS
from waymark.operators import grid
from waymark.session import prepare, stage
from waymark.sinks import store as sink
from waymark.sources.store import Store, table_path

GRID, COUNTED = "presence_grid", "presence_files"
AREA = 200_000
CELL = ["area", "Resolution", "X", "Y", "dataset"]
VALUES = ["N", "First_time", "Last_time"]
GRID_SCHEMA = "area string, Resolution int, X double, Y double, dataset string, N long, First_time timestamp, Last_time timestamp"
EDGE = 0.001  # metres: a sample this close to the edge of an area counts for both sides, since cells are rounded


def map_area() -> Column:
    """The area that holds a cell's centre."""
    return F.concat_ws("_", *[F.floor(F.col(c) / AREA).cast("string") for c in ("X", "Y")])


def read_areas(spark: SparkSession, folder: str, name: str, areas: list[str], like: DataFrame) -> DataFrame:
    """Some areas of a table, or no rows with the columns of ``like`` where it was never written."""
    path = table_path(folder, name)
    if not sink.path_exists(spark, path):
        return like.limit(0)
    return spark.read.schema(like.schema).parquet(path).filter(F.col("area").isin(areas))


def touched_areas(located: DataFrame) -> DataFrame:
    """``fid, area`` of every area that may hold cells of a file."""
    ends = [F.floor((F.col(c) + d) / AREA).alias(f"{c}{i}") for c in ("X", "Y") for i, d in enumerate((-EDGE, EDGE))]
    area = [F.concat_ws("_", F.col(x).cast("string"), F.col(y).cast("string")) for x in ("X0", "X1") for y in ("Y0", "Y1")]
    return located.select("fid", *ends).distinct().select("fid", F.explode(F.array_distinct(F.array(*area))).alias("area")).distinct()


def in_areas(located: DataFrame, areas: list[str]) -> DataFrame:
    """The samples that may count in some areas."""
    near_edge = [F.pmod(F.col(c) + EDGE, F.lit(AREA)) < 2 * EDGE for c in ("X", "Y")]
    return located.filter(map_area().isin(areas) | near_edge[0] | near_edge[1])


def cell_changes(before: DataFrame, bins: DataFrame) -> DataFrame:
    """The cells of a stored grid and of new bins: ``changed``, the new values, and as ``old`` those that changed.

    Both are counted in one aggregate. Cells without new bins have a null ``new``.
    """
    keys, stored = CELL[1:], before.select(*CELL[1:], *[F.col(c).alias(f"old_{c}") for c in VALUES])
    rows = stored.unionByName(bins.select(*keys, "time"), allowMissingColumns=True)
    cells = rows.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), F.min("time").alias("First_time"), F.max("time").alias("Last_time"), F.count("old_N").alias("n_old"),
        *[F.max(f"old_{c}").alias(f"old_{c}") for c in VALUES],
    ).withColumn("N", F.col("n_rows") - F.col("n_old"))
    old = F.when(F.col("n_old") > 0, F.struct(*[F.col(f"old_{c}").alias(c) for c in VALUES]))
    both = cells.select(map_area().alias("area"), *keys, old.alias("old"), F.when(F.col("N") > 0, F.struct(*VALUES)).alias("new"))
    changed = ~F.col("old").eqNullSafe(F.col("new"))
    return both.select(*CELL, changed.alias("changed"), F.when(changed, F.col("old")).alias("old"), "new")


def update_grid(spark: SparkSession, folder: str, points: DataFrame, files: DataFrame, ignore: DataFrame) -> DataFrame:
    """Bring the grid in ``folder`` up to the given samples and return the changed cells in all layers.

    Returns ``layer, Resolution, X, Y, dataset, change, N_before, N_after``. The first call builds the grid.
    A file's samples must not change under its id.
    """
    sink.put_partitions(spark, folder, GRID, "area")
    counted = table_path(folder, COUNTED)
    known = spark.read.parquet(counted) if sink.path_exists(spark, counted) else spark.createDataFrame([], "fid long, area string")
    present = stage(spark, points.select("fid").distinct(), "present-files")
    gone = stage(spark, known.join(present, "fid", "left_anti"), "gone-files")
    fresh = present.join(known.select("fid").distinct(), "fid", "left_anti")
    added = grid.grid_points(points.join(fresh, "fid", "left_semi"), files, ignore)
    touched = stage(spark, touched_areas(added), "touched-areas")
    # The world has 40,000 areas of this size.
    areas = [r.area for r in gone.union(touched).select("area").distinct().collect() if r.area is not None]

    located = in_areas(grid.grid_points(points, files, ignore), areas)
    bins = grid.spacetime_bins(located, STATIC_RESOLUTIONS).withColumn("area", map_area()).filter(F.col("area").isin(areas))
    like = spark.createDataFrame([], GRID_SCHEMA)
    cells = stage(spark, cell_changes(read_areas(spark, folder, GRID, areas, like), bins), "cells")
    changes = cells.filter("changed")
    changed = [r.area for r in changes.select("area").distinct().collect()]
    if changed:
        rows = cells.filter(F.col("area").isin(changed) & F.col("new").isNotNull()).select(*CELL, "new.*")
        sink.replace_partitions(spark, folder, GRID, "area", rows.hint("rebalance", "area"), changed)
    now = known.join(gone.select("fid").distinct(), "fid", "left_anti").unionByName(fresh.join(touched, "fid", "left"))
    sink.write_table(spark, now, counted)

    kind = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    count = lambda side: F.coalesce(F.col(f"{side}.N"), F.lit(0)).alias({"old": "N_before", "new": "N_after"}[side])
    return grid.grid_layers(changes).select("layer", "Resolution", "X", "Y", "dataset", kind.alias("change"), count("old"), count("new"))


def stored_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The grid in ``folder`` with its layers, as ``static_presence_grid`` gives it."""
    cells = spark.read.parquet(table_path(folder, GRID))
    return grid.grid_layers(cells).select("layer", "Resolution", "X", "Y", "dataset", *VALUES)


def refresh_presence_grid(spark: SparkSession, store: str, folder: str) -> DataFrame:
    """Bring the grid in ``folder`` up to the files and samples of ``store``; returns the changed cells."""
    sink.recover(prepare(spark), store)
    st = Store(spark, store)
    return update_grid(spark, folder, sink.read_points(spark, store).drop("year"), st.files, st.ignore)
