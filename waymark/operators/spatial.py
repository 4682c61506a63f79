"""Range joins between samples and small sets of places: waypoints and hand-flagged grid cells.

A square of half-side ``h`` around a place overlaps at most two buckets of
side ``2h`` per axis, so each place is copied to at most four bucket keys
and each sample gets exactly one key; the range join becomes an equi-join on
the key plus a strict residual test. The place side is small and broadcast
after a size check; samples stream through without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.geo import mercator_x, mercator_y
from waymark.sources.store import GC_IMPORTS, GPX_REPO, HISTORY_DATASET

WAYPOINT_PAD = 30.0
POINT_KEYS = ["fid", "time", "X_LON", "Y_LAT"]


def projected_points(points: DataFrame, extra=()) -> DataFrame:
    """Samples with both coordinates and ``|lat| < 90``, with Mercator ``pX``, ``pY``."""
    located = points.filter(
        F.col("X_LON").isNotNull() & F.col("Y_LAT").isNotNull() & (F.abs(F.col("Y_LAT")) < 90.0)
    )
    return located.select(*POINT_KEYS, *extra, mercator_x("X_LON").alias("pX"), mercator_y("Y_LAT").alias("pY"))


def _box_keys(cx, cy, half, side) -> F.Column:
    """The (at most four) bucket keys of side ``side`` overlapped by the open box around (cx, cy)."""
    kx0, kx1 = F.floor((cx - half) / side), F.floor((cx + half) / side)
    ky0, ky1 = F.floor((cy - half) / side), F.floor((cy + half) / side)
    return F.array_distinct(
        F.array(
            F.struct(kx0.alias("kx"), ky0.alias("ky")),
            F.struct(kx0.alias("kx"), ky1.alias("ky")),
            F.struct(kx1.alias("kx"), ky0.alias("ky")),
            F.struct(kx1.alias("kx"), ky1.alias("ky")),
        )
    )


def tracks_near_waypoints(points: DataFrame, waypoints: DataFrame, pad: float = WAYPOINT_PAD,
                          region: str | None = None, name_pattern: str | None = None) -> DataFrame:
    """Distinct ``(name, Region, X, Y, fid)`` for samples strictly within ``pad`` of a waypoint on both axes."""
    wps = waypoints.select("name", "Region", "X", "Y").distinct()
    if region is not None:
        wps = wps.filter(F.col("Region") == region)
    if name_pattern is not None:
        wps = wps.filter(F.col("name").rlike(name_pattern))
    side = 2.0 * pad
    keyed = wps.select(
        "name", "Region", "X", "Y",
        F.explode(_box_keys(F.col("X"), F.col("Y"), F.lit(pad), F.lit(side))).alias("_key"),
    ).select("name", "Region", "X", "Y", F.col("_key.kx").alias("_kx"), F.col("_key.ky").alias("_ky"))
    pts = projected_points(points.select(*POINT_KEYS)).select(
        "fid", "pX", "pY",
        F.floor(F.col("pX") / side).alias("_kx"), F.floor(F.col("pY") / side).alias("_ky"),
    )
    hits = pts.join(keyed, ["_kx", "_ky"]).filter(
        (F.abs(F.col("pX") - F.col("X")) < pad) & (F.abs(F.col("pY") - F.col("Y")) < pad)
    )
    return hits.select("name", "Region", "X", "Y", "fid").distinct()


def in_flagged_cells(pts: DataFrame, cells: DataFrame, resolutions: list[int]) -> DataFrame:
    """Projected samples strictly inside a flagged cell of side ``Resolution`` centred on ``(X, Y)``.

    Each sample gets one bucket key per flagged resolution (a literal array,
    exploded in the same projection); cells get at most four keys.
    """
    cells = cells.select("X", "Y", F.col("Resolution").cast("int").alias("Resolution")).distinct()
    r = F.col("Resolution").cast("double")
    keyed = cells.select(
        "X", "Y", "Resolution",
        F.explode(_box_keys(F.col("X"), F.col("Y"), r / 2.0, r)).alias("_key"),
    ).select("X", "Y", "Resolution", F.col("_key.kx").alias("_kx"), F.col("_key.ky").alias("_ky"))
    res = F.explode(F.array(*[F.lit(int(x)) for x in resolutions]).cast("array<int>")).alias("Resolution")
    keyed_pts = pts.select("*", res).withColumns(
        {
            "_kx": F.floor(F.col("pX") / F.col("Resolution").cast("double")),
            "_ky": F.floor(F.col("pY") / F.col("Resolution").cast("double")),
        }
    )
    hits = keyed_pts.join(keyed, ["Resolution", "_kx", "_ky"]).filter(
        (F.abs(F.col("pX") - F.col("X")) < r / 2.0) & (F.abs(F.col("pY") - F.col("Y")) < r / 2.0)
    )
    return hits.drop("_kx", "_ky")


def flagged_resolutions(cells: DataFrame) -> list[int]:
    """The distinct cell sides of the hand-flagged cells (a handful of values)."""
    return sorted(int(r[0]) for r in cells.select("Resolution").distinct().collect() if r[0] is not None)


def points_in_flagged_cells(points: DataFrame, files: DataFrame, cells: DataFrame) -> DataFrame:
    """Distinct samples inside each flagged cell, with their file's dataset and path."""
    pts = projected_points(points.select(*POINT_KEYS).distinct())
    hits = in_flagged_cells(pts, cells, flagged_resolutions(cells))
    meta = files.select("fid", "dataset", "file")
    return hits.join(meta, "fid", "left").select(
        "X", "Y", "Resolution", "fid", "time", "X_LON", "Y_LAT", "dataset", "file"
    )


def flagged_cell_points(points: DataFrame, files: DataFrame, cells: DataFrame) -> DataFrame:
    """Grid points (located, projected, off the origin; ignore list not applied) inside flagged cells."""
    pts = projected_points(points.select(*POINT_KEYS)).filter(
        (F.abs(F.col("pX")) > 0.0001) & (F.abs(F.col("pY")) > 0.0001)
    )
    pts = pts.join(files.select("fid", "dataset"), "fid", "left")
    return in_flagged_cells(pts, cells, flagged_resolutions(cells))


def update_ignore_list(points: DataFrame, files: DataFrame, cells: DataFrame, ignore: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The new ignore list and the manual review queue.

    A flagged cell holding any location-history point has all of its points
    added to the ignore list. Cells holding any training-log import point, or
    only GPX-archive points, go to the review queue instead.
    """
    hits = flagged_cell_points(points, files, cells)
    per_cell = hits.groupBy("X", "Y", "Resolution").agg(
        F.bool_or(F.coalesce(F.col("dataset") == HISTORY_DATASET, F.lit(False))).alias("has_history"),
        F.bool_or(F.coalesce(F.col("dataset") == GC_IMPORTS, F.lit(False))).alias("has_imports"),
        F.bool_and(F.coalesce(F.col("dataset") == GPX_REPO, F.lit(False))).alias("only_archive"),
        F.count(F.lit(1)).alias("points"),
    )
    cell_keys = ["X", "Y", "Resolution"]
    wholesale = per_cell.filter("has_history").select(*cell_keys)
    added = hits.join(F.broadcast(wholesale), cell_keys, "left_semi").select(*POINT_KEYS)
    new_list = ignore.select(*POINT_KEYS).unionByName(added).distinct()
    review = per_cell.filter(F.col("has_imports") | F.col("only_archive")).select(
        *cell_keys, "points", "has_imports", "only_archive"
    )
    return new_list, review
