"""Places that a person keeps coming back to: frequent grid cells joined with their neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.geo import mercator_x, mercator_y
from waymark.operators.components import connected_components
from waymark.operators.grid import located, snap
from waymark.session import stage

CELL_METRES = 200
FREQUENT_DAYS = 10
# Half of the eight neighbours; the other half sees the cell as its own neighbour.
NEIGHBOURS = [(1, -1), (1, 0), (1, 1), (0, 1)]


def frequent_places(samples: DataFrame, cell: int = CELL_METRES, least_days: int = FREQUENT_DAYS) -> DataFrame:
    """One row per place of each person in a timeline, named by its cell with the most days.

    A cell is frequent from ``least_days`` distinct UTC days on. Frequent cells that touch, at a corner too, are
    one place. The null person is one person.
    """
    spark = samples.sparkSession
    side = F.lit(cell)
    centre = F.struct(
        F.col("person").isNull().alias("unknown"), F.coalesce("person", F.lit("")).alias("person"),
        snap(mercator_x("X_LON"), side).alias("X"), snap(mercator_y("Y_LAT"), side).alias("Y"),
    )
    visits = located(samples).select(centre.alias("cell"), F.to_date("time").alias("day")).distinct()
    visits = stage(spark, visits, "visits")
    cells = visits.groupBy("cell").agg(F.count("*").alias("days")).filter(F.col("days") >= least_days)
    cells = stage(spark, cells, "cells")

    moved = [F.col("cell").withField("X", F.col("cell.X") + dx * cell).withField("Y", F.col("cell.Y") + dy * cell) for dx, dy in NEIGHBOURS]
    beside = cells.select(F.col("cell").alias("a"), F.explode(F.array(*moved)).alias("b"))
    links = beside.join(cells.select(F.col("cell").alias("b")), "b", "left_semi")
    joined = connected_components(spark, links).distinct().select(F.col("node").alias("cell"), "root")
    places = cells.join(joined, "cell", "left").withColumn("root", F.coalesce("root", "cell"))
    places = stage(spark, places, "places")

    best = F.min(F.struct((-F.col("days")).alias("n"), "cell.X", "cell.Y")).alias("best")
    centres = places.groupBy("root").agg(best, F.count("*").alias("cells"))
    days = visits.join(places.select("cell", "root"), "cell").select("root", "day").distinct()
    spans = days.groupBy("root").agg(F.count("*").alias("days"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    person = F.when(~F.col("root.unknown"), F.col("root.person")).alias("person")
    return centres.join(spans, "root").select(person, "best.X", "best.Y", "cells", "days", "first_day", "last_day")
