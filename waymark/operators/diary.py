"""One entry per outing of a person, however many files recorded it.

An outing is a run of samples without a long pause. It may last for days, so samples are first summed up per
person and UTC day, which holds one sample per instant. The parts that meet at midnight are then put together.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.functions.geo import andoyer_distance
from waymark.sources.landing import ship_package

PAUSE_SECONDS = 1800
TOP_KPH = 150.0
LOWEST_ALT, HIGHEST_ALT = -500.0, 5000.0
# Metres above the last mark from which a climb counts.
CLIMB = 5.0

CLIMBS = "array<struct<alt:double,gain:double,mark:double>>"


def climbs(alts: list[float]) -> list[tuple[float, float, float]]:
    """The ascent of a stretch of altitudes for any mark that an earlier stretch leaves behind.

    A mark moves to the next altitude below it, or to the next one at least ``CLIMB`` above it, which adds the
    difference to the ascent. The first move can only be to a new lowest or highest altitude, and happens before
    the altitudes span ``CLIMB``. Each such altitude gives a row: itself, the ascent after it, and the last mark.
    """
    starts, low, high = [], float("inf"), float("-inf")
    for i, alt in enumerate(alts):
        if alt < low or alt > high:
            starts.append(i)
        low, high = min(low, alt), max(high, alt)
        if round(high - low, 2) >= CLIMB:
            break
    after: dict[int, tuple[float, float]] = {}
    for start in reversed(starts):
        at, total, trail = start, 0.0, [(start, 0.0)]
        for i in range(start + 1, len(alts)):
            if alts[i] < alts[at] or round(alts[i] - alts[at], 2) >= CLIMB:
                total += max(0.0, alts[i] - alts[at])
                at = i
                trail.append((at, total))
                if at in after:
                    break
        rest, mark = after.get(at, (0.0, alts[at]))
        after.update({i: (total - gained + rest, mark) for i, gained in trail})
    return [(alts[i], *after[i]) for i in starts]


def _climbs(alts: pd.Series) -> pd.Series:
    return alts.map(lambda a: [dict(zip(("alt", "gain", "mark"), c)) for c in climbs(a.tolist())])


def _ascent(parts: Column) -> Column:
    """Metres climbed over an ordered array of parts, each with its ``climbs``; null without any altitude."""

    def add(state: Column, part: Column) -> Column:
        mark = state["mark"]
        leaves = lambda c: mark.isNull() | (c["alt"] < mark) | (F.round(c["alt"] - mark, 2) >= CLIMB)
        move = F.get(F.filter(part["climbs"], leaves), F.lit(0))
        step = F.coalesce(F.greatest(F.lit(0.0), move["alt"] - F.coalesce(mark, move["alt"])), F.lit(0.0))
        moved = F.struct(move["mark"].alias("mark"), (state["gain"] + step + move["gain"]).alias("gain"))
        return F.when(move.isNull(), state).otherwise(moved)

    start = F.struct(F.lit(None).cast("double").alias("mark"), F.lit(0.0).alias("gain"))
    return F.aggregate(parts, start, add, lambda s: F.when(s["mark"].isNotNull(), s["gain"]))


def _metres(a: Column, b: Column) -> Column:
    """Metres between two fixes; 0 where one is missing or the speed is impossible."""
    seconds = (F.unix_micros(b["time"]) - F.unix_micros(a["time"])) / 1e6
    metres = andoyer_distance(a["X_LON"], a["Y_LAT"], b["X_LON"], b["Y_LAT"])
    return F.when(a.isNotNull() & b.isNotNull() & (metres * 3.6 <= TOP_KPH * seconds), metres).otherwise(0.0)


def _runs(start: Column, end_before: Column, order) -> Column:
    """Number of the run without a pause that each row of a window belongs to."""
    pause = (F.unix_micros(start) - F.unix_micros(end_before)) > PAUSE_SECONDS * 1_000_000
    return F.sum(F.when(pause, 1).otherwise(0)).over(order.rowsBetween(Window.unboundedPreceding, 0))


def _main_sport(sports: Column) -> Column:
    """The most frequent sport of ``(Sport, n)`` entries, ties to the smaller text."""
    named = F.filter(sports, lambda s: s["Sport"].isNotNull())
    count = lambda name: F.aggregate(F.filter(named, lambda s: s["Sport"] == name), F.lit(0).cast("long"), lambda n, s: n + s["n"])
    names = F.array_distinct(F.transform(named, lambda s: s["Sport"]))
    return F.array_min(F.transform(names, lambda name: F.struct((-count(name)).alias("n"), name.alias("Sport"))))["Sport"]


def diary(samples: DataFrame) -> DataFrame:
    """Start, end, distance, ascent, heart rate and sport of every outing in a timeline.

    Distances join consecutive positions and leave out steps above ``TOP_KPH``. The null person is one person.
    """
    ship_package(samples.sparkSession)
    by_time = Window.partitionBy("person", "day").orderBy("time")
    days = samples.withColumn("day", F.to_date("time")).withColumn("before", F.lag("time").over(by_time))
    days = days.withColumn("run", _runs(F.col("time"), F.col("before"), by_time))
    fix = F.when(F.col("X_LON").isNotNull(), F.struct("time", "X_LON", "Y_LAT"))
    earlier = Window.partitionBy("person", "day", "run").orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    steps = days.withColumn("fix", fix).withColumn("last_fix", F.last("fix", ignorenulls=True).over(earlier))

    beats, alt = F.when(F.col("HR") > 0, F.col("HR")), F.col("ALT").between(LOWEST_ALT, HIGHEST_ALT)
    sports = steps.groupBy("person", "day", "run", "Sport").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"),
        F.min("fix").alias("first_fix"), F.max("fix").alias("last_fix"),
        F.sum(_metres(F.col("last_fix"), F.col("fix"))).alias("distance"),
        F.sum(beats).alias("beats"), F.count(beats).alias("n_beats"), F.max(beats).alias("max_hr"),
        F.collect_list(F.when(alt, F.struct("time", "ALT"))).alias("alts"), F.count("*").alias("n"),
    )
    alts = F.transform(F.array_sort(F.flatten(F.collect_list("alts"))), lambda a: a["ALT"])
    totals = [F.sum("distance").alias("distance"), F.sum("beats").alias("beats"), F.sum("n_beats").alias("n_beats"), F.max("max_hr").alias("max_hr")]
    parts = sports.groupBy("person", "day", "run").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        F.min("first_fix").alias("first_fix"), F.max("last_fix").alias("last_fix"),
        *totals, alts.alias("alts"), F.collect_list(F.struct("Sport", "n")).alias("sports"),
    ).withColumn("climbs", F.pandas_udf(_climbs, CLIMBS)("alts")).drop("alts")

    by_start = Window.partitionBy("person").orderBy("start_time")
    parts = parts.withColumn("before", F.lag("end_time").over(by_start))
    parts = parts.withColumn("outing", _runs(F.col("start_time"), F.col("before"), by_start))
    earlier = Window.partitionBy("person", "outing").orderBy("start_time").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("fix_before", F.last("last_fix", ignorenulls=True).over(earlier))
    joined = parts.withColumn("distance", F.col("distance") + _metres(F.col("fix_before"), F.col("first_fix")))
    outings = joined.groupBy("person", "outing").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), *totals,
        F.array_sort(F.collect_list(F.struct("start_time", "climbs"))).alias("parts"),
        F.flatten(F.collect_list("sports")).alias("sports"),
    )
    return outings.select(
        "person", "start_time", "end_time", "distance", _ascent(F.col("parts")).alias("ascent"),
        F.when(F.col("n_beats") > 0, F.col("beats") / F.col("n_beats")).alias("mean_hr"), "max_hr",
        _main_sport(F.col("sports")).alias("sport"),
    )
