"""What several people did, from samples that many files recorded.

``timeline`` merges the files of each person into one sample per instant. ``locate`` places its samples that
have no position. ``fitness`` turns the heart
rates on it into a daily training load with its long and short running averages. ``outings`` finds
recordings of different people that were made together.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.operators.asof import GAP_SECONDS, nearest_time
from waymark.operators.grid import binned_points, exclude_ignored
from waymark.sources.store import HISTORY_DATASET

LABELS = ["Name", "Sport", "SubSport"]
CHANNELS = ["ALT", "HR", "CAD", "TEMP", *LABELS]
# Coordinates from this value on are markers for a missing fix.
NO_FIX_DEGREES = 179.99
PAUSE_SECONDS = 60
RESTING_HR, MAXIMAL_HR = 60.0, 190.0
FITNESS_DAYS, FATIGUE_DAYS = 42, 7


def _given(c: str) -> Column:
    """True where a value is neither null nor NaN."""
    return F.col(c).isNotNull() if c in LABELS else F.col(c).isNotNull() & ~F.isnan(c)


def timeline(points: DataFrame, files: DataFrame, owners: DataFrame, ignore: DataFrame) -> DataFrame:
    """One row per person and time, each channel from the best file that has it.

    Recordings come before location history, then the smaller ``fid``, then the smaller value. Longitude and
    latitude are taken from one row. Files without an owner belong to the null person. ``n_files`` counts
    the files that have a sample at that time. Repeated rows change nothing.
    """
    kept = exclude_ignored(points.select("fid", "time", "X_LON", "Y_LAT", *CHANNELS), ignore)
    history = files.filter(F.col("dataset") == HISTORY_DATASET).select("fid", F.lit(True).alias("history")).distinct()
    rows = kept.join(owners.select("fid", "person").distinct(), "fid", "left").join(history, "fid", "left")
    rank = [F.coalesce("history", F.lit(False)).alias("history"), F.col("fid")]
    fix = _given("X_LON") & _given("Y_LAT") & (F.col("X_LON") < NO_FIX_DEGREES) & (F.col("Y_LAT") < NO_FIX_DEGREES)
    fix = fix & ((F.col("X_LON") != 0) | (F.col("Y_LAT") != 0))
    best = [F.min(F.when(_given(c), F.struct(*rank, F.col(c).alias("v")))).alias(c) for c in CHANNELS]
    place = F.min(F.when(fix, F.struct(*rank, "X_LON", "Y_LAT"))).alias("place")
    merged = rows.groupBy("person", "time").agg(place, *best, F.count_distinct("fid").alias("n_files"))
    return merged.select(
        "person", "time", "place.X_LON", "place.Y_LAT", *[F.col(f"{c}.v").alias(c) for c in CHANNELS], "n_files"
    )


def locate(samples: DataFrame, within: float = GAP_SECONDS) -> DataFrame:
    """Give samples without a position the one where the same person was nearest in time, before or after.

    ``samples`` is a timeline. Returns ``person, time, X_LON, Y_LAT, gap_seconds`` for its samples without a
    position; the last three are null where no position is less than ``within`` seconds away. The null
    person stands for unknown people, who cannot place one another, and is left out.
    """
    known = samples.filter("person IS NOT NULL").select("person", "time", "X_LON", "Y_LAT")
    placed = known.filter("X_LON IS NOT NULL")
    lost = known.filter("X_LON IS NULL").select("person", "time")
    near = nearest_time(lost, placed, "time", by=("person",))
    close = F.col("gap_seconds") < within
    near = near.select(
        "person", "time", F.when(close, F.col("nearest_time")).alias("at"), F.when(close, F.col("gap_seconds")).alias("gap_seconds")
    )
    places = placed.withColumnRenamed("time", "at")
    return near.join(places, ["person", "at"], "left").select("person", "time", "X_LON", "Y_LAT", "gap_seconds")


def daily_load(samples: DataFrame, as_of: dt.datetime, rest: float = RESTING_HR, top: float = MAXIMAL_HR) -> DataFrame:
    """``person, day, minutes, load`` of the days with heart rates, from ``person, time, HR``.

    A sample lasts until the person's next one; after a longer gap than a minute it counts as a pause. The
    window holds one day of one person. A sample early in a day also stands at the end of the day
    before, where it closes that day's last sample.
    """
    day, before = F.to_date("time"), F.date_sub(F.to_date("time"), 1)
    early = F.col("time") <= F.date_trunc("day", "time") + F.make_dt_interval(secs=F.lit(PAUSE_SECONDS))
    beats = samples.filter((F.col("HR") > 0) & (F.col("time") < F.lit(as_of))).select("person", "time", "HR")
    days = beats.withColumn("day", F.explode(F.when(early, F.array(day, before)).otherwise(F.array(day))))
    following = F.lead("time").over(Window.partitionBy("person", "day").orderBy("time"))
    gap = (F.unix_micros(following) - F.unix_micros("time")) / 1e6
    timed = days.withColumn("gap", gap).filter(F.col("day") == day)
    minutes = F.when(F.col("gap") <= PAUSE_SECONDS, F.col("gap") / 60).otherwise(0.0)
    effort = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (F.col("HR") - rest) / (top - rest)))
    load = minutes * effort * 0.64 * F.exp(1.92 * effort)
    return timed.groupBy("person", "day").agg(F.sum(minutes).alias("minutes"), F.sum(load).alias("load"))


def _trend(days: pd.DataFrame) -> pd.DataFrame:
    """Every day from a person's first to last, with fitness, fatigue and form."""
    person = days["person"].iloc[0]
    known = days.assign(day=pd.to_datetime(days["day"])).set_index("day")[["minutes", "load"]].sort_index()
    every = known.reindex(pd.date_range(known.index[0], known.index[-1]), fill_value=0.0)
    fitness = fatigue = 0.0
    rows = []
    for day, minutes, load in every.itertuples():
        form = fitness - fatigue
        fitness += (load - fitness) / FITNESS_DAYS
        fatigue += (load - fatigue) / FATIGUE_DAYS
        rows.append((person, day.date(), minutes, load, fitness, fatigue, form))
    return pd.DataFrame(rows, columns=["person", "day", "minutes", "load", "fitness", "fatigue", "form"])


def fitness(loads: DataFrame) -> DataFrame:
    """``loads`` with the days between filled in, and fitness, fatigue and form added.

    Each average depends on the day before, so one task walks through one person's days: a few thousand
    rows in ten years, however many samples there were.
    """
    from waymark.sources.landing import ship_package

    ship_package(loads.sparkSession)
    kind = "person string, day date, minutes double, load double, fitness double, fatigue double, form double"
    return loads.groupBy("person").applyInPandas(_trend, kind)


def outings(located: DataFrame, owners: DataFrame, resolution: int = 100) -> DataFrame:
    """Pairs of files of different people that share a cell and time bucket.

    ``located`` are grid points. Bins are made distinct per file first, and only files with a known owner take part.
    """
    known = owners.filter("person IS NOT NULL").select("fid", "person").distinct()
    bins = binned_points(located.join(known, "fid"), [resolution], ["fid", "person"])
    bins = bins.select("fid", "person", "X", "Y", "time").distinct()
    sizes = bins.groupBy("fid").agg(F.count("*").alias("n"))
    a = bins.select("X", "Y", "time", F.col("fid").alias("fid_a"), F.col("person").alias("person_a"))
    b = bins.select("X", "Y", "time", F.col("fid").alias("fid_b"), F.col("person").alias("person_b"))
    met = a.join(b, ["X", "Y", "time"]).filter("fid_a < fid_b AND person_a <> person_b")
    pairs = met.groupBy("fid_a", "fid_b", "person_a", "person_b").agg(
        F.count("*").alias("shared_bins"), F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )
    sized = pairs.join(sizes.select(F.col("fid").alias("fid_a"), F.col("n").alias("bins_a")), "fid_a").join(
        sizes.select(F.col("fid").alias("fid_b"), F.col("n").alias("bins_b")), "fid_b"
    )
    return sized.select(
        "fid_a", "fid_b", "person_a", "person_b", "bins_a", "bins_b", "shared_bins", "first_time", "last_time"
    )
