"""Guess the sport of recordings from how fast they move, taught by the labelled recordings of other times.

Files are put into bins by their median speed. A file's guess is the sport that is most frequent among the labelled
files in its bin. Files whose time range meets its own may describe the same outing, so they don't count.
They are left out without pairing files: those that end before the file starts and those that start after it ends are
counted along the order of time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.operators.tracks import step_kinematics, without_history

SYNONYMS = {"run": "running", "bike": "cycling"}
# Relative widths of the speed bins. A file also teaches the narrow bins beside its own.
NARROW, WIDE = 0.05, 0.3
# Counts are kept per stretch of 30 days, so that no task walks along all files.
STRETCH = 30 * 86_400 * 1_000_000


def known_sports(points: DataFrame) -> DataFrame:
    """``fid, known``: the most frequent label of each file in its plain form, ties to the smaller text."""
    sport = F.lower(F.trim("Sport"))
    for given, plain in SYNONYMS.items():
        sport = F.when(sport == given, plain).otherwise(sport)
    counts = points.select("fid", sport.alias("known")).filter("known <> ''").groupBy("fid", "known").agg(F.count("*").alias("n"))
    return counts.groupBy("fid").agg(F.min(F.struct((-F.col("n")).alias("less"), "known")).alias("best")).select("fid", "best.known")


def traits(points: DataFrame) -> DataFrame:
    """``fid, first, last, speed``: time range in microseconds and median km/h, null for files that never move."""
    steps = step_kinematics(points.select("fid", "time", "X_LON", "Y_LAT"), dedupe=True)
    moving = F.when((F.col("kph_2D") > 0) & (F.col("kph_2D") < float("inf")), F.col("kph_2D"))
    at = F.unix_micros("time")
    return steps.groupBy("fid").agg(F.min(at).alias("first"), F.max(at).alias("last"), F.percentile_approx(moving, 0.5).alias("speed"))


def _bins(beside: bool) -> Column:
    """The bins of a file, from narrow to all files; with ``beside`` also the narrow ones next to its own."""
    at = lambda width: F.coalesce(F.floor(F.log("speed") / width), F.lit(-1_000_000))
    narrow = [F.struct(F.lit(0).alias("level"), (at(NARROW) + d).alias("bin")) for d in ((-1, 0, 1) if beside else (0,))]
    wide = F.struct(F.lit(1).alias("level"), at(WIDE).alias("bin"))
    return F.explode(F.array(*narrow, wide, F.struct(F.lit(2).alias("level"), F.lit(0).cast("long").alias("bin"))))


def _apart(files: DataFrame, taught: DataFrame) -> DataFrame:
    """``fid, level, known, n``: labelled files in each of a file's bins that end before it or start after it."""
    ends = lambda before, after: F.explode(F.array(
        F.struct(F.lit("before").alias("side"), before.alias("at")), F.struct(F.lit("after").alias("side"), after.alias("at"))
    )).alias("end")
    # Time runs backwards on the second side, where "earlier" means "starts after the file ends".
    lessons = taught.select("known", "first", "last", _bins(beside=True).alias("b")).select(
        F.lit(None).cast("long").alias("fid"), "b", "known", ends(F.col("last"), -F.col("first")), F.lit(1).alias("one")
    )
    sports = lessons.select("b", "known").distinct()
    asked = files.select("fid", "first", "last", _bins(beside=False).alias("b")).join(sports, "b").select(
        "fid", "b", "known", ends(F.col("first"), -F.col("last")), F.lit(0).alias("one")
    )
    line = ["b", "known", "side"]
    rows = lessons.union(asked).select("fid", "b", "known", "end.side", "end.at", "one")
    rows = rows.withColumn("stretch", F.floor(F.col("at") / STRETCH))
    earlier = Window.partitionBy(*line).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*line, "stretch").agg(F.sum("one").alias("here"))
    totals = totals.select(*line, "stretch", F.coalesce(F.sum("here").over(earlier), F.lit(0)).alias("carried"))
    # At equal times the question comes first: a file that ends as another starts meets it.
    within = Window.partitionBy(*line, "stretch").orderBy("at", "one").rowsBetween(Window.unboundedPreceding, 0)
    counted = rows.withColumn("seen", F.sum("one").over(within)).filter("one = 0").join(totals, [*line, "stretch"])
    return counted.groupBy("fid", F.col("b.level").alias("level"), "known").agg(F.sum(F.col("seen") + F.col("carried")).alias("n"))


def guess_sports(points: DataFrame, files: DataFrame) -> DataFrame:
    """``fid, known, guess`` of every stored file with samples, location history left out.

    The narrow bin decides, then the wide one, then all files; ties go to the smaller text. ``guess`` is null where
    every labelled file meets the file in time.
    """
    kept = without_history(points, files).join(files.select("fid"), "fid", "left_semi")
    known = known_sports(kept)
    seen = traits(kept).join(known, "fid", "left")
    counts = _apart(seen, seen.filter("known IS NOT NULL"))
    level = lambda i: (-F.sum(F.when(F.col("level") == i, F.col("n")).otherwise(0))).alias(f"n{i}")
    votes = counts.groupBy("fid", "known").agg(level(0), level(1), level(2)).filter("n2 < 0")
    guesses = votes.groupBy("fid").agg(F.min(F.struct("n0", "n1", "n2", "known")).alias("best")).select("fid", F.col("best.known").alias("guess"))
    return seen.select("fid", "known").join(guesses, "fid", "left")
