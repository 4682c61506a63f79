"""Time joins between phone positions and stored samples: nearest time and gap filling.

Both are written as equi-joins on time buckets, so no step needs a global
sort or a window over the whole table:

* ``nearest_time`` unions both sides per bucket and takes the previous and
  next stored time with bucket-local windows; a small summary with one row
  per bucket carries the nearest times across empty buckets, in two levels.
* ``fill_gaps`` keeps positions at least ``threshold`` seconds from every
  stored time with an anti-join against per-bucket ``[lo, hi]`` ranges of
  width ``threshold``, copied to the neighbouring buckets. A position is
  within ``threshold`` of some stored time exactly when it falls strictly
  inside ``(lo - threshold, hi + threshold)`` of its own or a neighbouring
  bucket, so the test is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waymark.sources.store import HISTORY_DATASET

NEAREST_BUCKET_SECONDS = 3600
BLOCK_BUCKETS = 1000
GAP_SECONDS = 240


def stored_times(points: DataFrame, files: DataFrame) -> DataFrame:
    """Times of samples that do not belong to a location-history import (located or not)."""
    hist = files.filter(F.col("dataset") == HISTORY_DATASET).select("fid")
    return points.select("fid", "time").join(hist, "fid", "left_anti").select("time")


def carried_times(buckets: DataFrame, by: list[str]) -> DataFrame:
    """For each bucket the latest time ``_hi`` of any bucket before it, and the earliest ``_lo`` of any after it.

    The search has two levels: within blocks of ``BLOCK_BUCKETS`` buckets, then over one row per block. So no
    task orders all buckets of a long history.
    """
    rows = buckets.withColumn("_g", F.floor(F.col("_k") / BLOCK_BUCKETS))
    blocks = rows.groupBy(*by, "_g").agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))

    def beside(df: DataFrame, keys: list[str], at: str, prev: str, next: str) -> DataFrame:
        frame = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {
                prev: F.last("_hi", ignorenulls=True).over(frame.orderBy(at)),
                next: F.last("_lo", ignorenulls=True).over(frame.orderBy(F.col(at).desc())),
            }
        ).drop("_lo", "_hi")

    near = beside(rows, [*by, "_g"], "_k", "_p1", "_n1")
    far = beside(blocks, by, "_g", "_p2", "_n2")
    return near.join(far, [*by, "_g"]).select(
        *by, "_k", F.coalesce("_p1", "_p2").alias("_cprev"), F.coalesce("_n1", "_n2").alias("_cnext")
    )


def nearest_time(left: DataFrame, right_times: DataFrame, time_col: str = "Time",
                 bucket_seconds: int = NEAREST_BUCKET_SECONDS, by: tuple[str, ...] = ()) -> DataFrame:
    """Every left row with ``nearest_time`` (ties go to the earlier) and ``gap_seconds``.

    With ``by``, only times of rows that agree in these columns count; the columns must hold no nulls.
    """
    by, us = list(by), F.lit(bucket_seconds * 1_000_000)
    lrows = left.withColumn("_t", F.unix_micros(F.col(time_col))).withColumn("_k", F.floor(F.col("_t") / us))
    r = right_times.select(*by, F.unix_micros("time").alias("_rt")).filter(F.col("_rt").isNotNull()).distinct()
    r = r.withColumn("_k", F.floor(F.col("_rt") / us))

    # Bucket-local previous and next stored time; left rows carry their own columns through the union.
    u = lrows.withColumns({"_rt": F.lit(None).cast("bigint"), "_side": F.lit(1)}).unionByName(
        r.select(*by, "_k", F.col("_rt").alias("_t"), "_rt", F.lit(0).alias("_side")), allowMissingColumns=True
    )
    # Both frames grow from the start of their ordering (ascending for the previous time, descending
    # for the next), so each is one running pass; a frame ending at unbounded following would be
    # recomputed for every row.
    running = Window.partitionBy(*by, "_k").rowsBetween(Window.unboundedPreceding, 0)
    local = u.withColumns(
        {
            "_prev": F.last("_rt", ignorenulls=True).over(running.orderBy("_t", "_side")),
            "_next": F.last("_rt", ignorenulls=True).over(running.orderBy(F.col("_t").desc(), "_side")),
        }
    ).filter(F.col("_side") == 1)

    summary = r.groupBy(*by, "_k").agg(F.min("_rt").alias("_lo"), F.max("_rt").alias("_hi"))
    none = F.lit(None).cast("bigint")
    keys = summary.unionByName(lrows.select(*by, "_k").distinct().withColumns({"_lo": none, "_hi": none}))
    carry = carried_times(keys.groupBy(*by, "_k").agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi")), by)
    near = local.join(carry, [*by, "_k"], "left").withColumns(
        {"_p": F.coalesce("_prev", "_cprev"), "_n": F.coalesce("_next", "_cnext")}
    )
    dp = F.col("_t") - F.col("_p")
    dn = F.col("_n") - F.col("_t")
    pick = F.when(F.col("_n").isNull() | (F.col("_p").isNotNull() & (dp <= dn)), F.col("_p")).otherwise(F.col("_n"))
    out = near.withColumns(
        {
            "nearest_time": F.timestamp_micros(pick),
            "gap_seconds": F.abs(pick - F.col("_t")).cast("double") / 1e6,
        }
    )
    return out.drop("_t", "_k", "_rt", "_side", "_prev", "_next", "_cprev", "_cnext", "_p", "_n")


def fill_gaps(positions: DataFrame, stored: DataFrame, time_col: str = "Time", threshold: int = GAP_SECONDS) -> DataFrame:
    """Positions at least ``threshold`` seconds away from every stored time (exactly ``threshold`` kept)."""
    us = threshold * 1_000_000
    s = stored.select(F.unix_micros("time").alias("_s")).filter(F.col("_s").isNotNull())
    ranges = s.groupBy(F.floor(F.col("_s") / F.lit(us)).alias("_k")).agg(
        F.min("_s").alias("_lo"), F.max("_s").alias("_hi")
    )
    near = ranges.select(
        F.explode(F.array(F.col("_k") - 1, F.col("_k"), F.col("_k") + 1)).alias("_k"), "_lo", "_hi"
    )
    p = positions.withColumn("_t", F.unix_micros(F.col(time_col))).withColumn("_k", F.floor(F.col("_t") / F.lit(us)))
    cond = (
        (p["_k"] == near["_k"])
        & (p["_t"] > near["_lo"] - F.lit(us))
        & (p["_t"] < near["_hi"] + F.lit(us))
    )
    return p.join(near, cond, "left_anti").drop("_t", "_k")


def history_samples(history: DataFrame, fid: F.Column) -> DataFrame:
    """Phone positions as sample rows: time, degrees, altitude, speed, accuracy and activity name."""
    return history.select(
        fid.cast("bigint").alias("fid"),
        F.col("Time").alias("time"),
        "X_LON",
        "Y_LAT",
        F.col("Altitude").alias("ALT"),
        F.col("Velocity").alias("speed"),
        "Accuracy",
        F.col("Main_activity").alias("Name"),
    )


def next_fid(files: DataFrame, points: DataFrame) -> DataFrame:
    """One row ``next_fid``: one more than every fid in the file and sample tables."""
    top = files.select("fid").unionByName(points.select("fid")).agg(F.max("fid").alias("m"))
    return top.select((F.coalesce(F.col("m"), F.lit(0)) + 1).cast("bigint").alias("next_fid"))


def import_history(history: DataFrame, points: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct phone positions that fill gaps between recorded samples, under one new fid."""
    kept = fill_gaps(history.distinct(), stored_times(points, files))
    fid = next_fid(files, points)
    return history_samples(kept.crossJoin(F.broadcast(fid)), F.col("next_fid"))
