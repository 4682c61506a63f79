"""The highest average power that each person held over stretches of given lengths."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.sources.landing import ship_package

LENGTHS = (5, 60, 300, 1200)
HOLD_SECONDS = 10
SECOND = 1_000_000


def best_efforts(lengths: tuple[int, ...] = LENGTHS) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that finds the best efforts of one recording, per UTC year and length.

    The recording holds ``file``, ``at`` in microseconds and ``watts``. Energy is summed up once; an effort is the
    difference between the sums at its end and its start.
    """

    def efforts(recording: pd.DataFrame) -> pd.DataFrame:
        recording = recording.sort_values("at")
        at, watts = recording["at"].to_numpy(), recording["watts"].to_numpy()
        held = np.minimum(np.diff(at), HOLD_SECONDS * SECOND)
        energy = np.concatenate([[0.0], np.cumsum(watts[:-1] * held)])
        found = []
        for seconds in lengths:
            end = at[at + seconds * SECOND <= at[-1]] + seconds * SECOND
            last = np.searchsorted(at, end, side="right") - 1
            spent = energy[last] + watts[last] * np.minimum(end - at[last], HOLD_SECONDS * SECOND) - energy[: len(end)]
            # Rounded so that equal efforts tie whatever was summed up before them.
            tries = pd.DataFrame({"at": at[: len(end)], "watts": np.round(spent / (seconds * SECOND), 6)})
            tries["year"] = pd.to_datetime(tries["at"], unit="us").dt.year
            best = tries.loc[tries.groupby("year")["watts"].idxmax()]
            found.append(best.assign(seconds=seconds))
        return pd.concat(found).assign(file=recording["file"].iloc[0])[["file", "year", "seconds", "watts", "at"]]

    return efforts


def person_of(path: str) -> Column:
    """The folder right below the training log's own, which is its owner's; null outside the log."""
    return F.nullif(F.regexp_extract(path, "GoldenCheetah/([^/]+)/", 1), F.lit(""))


def power_curve(samples: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """The best effort per person, UTC year and length, from ``file, time, watts``.

    Of several powers at one time of a file the greatest counts. A power holds until the file's next sample, but
    for ``HOLD_SECONDS`` at most. Ties go to the earlier start, then the smaller path. A task holds the powers of
    one uploaded file, which its reader held as a whole before.
    """
    ship_package(samples.sparkSession)
    given = samples.filter(F.col("watts").isNotNull())
    powers = given.groupBy("file", F.unix_micros("time").alias("at")).agg(F.max("watts").alias("watts"))
    kind = "file string, year int, seconds int, watts double, at long"
    efforts = powers.groupBy("file").applyInPandas(best_efforts(lengths), kind)
    best = F.min(F.struct((-F.col("watts")).alias("less"), "at", "file", "watts")).alias("best")
    return efforts.groupBy(person_of("file").alias("person"), "year", "seconds").agg(best).select(
        "person", "year", "seconds", "best.watts", "best.file", F.timestamp_micros("best.at").alias("start_time")
    )
