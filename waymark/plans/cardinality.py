"""Distinct counts of the stored samples that add up over the years.

A folder holds one table, ``year_profile``, partitioned by year: per sample column the number of values and a sketch
of the distinct ones. Sketches of several years merge into one without their samples. Each row also names the part
files that it was made from, so an update reads only years whose files changed since.
"""

from __future__ import annotations

import hashlib
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from waymark.session import prepare, stage
from waymark.sinks import store as sink
from waymark.sources.store import POINTS, table_path

PROFILE = "year_profile"
SKETCH_BITS = 12  # a standard error of about 1.6%, in 4 KB


def year_versions(points: DataFrame) -> dict[int, str]:
    """A fingerprint of the part files of each year. A rewritten year has new file names."""
    names: dict[int, list[str]] = {}
    for path in points.inputFiles():
        folder, name = unquote(path).rsplit("/", 2)[1:]
        value = folder.removeprefix("year=")
        if value.lstrip("-").isdigit():
            names.setdefault(int(value), []).append(name)
    return {y: hashlib.sha256("\n".join(sorted(n)).encode()).hexdigest() for y, n in names.items()}


def profiled_columns(points: DataFrame) -> list[str]:
    return [c for c in points.columns if c not in ("fid", "year")]


def column_sketches(points: DataFrame) -> DataFrame:
    """``year, column, n_values, sketch`` for every column of samples that are partitioned by ``year``, but ``fid``."""

    def value(name: str) -> Column:
        c = F.col(f"`{name}`")
        # Adding zero turns -0.0 into 0.0, which is the same value.
        return (c + 0.0 if isinstance(points.schema[name].dataType, (DoubleType, FloatType)) else c).cast("string")

    names = profiled_columns(points)
    made = [F.struct(F.count(value(c)).alias("n_values"), F.hll_sketch_agg(value(c), SKETCH_BITS).alias("sketch")) for c in names]
    rows = points.groupBy("year").agg(*[m.alias(f"c{i}") for i, m in enumerate(made)])
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), f"c{i}.n_values", f"c{i}.sketch") for i, c in enumerate(names)]))
    return rows.select("year", each.alias("x")).select("year", "x.*")


def refresh_yearly_cardinality(spark: SparkSession, store: str, folder: str) -> DataFrame:
    """Bring the profile in ``folder`` up to the samples of ``store`` and return it.

    Returns ``year, column, n_values, approx_distinct``, with a null year for all years together.
    """
    sink.recover(prepare(spark), store)
    sink.put_partitions(spark, folder, PROFILE, "year")
    points, path = sink.read_points(spark, store), table_path(folder, PROFILE)
    now = year_versions(points)
    known = dict(spark.read.parquet(path).select("year", "version").distinct().collect()) if sink.path_exists(spark, path) else {}
    changed = [y for y in now.keys() | known.keys() if now.get(y) != known.get(y)]  # one entry a year
    if changed:
        versions = spark.createDataFrame([(y, now[y]) for y in changed if y in now], "year int, version string")
        fresh = column_sketches(points.filter(F.col("year").isin(changed))).join(versions, "year")
        sink.replace_partitions(spark, folder, PROFILE, "year", stage(spark, fresh, "sketches"), changed)
    return merged_cardinality(spark.read.parquet(path), profiled_columns(points))


def merged_cardinality(profile: DataFrame, columns: list[str]) -> DataFrame:
    """Counts per year and column, and per column over all years from the merged sketches.

    A year that was read before a column was first stored has no values in it.
    """
    each = profile.select("year").distinct().withColumn("column", F.explode(F.array(*map(F.lit, columns))))
    years = each.join(profile, ["year", "column"], "left").select("year", "column", "n_values", "sketch")
    whole = years.groupBy("column").agg(F.sum("n_values").alias("n_values"), F.hll_union_agg("sketch").alias("sketch"))
    every = years.unionByName(whole.withColumn("year", F.lit(None).cast("int")))
    counts = {"n_values": F.col("n_values"), "approx_distinct": F.hll_sketch_estimate("sketch")}
    return every.select("year", "column", *[F.coalesce(c, F.lit(0)).alias(n) for n, c in counts.items()])
