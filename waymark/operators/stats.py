"""Store statistics: file type counts, activity tallies and crosstabs, files per year, totals, checks.

Per-file labels are reduced to distinct ``(fid, labels)`` rows first (a map-side
combinable ``distinct``), so every later step sees one row per file and label
set rather than one per sample.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.paths import file_ext

LABELS = ["Name", "Sport", "SubSport"]
CROSSTAB_PAIRS = [("Sport", "SubSport"), ("SubSport", "Name"), ("SubSport", "dataset"), ("dataset", "filetype")]
PLANNED_ROUTE_PARTS = ["/Plans/", "/ROUT/"]


def find_activities(points: DataFrame, files: DataFrame, Sport="running", SubSport=None, Name=None) -> DataFrame:
    """Distinct (fid, UTC day) with a sample whose set labels equal the given values exactly."""
    cond = F.lit(True)
    for col, value in (("Sport", Sport), ("SubSport", SubSport), ("Name", Name)):
        if value is not None:
            cond = cond & (F.col(col) == F.lit(value))
    days = points.filter(cond).select("fid", F.to_date("time").alias("day")).distinct()
    meta = files.select("fid", "file", "dataset")
    return days.join(meta, "fid", "left").select("fid", "day", "file", "dataset")


def file_type_counts(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Files by stored inner type, by stored outer extension, and uploads by extension."""
    by_type = files.groupBy(F.col("filetype").alias("value")).agg(F.count_distinct("fid").alias("files"))
    by_ext = files.groupBy(file_ext("file").alias("value")).agg(F.count_distinct("fid").alias("files"))
    uploads = manifest.groupBy(F.col("file_ext").alias("value")).agg(F.count(F.lit(1)).alias("files"))
    return (
        by_type.select(F.lit("filetype").alias("basis"), "value", "files")
        .unionByName(by_ext.select(F.lit("extension").alias("basis"), "value", "files"))
        .unionByName(uploads.select(F.lit("upload").alias("basis"), "value", "files"))
    )


def file_labels(points: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct ``(fid, Name, Sport, SubSport)`` full-joined with the file rows; fileless labels kept."""
    labels = points.select("fid", *LABELS).distinct()
    meta = files.select("fid", "dataset", "filetype")
    return labels.join(meta, "fid", "full")


def activity_counts(labels: DataFrame) -> DataFrame:
    """Files per (Name, SubSport, Sport), nulls kept as values."""
    return labels.groupBy("Name", "SubSport", "Sport").agg(F.count_distinct("fid").alias("files"))


def activity_crosstab(labels: DataFrame, pairs=CROSSTAB_PAIRS) -> DataFrame:
    """Zero-filled distinct-file counts for each pair of labels; rows with a null label are left out.

    The result holds every value of one label beside every value of the other, so the two lists of distinct
    values are crossed; no list is gathered into one row.
    """
    parts = []
    for a, b in pairs:
        rows = labels.filter(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
            "fid", F.col(a).cast("string").alias("a"), F.col(b).cast("string").alias("b")
        )
        counts = rows.groupBy("a", "b").agg(F.count_distinct("fid").alias("files"))
        grid = rows.select("a").distinct().crossJoin(rows.select("b").distinct())
        filled = grid.join(counts, ["a", "b"], "left").select(
            F.lit(f"{a} × {b}").alias("pair"), "a", "b", F.coalesce(F.col("files"), F.lit(0)).alias("files")
        )
        parts.append(filled)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def files_per_year(points: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct files per (year, filetype) and per year; a file counts in every year it touches."""
    touched = points.select("fid", F.year("time").alias("year")).distinct()
    typed = touched.join(files.select("fid", "filetype"), "fid", "left")
    agg = typed.rollup("year", "filetype").agg(
        F.count_distinct("fid").alias("files"), F.grouping_id().alias("_g")
    )
    return agg.filter(F.col("_g") < 3).select(
        F.when(F.col("_g") == 0, F.lit("year_type")).otherwise(F.lit("year")).alias("level"),
        F.col("year").cast("int").alias("year"),
        "filetype",
        "files",
    )


def store_totals(points: DataFrame, files: DataFrame, landing: DataFrame) -> DataFrame:
    """One row: sample rows, distinct files, distinct UTC days, variables and source bytes."""
    variables = len(points.columns) + len(files.columns) - 1
    p = points.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.to_date("time")).alias("days"))
    f = files.agg(F.count_distinct("fid").alias("files"))
    s = landing.agg(F.sum("length").cast("bigint").alias("source_bytes"))
    return p.crossJoin(f).crossJoin(s).select(
        "rows", "files", "days", F.lit(variables).cast("bigint").alias("variables"), "source_bytes"
    )


def months_before(t: dt.datetime, months: int) -> dt.datetime:
    """The same clock time ``months`` calendar months earlier, the day clamped to the month's end."""
    import calendar

    m = t.month - 1 - months
    y, m = t.year + m // 12, m % 12 + 1
    return t.replace(year=y, month=m, day=min(t.day, calendar.monthrange(y, m)[1]))


def recent_monitoring(tables: dict[str, DataFrame], as_of: dt.datetime, months: int = 2, ts: str = "timestamp") -> DataFrame:
    """Rows in the last ``months`` calendar months per table, a stale flag, and the latest timestamp."""
    start = F.lit(months_before(as_of, months))
    parts = []
    for name, df in tables.items():
        t = F.col(ts)
        agg = df.agg(
            F.count_if((t >= start) & (t < F.lit(as_of))).alias("recent_rows"),
            F.max(t).alias("latest"),
        )
        parts.append(
            agg.select(F.lit(name).alias("table"), "recent_rows", (F.col("recent_rows") <= 1).alias("stale"), "latest")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_store_invariants(files: DataFrame) -> DataFrame:
    """Violation counts of the file table's rules; all three checks always reported."""
    dup_fid = files.groupBy("fid").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    dup_file = files.groupBy("file").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    planned = F.col("file").contains(PLANNED_ROUTE_PARTS[0]) | F.col("file").contains(PLANNED_ROUTE_PARTS[1])
    a = dup_fid.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))
    b = dup_file.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))
    c = files.agg(F.count_if(planned).alias("violations"))
    return (
        a.select(F.lit("duplicate_fid").alias("check"), "violations")
        .unionByName(b.select(F.lit("duplicate_file").alias("check"), "violations"))
        .unionByName(c.select(F.lit("planned_route").alias("check"), "violations"))
    )


def store_report(points: DataFrame, files: DataFrame, manifest: DataFrame, landing: DataFrame) -> DataFrame:
    """The nightly report as one long table ``section, a, b, value``.

    Sections: file type counts, activity tallies, activity crosstabs, files
    per year and the headline totals.
    """
    labels = file_labels(points, files)
    ftc = file_type_counts(files, manifest).select(
        F.concat(F.lit("file_types:"), "basis").alias("section"), F.col("value").alias("a"),
        F.lit(None).cast("string").alias("b"), F.col("files").alias("value"),
    )
    act = activity_counts(labels).select(
        F.lit("activities").alias("section"),
        F.concat_ws(" / ", F.coalesce("Sport", F.lit("NA")), F.coalesce("SubSport", F.lit("NA"))).alias("a"),
        F.col("Name").alias("b"), F.col("files").alias("value"),
    )
    xt = activity_crosstab(labels).select(
        F.concat(F.lit("crosstab:"), "pair").alias("section"), "a", "b", F.col("files").alias("value")
    )
    fpy = files_per_year(points, files).select(
        F.concat(F.lit("files_per_year:"), "level").alias("section"), F.col("year").cast("string").alias("a"),
        F.col("filetype").alias("b"), F.col("files").alias("value"),
    )
    tot = store_totals(points, files, landing)
    totals = tot.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("a"), F.col(c).alias("value")) for c in tot.columns])
        ).alias("s")
    ).select(F.lit("totals").alias("section"), "s.a", F.lit(None).cast("string").alias("b"), "s.value")
    return ftc.unionByName(act).unionByName(xt).unionByName(fpy).unionByName(totals)
