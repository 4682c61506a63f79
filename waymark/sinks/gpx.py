"""GPX 1.1 track documents, one per file, written by the executors.

Each document is a set of text lines: a header, one ``trkpt`` line per point
and a footer. Points are shuffled by ``fid``, sorted by (fid, line kind, time,
lon, lat) inside each task and written with ``partitionBy("fid")``, so every
file's document is one part file under ``fid=<n>/`` with its points in order.
Sorting spills to disk, so a long track is streamed rather than collected, and
a point becomes text only after it, when it is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GPX_HEADER = (
    '<?xml version="1.0" encoding="UTF-8"?>\n'
    '<gpx version="1.1" creator="waymark" xmlns="http://www.topografix.com/GPX/1/1">\n'
    "<trk><name>%d</name><trkseg>"
)
GPX_FOOTER = "</trkseg></trk>\n</gpx>"


def point_line() -> F.Column:
    ele = F.when(F.col("ALT").isNotNull(), F.format_string("<ele>%s</ele>", F.col("ALT").cast("string"))).otherwise(F.lit(""))
    # Whole seconds are written plainly; a sub-second instant keeps its microseconds.
    whole = F.unix_micros("time") % 1_000_000 == 0
    stamp = F.when(whole, F.date_format("time", "yyyy-MM-dd'T'HH:mm:ss'Z'")).otherwise(
        F.date_format("time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    )
    t = F.when(F.col("time").isNotNull(), F.concat(F.lit("<time>"), stamp, F.lit("</time>"))).otherwise(F.lit(""))
    return F.concat(
        F.lit('<trkpt lat="'), F.col("Y_LAT").cast("string"), F.lit('" lon="'), F.col("X_LON").cast("string"),
        F.lit('">'), ele, t, F.lit("</trkpt>"),
    )


def gpx_lines(points: DataFrame) -> DataFrame:
    """``fid, value``: the lines of each document in order, all in one partition."""
    place = ["time", "X_LON", "Y_LAT"]
    pts = points.select("fid", F.lit(1).alias("kind"), *place, "ALT")
    ends = points.select("fid").distinct().withColumn("kind", F.explode(F.array(F.lit(0), F.lit(2))))
    rows = pts.unionByName(ends, allowMissingColumns=True).repartition("fid").sortWithinPartitions("fid", "kind", *place)
    head = F.format_string(GPX_HEADER, F.col("fid"))
    return rows.select("fid", F.when(F.col("kind") == 0, head).when(F.col("kind") == 1, point_line()).otherwise(GPX_FOOTER).alias("value"))


def write_gpx(points: DataFrame, out_dir: str) -> None:
    """Write one GPX document per fid of ``points`` (``fid, time, X_LON, Y_LAT, ALT``) under ``out_dir``."""
    gpx_lines(points).write.mode("overwrite").partitionBy("fid").text(out_dir)
