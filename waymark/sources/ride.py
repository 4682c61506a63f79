"""Ride JSON uploads: samples, header fields and tags, hand-edited overrides and side series.

A ride document is one ``RIDE`` object. Everything is parsed with
``from_json`` and array/map functions in the JVM; header fields and tags are
read as text maps, so any tag name (spaces, dots, case) survives as a key of
``extras`` until the names are normalised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Keys a RIDE object may hold; any other key rejects the file.
RIDE_KEYS = ["STARTTIME", "RECINTSECS", "DEVICETYPE", "IDENTIFIER", "OVERRIDES", "TAGS", "SAMPLES", "XDATA", "INTERVALS"]
# Keys that are not header fields.
NESTED_KEYS = ["OVERRIDES", "TAGS", "SAMPLES", "XDATA", "INTERVALS"]
# Sample keys that are no channel.
PLACE_KEYS = ["SECS", "LAT", "LON"]
# Tags that repeat what the file already says.
DROPPED_TAGS = ["Month", "Weekday", "Year", "Filename", "Athlete"]

SAMPLE_SCHEMA = "array<map<string,string>>"
OVERRIDES_SCHEMA = "array<map<string,struct<value:string>>>"
XDATA_SCHEMA = (
    "array<struct<NAME:string,VALUE:string,UNIT:string,VALUES:array<string>,UNITS:array<string>,"
    "SAMPLES:array<struct<SECS:double,VALUE:string,VALUES:array<string>>>>>"
)


def _text(c: F.Column) -> F.Column:
    """Trimmed text; empty text and 'NA' become null."""
    t = F.trim(c)
    return F.when((t == "") | (t == "NA"), F.lit(None).cast("string")).otherwise(t)


def ride_documents(payloads: DataFrame) -> DataFrame:
    """``file, ride, start, accepted`` per upload; ``ride`` is the RIDE object's JSON text."""
    text = F.col("payload").cast("string")
    top_keys = F.json_object_keys(text)
    ride = F.get_json_object(text, "$.RIDE")
    keys = F.json_object_keys(ride)
    start_text = F.get_json_object(ride, "$.STARTTIME")
    start = F.try_to_timestamp(F.substring(start_text, 1, 19), F.lit("yyyy/MM/dd HH:mm:ss"))
    accepted = (
        (F.size(top_keys) == 1)
        & (top_keys[0] == "RIDE")
        & (F.size(F.array_except(keys, F.array(*[F.lit(k) for k in RIDE_KEYS]))) == 0)
        & start.isNotNull()
    )
    return payloads.select("file", ride.alias("ride"), start.alias("start"), F.coalesce(accepted, F.lit(False)).alias("accepted"))


def offset(start: F.Column, secs: F.Column) -> F.Column:
    """``start`` plus ``secs`` seconds (fractions kept to the microsecond)."""
    return F.timestamp_micros(F.unix_micros(start) + F.round(secs.cast("double") * 1e6).cast("bigint"))


def ride_extras(ride: F.Column) -> F.Column:
    """Header fields and tags (minus the dropped ones) as trimmed text; empty and 'NA' become null."""
    header = F.map_filter(
        F.from_json(ride, "map<string,string>"), lambda k, v: ~k.isin(*NESTED_KEYS)
    )
    tags = F.map_filter(
        F.from_json(F.get_json_object(ride, "$.TAGS"), "map<string,string>"),
        lambda k, v: ~k.isin(*DROPPED_TAGS) & ~F.array_contains(F.map_keys(header), k),
    )
    merged = F.map_concat(header, F.coalesce(tags, F.create_map().cast("map<string,string>")))
    return F.transform_values(merged, lambda k, v: _text(v))


def ride_samples(payloads: DataFrame) -> DataFrame:
    """Accepted rides as sample rows ``file, seq, time, HR, X_LON, Y_LAT, extras, channels``.

    A ride without samples gives one row at its start time.
    """
    docs = ride_documents(payloads)
    samples = F.from_json(F.get_json_object(F.col("ride"), "$.SAMPLES"), SAMPLE_SCHEMA)
    # A ride without samples still gives one row at its start; a rejected ride gives none.
    some = F.when(F.size(samples) > 0, samples).otherwise(F.array(F.lit(None).cast("map<string,string>")))
    # Header fields are read before the samples become rows, so once for each document and not for each sample.
    parsed = docs.select("file", "start", ride_extras(F.col("ride")).alias("extras"), F.when(F.col("accepted"), some).alias("samples"))
    rows = parsed.select("file", "start", "extras", F.posexplode("samples").alias("seq", "s"))
    secs = F.coalesce(F.col("s")["SECS"].try_cast("double"), F.lit(0.0))
    return rows.select(
        "file",
        F.coalesce(F.col("seq"), F.lit(0)).alias("seq"),
        offset(F.col("start"), secs).alias("time"),
        F.col("s")["HR"].try_cast("double").alias("HR"),
        F.col("s")["LON"].try_cast("double").alias("X_LON"),
        F.col("s")["LAT"].try_cast("double").alias("Y_LAT"),
        "extras",
        F.transform_values(
            F.map_filter(F.coalesce("s", F.create_map().cast("map<string,string>")), lambda k, v: ~k.isin(*PLACE_KEYS)),
            lambda k, v: v.try_cast("double"),
        ).alias("channels"),
    )


def read_ride_json(payloads: DataFrame) -> DataFrame:
    """``file, time, HR, X_LON, Y_LAT, extras`` of accepted rides."""
    return ride_samples(payloads).drop("seq", "channels")


def ride_overrides(payloads: DataFrame) -> DataFrame:
    """``file, field, value``: each hand-edited metric as ``OVRD_<name>``; the last of a repeated name wins."""
    docs = ride_documents(payloads)
    ov = F.from_json(F.get_json_object(F.col("ride"), "$.OVERRIDES"), OVERRIDES_SCHEMA)
    entries = docs.select("file", F.posexplode(F.when(F.col("accepted"), ov)).alias("i", "m")).select(
        "file", "i", F.explode("m").alias("name", "v")
    )
    rows = entries.select(
        "file", "i", F.concat(F.lit("OVRD_"), F.col("name")).alias("field"),
        F.trim(F.col("v.value")).try_cast("double").alias("value"),
    )
    return rows.groupBy("file", "field").agg(F.max_by("value", "i").alias("value"))


def ride_xdata(payloads: DataFrame) -> DataFrame:
    """``file, time, series, value`` for every side-series sample; the later of two equal keys wins."""
    docs = ride_documents(payloads)
    xd = F.from_json(F.get_json_object(F.col("ride"), "$.XDATA"), XDATA_SCHEMA)
    series = docs.select("file", "start", F.posexplode(F.when(F.col("accepted"), xd)).alias("xi", "x"))
    samples = series.select("file", "start", "xi", "x", F.posexplode("x.SAMPLES").alias("si", "s"))
    single = samples.filter(F.col("x.VALUES").isNull()).select(
        "file", "start", "xi", "si", F.lit(0).alias("vi"),
        F.col("x.VALUE").alias("vname"), F.col("x.UNIT").alias("unit"), F.col("s.VALUE").alias("v"), F.col("s.SECS").alias("secs"),
    )
    multi = samples.filter(F.col("x.VALUES").isNotNull()).select(
        "file", "start", "xi", "si", "x", "s", F.posexplode("x.VALUES").alias("vi", "vname")
    ).select(
        "file", "start", "xi", "si", "vi", "vname",
        F.try_element_at(F.col("x.UNITS"), F.col("vi") + 1).alias("unit"),
        F.try_element_at(F.col("s.VALUES"), F.col("vi") + 1).alias("v"),
        F.col("s.SECS").alias("secs"),
    )
    rows = single.unionByName(multi).select(
        "file",
        offset(F.col("start"), F.coalesce(F.col("secs"), F.lit(0.0))).alias("time"),
        F.concat(F.col("vname"), F.lit("."), F.coalesce(F.col("unit"), F.lit("NA"))).alias("series"),
        F.trim(F.col("v")).try_cast("double").alias("value"),
        F.struct("xi", "si", "vi").alias("_order"),
    )
    return rows.groupBy("file", "time", "series").agg(F.max_by("value", "_order").alias("value"))


def merge_xdata(samples: DataFrame, xdata: DataFrame) -> DataFrame:
    """Full outer merge of ride samples with their side series on ``(file, time)``.

    Side series become entries of ``extras`` (``<value>.<unit>`` keys holding
    the number as text); side-series times without a sample become rows of
    their own. Samples repeated at one time each keep the series values.
    """
    per_time = xdata.groupBy("file", "time").agg(
        F.map_from_entries(F.collect_list(F.struct("series", F.col("value").cast("string")))).alias("_x")
    )
    merged = samples.join(per_time, ["file", "time"], "full")
    extras = F.map_concat(
        F.coalesce(F.col("extras"), F.create_map().cast("map<string,string>")),
        F.coalesce(F.col("_x"), F.create_map().cast("map<string,string>")),
    )
    # Rows that only carry side series still hold the ride's header fields and tags.
    w = Window.partitionBy("file")
    header = F.first("extras", ignorenulls=True).over(w)
    return merged.withColumn(
        "extras",
        F.when(F.col("extras").isNull(), F.map_concat(F.coalesce(header, F.create_map().cast("map<string,string>")),
                                                      F.coalesce(F.col("_x"), F.create_map().cast("map<string,string>"))))
        .otherwise(extras),
    ).drop("_x")


def add_xdata_channels(samples: DataFrame, xdata: DataFrame) -> DataFrame:
    """``file, time, X_LON, Y_LAT, channels`` with side series as channels; their times without a sample become rows."""
    series = xdata.groupBy("file", "time").agg(F.map_from_entries(F.collect_list(F.struct("series", "value"))).alias("_x"))
    none = F.create_map().cast("map<string,double>")
    both = F.map_concat(F.coalesce("channels", none), F.coalesce("_x", none))
    return samples.join(series, ["file", "time"], "full").select("file", "time", "X_LON", "Y_LAT", both.alias("channels"))
