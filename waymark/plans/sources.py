"""Reader and normalisation jobs over the landing area.

``parsed_uploads`` is the one place where every format meets: GPX, FIT and
ride JSON rows (ride side series and overrides merged in) with a shared core
of columns and the dynamic ride fields in ``extras``. The normalisation jobs
work on that union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.operators import normalize
from waymark.operators.catalog import dataset_of
from waymark.session import prepare, stage
from waymark.sources import fit, landing, ride, xmltracks
from waymark.sources.store import GC_ACTIVITIES, Store

CORE_COLUMNS = ["file", "seq", "time", "X_LON", "Y_LAT", "ALT", "HR", "CAD", "TEMP", "source",
                "Name", "Sport", "SubSport", "Device", "extras"]
# Channels that have a column of their own in that layout.
CORE_CHANNELS = ["ALT", "HR", "CAD", "TEMP"]
UPLOADS_PER_TASK = 100


def _landing(spark: SparkSession, root: str) -> DataFrame:
    return Store(prepare(spark), root).landing


def ride_payloads(uploads: DataFrame, unpacked: DataFrame | None = None) -> DataFrame:
    """JSON payloads under a training-log activities path."""
    return landing.payloads(uploads, "json", unpacked).filter(dataset_of("file") == GC_ACTIVITIES)


def unpacked_once(uploads: DataFrame) -> DataFrame:
    """The readable payloads of ``uploads``, unpacked in one pass and staged for the readers that share them.

    Uploads are dealt to tasks by their number: they are small, but take long to parse.
    """
    tasks = uploads.count() // UPLOADS_PER_TASK + 1
    u = landing.unpack(uploads.repartition(tasks, "path")).filter((F.col("status") == "ok") & F.col("filetype").isin("gpx", "fit", "json"))
    return stage(uploads.sparkSession, u, "payloads")


def unpack_archives(spark: SparkSession, root: str) -> DataFrame:
    """Each upload resolved to its inner payload: name, type, status and content hash."""
    return landing.unpack_archives(_landing(spark, root))


def read_gpx(spark: SparkSession, root: str) -> DataFrame:
    """GPX track points of every upload that unpacks to GPX."""
    return xmltracks.read_gpx(landing.payloads(_landing(spark, root), "gpx"))


def read_tcx(spark: SparkSession, root: str) -> DataFrame:
    """TCX trackpoints of every upload that unpacks to TCX."""
    return xmltracks.read_tcx(landing.payloads(_landing(spark, root), "tcx"))


def read_fit(spark: SparkSession, root: str) -> DataFrame:
    """FIT record messages of every upload that unpacks to FIT."""
    return fit.read_fit(landing.payloads(_landing(spark, root), "fit"))


def read_ride_json(spark: SparkSession, root: str) -> DataFrame:
    """Samples of accepted ride JSON uploads with header fields and tags in ``extras``."""
    return ride.read_ride_json(ride_payloads(_landing(spark, root)))


def ride_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Hand-edited ride metrics as ``OVRD_`` fields."""
    return ride.ride_overrides(ride_payloads(_landing(spark, root)))


def ride_xdata(spark: SparkSession, root: str) -> DataFrame:
    """Ride side series as named values per time."""
    return ride.ride_xdata(ride_payloads(_landing(spark, root)))


def reader_rows(uploads: DataFrame) -> DataFrame:
    """GPX, FIT and ride JSON rows in one frame (readers as they are; side series not merged)."""
    u = unpacked_once(uploads)
    g = xmltracks.gpx_points(landing.payloads(uploads, "gpx", u))
    f = fit.fit_samples(landing.payloads(uploads, "fit", u))
    r = ride.ride_samples(ride_payloads(uploads, u))
    return g.unionByName(f, allowMissingColumns=True).unionByName(r, allowMissingColumns=True).drop("channels")


def parsed_uploads(uploads: DataFrame) -> DataFrame:
    """All samples of the uploads in the core layout; ``extras`` holds all other channels, side series and overrides."""
    u = unpacked_once(uploads)
    payloads = ride_payloads(uploads, u)
    samples = ride.ride_samples(payloads)
    merged = ride.merge_xdata(samples, ride.ride_xdata(payloads))
    ovr = ride.ride_overrides(payloads).groupBy("file").agg(
        F.map_from_entries(F.collect_list(F.struct("field", F.col("value").cast("string")))).alias("_o")
    )
    rides = merged.join(ovr, "file", "left").withColumn(
        "extras", F.map_concat("extras", F.coalesce("_o", F.create_map().cast("map<string,string>")))
    ).drop("_o")
    g = xmltracks.gpx_points(landing.payloads(uploads, "gpx", u))
    f = fit.fit_samples(landing.payloads(uploads, "fit", u))
    out = g.unionByName(f, allowMissingColumns=True).unionByName(rides, allowMissingColumns=True)
    out = out.withColumns({c: F.coalesce(F.col(c), F.col("channels")[c]) for c in CORE_CHANNELS})
    none = F.create_map().cast("map<string,string>")
    more = F.map_filter(F.coalesce("channels", none.cast("map<string,double>")), lambda k, v: v.isNotNull() & ~k.isin(*CORE_CHANNELS))
    other = F.map_filter(F.coalesce("extras", none), lambda k, v: ~F.array_contains(F.map_keys(more), k))
    out = out.withColumn("extras", F.map_concat(other, more.cast("map<string,string>")))
    return out.select(*[F.col(c) if c in out.columns else F.lit(None).alias(c) for c in CORE_COLUMNS])


def channel_rows(uploads: DataFrame) -> DataFrame:
    """``file, time, X_LON, Y_LAT, channels`` of every sample; files with an untimed sample give none."""
    u = unpacked_once(uploads)
    rides = ride_payloads(uploads, u)
    r = ride.add_xdata_channels(ride.ride_samples(rides), ride.ride_xdata(rides))
    g = xmltracks.gpx_points(landing.payloads(uploads, "gpx", u)).select(*r.columns)
    f = fit.fit_samples(landing.payloads(uploads, "fit", u)).select(*r.columns)
    kept, _ = normalize.drop_untimed_files(stage(uploads.sparkSession, g.union(f).union(r), "channels"))
    return kept.withColumn("channels", normalize.named_channels(F.col("channels")))


def ingest_sensor_channels(spark: SparkSession, root: str) -> DataFrame:
    """Every sample of the sensor uploads with all its channels."""
    return channel_rows(Store(prepare(spark), root).sensor_uploads)


def drop_untimed_files(spark: SparkSession, root: str) -> DataFrame:
    """Files removed from the parsed batch because a sample has no time, with their row counts."""
    _, dropped = normalize.drop_untimed_files(reader_rows(_landing(spark, root)))
    return dropped


def infer_numeric(spark: SparkSession, root: str, mode: str = "all") -> DataFrame:
    """Per dynamic ride field: values, numeric values and whether it becomes a numeric column."""
    return normalize.infer_numeric(ride.read_ride_json(ride_payloads(_landing(spark, root))), mode)


def raw_field_names(uploads: DataFrame) -> DataFrame:
    """Distinct raw dynamic names: ride extras keys, override fields and side-series names."""
    payloads = ride_payloads(uploads)
    keys = ride.read_ride_json(payloads).select(F.explode(F.map_keys("extras")).alias("name"))
    ovr = ride.ride_overrides(payloads).select(F.col("field").alias("name"))
    xd = ride.ride_xdata(payloads).select(F.col("series").alias("name"))
    return keys.unionByName(ovr).unionByName(xd).distinct()


def normalize_names(spark: SparkSession, root: str) -> DataFrame:
    """Stored column name and status for every raw dynamic field name."""
    return normalize.normalize_names(raw_field_names(_landing(spark, root)))


def batch_table(uploads: DataFrame) -> DataFrame:
    """Reader rows of accepted files (untimed files removed) with extras widened to columns."""
    rows = reader_rows(uploads)
    kept, _ = normalize.drop_untimed_files(rows)
    # Names, numeric inference, widening and pruning each read the parsed rows; parse them once.
    kept = stage(uploads.sparkSession, kept, "parsed")
    names = normalize.normalize_names(kept.select(F.explode(F.map_keys("extras")).alias("name")))
    numeric = normalize.infer_numeric(kept)
    return normalize.widen_extras(kept.drop("seq"), names, numeric)


def prune_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns a parsed batch drops: listed device noise fields and columns with no value."""
    _, dropped = normalize.prune_columns(batch_table(_landing(spark, root)))
    return dropped


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every parsed upload in one table: readers unioned by name, dynamic fields widened, noise pruned."""
    uploads = _landing(spark, root)
    rows = parsed_uploads(uploads)
    kept, _ = normalize.drop_untimed_files(rows)
    kept = stage(spark, kept, "parsed")
    names = normalize.normalize_names(kept.select(F.explode(F.map_keys("extras")).alias("name")))
    wide = normalize.widen_extras(kept, names, normalize.infer_numeric(kept))
    pruned, _ = normalize.prune_columns(wide)
    return pruned
