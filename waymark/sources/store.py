"""Lazy scans of the store's Parquet tables and control tables.

A store is a folder holding one Parquet table per name (a single file or a
folder of part files, optionally partitioned). Scans are lazy, so column
pruning and filter push-down reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Table names the jobs read.
FILES = "track_files"
POINTS = "track_points"
LANDING = "landing_files"
HISTORY = "location_history"
IGNORE = "ignore_points"
FLAGGED = "flagged_cells"
WAYPOINTS = "waypoints"
FAILED = "failed_files"
DROP_LIST = "drop_list"
MONITORING_HR = "monitoring_hr"
MONITORING_RR = "monitoring_rr"
OWNERS = "file_owners"
LISTING = "store_listing"
SENSOR_UPLOADS = "sensor_uploads"

# Dataset labels.
GPX_REPO = "GPX repo"
GARMIN_ORIGINAL = "Garmin Original"
GC_IMPORTS = "GoldenCheetah imports"
GC_ACTIVITIES = "GoldenCheetah activities"
HISTORY_DATASET = "Google location history"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, merge_schema: bool = False) -> DataFrame:
    """Lazy scan of one store table; ``merge_schema`` unifies columns added by later appends."""
    reader = spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(table_path(root, name))


class Store:
    """The tables of one store folder, scanned on demand."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str, merge_schema: bool = False) -> DataFrame:
        return read_table(self.spark, self.root, name, merge_schema)

    @property
    def files(self) -> DataFrame:
        return self.table(FILES, merge_schema=True)

    @property
    def points(self) -> DataFrame:
        return self.table(POINTS, merge_schema=True)

    @property
    def landing(self) -> DataFrame:
        return self.table(LANDING)

    @property
    def history(self) -> DataFrame:
        return self.table(HISTORY)

    @property
    def ignore(self) -> DataFrame:
        return self.table(IGNORE)

    @property
    def flagged(self) -> DataFrame:
        return self.table(FLAGGED)

    @property
    def waypoints(self) -> DataFrame:
        return self.table(WAYPOINTS)

    @property
    def failed(self) -> DataFrame:
        return self.table(FAILED)

    @property
    def drop_list(self) -> DataFrame:
        return self.table(DROP_LIST)

    @property
    def owners(self) -> DataFrame:
        return self.table(OWNERS)

    @property
    def listing(self) -> DataFrame:
        return self.table(LISTING)

    @property
    def sensor_uploads(self) -> DataFrame:
        return self.table(SENSOR_UPLOADS)


def read_control_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A control table (failure ledger, drop list, ignore list, waypoints, flagged cells).

    ``.csv`` files are read as ``;``-separated text with a header; anything
    else as Parquet. A ledger, drop list or ignore list that does not exist
    yet reads as an empty table of ``schema``.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.createDataFrame([], schema)
    if path.lower().endswith(".csv"):
        return spark.read.schema(schema).option("header", "true").option("sep", ";").csv(path)
    return spark.read.parquet(path)
