"""The static presence grid kept current while samples arrive as a stream of Parquet files.

Samples are read with ``readStream``; the file table and the ignore list are
static and joined per micro-batch. Bins are deduplicated with streaming
``dropDuplicates`` and counted with a streaming aggregation, both keeping
their state in the checkpoint, so a restart resumes without counting a bin
twice. There is no watermark on purpose: an upload may carry samples of any
age and every one of them counts, so state grows with the number of distinct
bins (which is what the grid stores anyway).

Each micro-batch writes the complete grid with ``foreachBatch``; the write
replaces the previous version, so replaying a batch after a failure writes
the same result again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waymark.functions.timebucket import STATIC_RESOLUTIONS
from waymark.operators import grid
from waymark.session import prepare, scratch_path
from waymark.sources.store import FILES, IGNORE, POINTS, table_path

BIN_KEYS = ["Resolution", "dataset", "X", "Y", "time", "Sport"]


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream over the Parquet files of a table folder, or over one table file in its folder."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def grid_stream(points_stream: DataFrame, files: DataFrame, ignore: DataFrame, resolutions=STATIC_RESOLUTIONS) -> DataFrame:
    """Streaming static grid (before layers) from a stream of samples."""
    gp = grid.grid_points(points_stream, files, ignore)
    bins = grid.binned_points(gp, resolutions).dropDuplicates(BIN_KEYS)
    return grid.static_grid(bins)


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, off the JVM heap) unless the session chose a provider.

    The deduplication state grows with the number of distinct bins, which
    the in-memory default holds on the heap.
    """
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if spark.conf.get(STATE_PROVIDER_KEY, default) == default:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def run_presence_stream(spark: SparkSession, points_path: str, files: DataFrame, ignore: DataFrame,
                        out_path: str, checkpoint: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Process every sample file that has arrived under ``points_path`` and return the layered grid.

    Each trigger takes up to ``max_files_per_trigger`` files, so a backlog is
    folded in a few large micro-batches rather than one per file (each
    micro-batch rewrites the complete grid).
    """
    use_rocksdb_state(spark)
    schema = spark.read.parquet(points_path).schema
    stream = file_stream(spark, points_path, schema, max_files_per_trigger)
    agg = grid_stream(stream, files, ignore)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    query = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    g = spark.read.parquet(out_path)
    return grid.grid_layers(g).select("layer", "Resolution", "X", "Y", "dataset", "N", "First_time", "Last_time")


def stream_presence_grid(spark: SparkSession, root: str, out_path: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """The static presence grid computed by a stream over the sample files of ``root``."""
    prepare(spark)
    files = spark.read.parquet(table_path(root, FILES))
    ignore = spark.read.parquet(table_path(root, IGNORE))
    return run_presence_stream(
        spark,
        table_path(root, POINTS),
        files,
        ignore,
        out_path or scratch_path(spark, "stream-grid"),
        checkpoint or scratch_path(spark, "stream-grid-ckpt"),
    )
