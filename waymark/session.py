"""Session helpers shared by every job.

All instants in the store are UTC, so every job pins the session time zone to
UTC before it builds a plan. Which side of a join is broadcast is left to
Spark, which decides by size.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Tasks keep their size when the tables grow, and only their number rises. Samples become many rows each (one per grid
# resolution or column) within a task, so a task takes fewer bytes than Spark's defaults allow.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "2000",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on: UTC instants, adaptive execution and tasks of a steady size."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    for key, value in TASK_SIZES.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach; that
    it is unset is an error there. A local session gets a fresh folder under the
    system temp area, which is recorded so later calls agree.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        import tempfile

        root = tempfile.mkdtemp(prefix="waymark-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique path under the checkpoint root for an intermediate table."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex}")


def stage(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a new Parquet table under the checkpoint folder and read it back.

    Used where several later steps read one expensive intermediate (it is
    computed once) and to cut lineage before a step replaces its own input.
    """
    path = scratch_path(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
