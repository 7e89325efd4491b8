"""Where a run keeps what it writes.

Every written artefact (snapshots, outboxes, payload files, new ledger
versions, stream checkpoints) goes below the cluster's shared checkpoint
folder, read from the session's ``spark.checkpoint.dir``.  Only when that is
unset, as on a laptop, is a private folder created and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, creating one only when unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    local = tempfile.mkdtemp(prefix="regsync-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure DataFrame.checkpoint() has a target, returning the folder."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's outputs below the shared folder."""
    return f"{shared_dir(spark)}/regsync/{label}/{uuid.uuid4().hex}"


def materialise(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a frame that several steps reuse and return it read back.

    Unlike an eager ``checkpoint()``, which computes the plan once to count and
    again to save, this computes it once.  The written copy lives in the
    shared folder, so it survives lost executors, and its file sizes give
    adaptive execution real statistics for the joins that follow.  Zstandard
    keeps it small, as such copies take up most of a run's disk.
    """
    spark = df.sparkSession
    path = folder or new_run_dir(spark, "materialised")
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
