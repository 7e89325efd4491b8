"""Global ordinals and capped batches without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead rows are range-partitioned on the sort key, numbered inside their
partition, and shifted by the row counts of all earlier partitions.  Only one
count per partition ever reaches a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regsync.session import materialise


def with_global_ordinal(df: DataFrame, order_by: Sequence[str | Column], name: str = "ordinal") -> DataFrame:
    """Add ``name``: 0-based position of each row in the total order ``order_by``.

    The order must be total over the rows (ties get an arbitrary but distinct
    position).  Range partitioning puts equal keys in one partition and keeps
    partitions in key order, so partition offsets are running sums of counts.
    The partitioned rows are written once: partitioning again, for the counts,
    would draw other boundaries.  Number rows before wide columns are joined.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = materialise(df.repartitionByRange(parts, *cols).withColumn("_part", F.spark_partition_id()))
    in_part = ranged.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_part").orderBy(*cols)) - 1
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias(
            "_offset"
        ),
    )
    return (
        in_part.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos")).cast("int"))
        .drop("_part", "_pos", "_offset")
    )


def capped_batch(rows: DataFrame, kind: str, cfg) -> DataFrame:
    """The batch actually sent from a flow's rows (which carry ``ordinal``).

    Normally the first ``batch_size`` rows.  With ``cfg.compat`` the older
    offset behaviour is kept: past the limit it drops the first ``batch_size`` rows
    and sends the rest.  The row count joins in as a one-row frame, so no
    action runs on the driver.
    """
    size = F.lit(cfg.batch_size)
    if cfg.batch_size is None:
        picked, position = rows, F.col("ordinal")
    elif cfg.compat:
        total = rows.agg(F.count(F.lit(1)).alias("_total"))
        over = F.col("_total") > size
        picked = rows.crossJoin(F.broadcast(total)).where(~over | (F.col("ordinal") >= size))
        position = F.when(over, F.col("ordinal") - size).otherwise(F.col("ordinal"))
    else:
        picked = rows.where(F.col("ordinal") < size)
        position = F.col("ordinal")
    return picked.select(
        F.lit(kind).alias("kind"),
        position.cast("int").alias("position"),
        "pub_id",
        F.col("registry_id").cast("bigint").alias("registry_id"),
        "record_id",
        "filename",
        "file_size",
    )
