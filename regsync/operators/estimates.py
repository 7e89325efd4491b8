"""Approximate coverage statistics that stay cheap at any scale.

Distinct counts use HyperLogLog++ sketches, merged map-side, so a source with
billions of DOIs costs one small sketch per task.  Sources whose estimate is
small are recounted exactly: their exact count is cheap and a sketch's
relative error matters most there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsync.operators.selection import primary_files


def distinct_doi_estimates(
    pub_record: DataFrame, exact_up_to: int = 1000, relative_sd: float = 0.01
) -> DataFrame:
    """Per source (lower-cased, trimmed): record count and estimated distinct DOIs.

    With ``relative_sd`` 0.01 the estimate is within 5% of the truth far beyond
    five standard errors.  Every source whose estimate is below
    ``exact_up_to`` plus a safety margin is counted exactly instead, so any
    source with at most ``exact_up_to`` DOIs gets its exact number.
    """
    recs = pub_record.select(
        F.lower(F.trim("source")).alias("source"), F.lower(F.trim("doi")).alias("doi_key")
    )
    est = recs.groupBy("source").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("doi_key", relative_sd).alias("approx"),
    )
    margin = 1.0 + 10 * relative_sd
    small = est.where(F.col("approx") <= F.lit(exact_up_to * margin)).select("source")
    exact = (
        recs.where(F.col("doi_key").isNotNull())
        .join(small, "source", "left_semi")
        .select("source", "doi_key")
        .distinct()
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return est.join(small.withColumn("_small", F.lit(True)), "source", "left").join(exact, "source", "left").select(
        "source",
        "records",
        F.when(F.col("_small"), F.coalesce("exact", F.lit(0))).otherwise(F.col("approx")).cast("double").alias(
            "distinct_dois"
        ),
    )


def file_size_quantiles(record_file: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per lower-cased extension: file count and approximate median and 90th percentile size.

    ``percentile_approx`` keeps a bounded summary per task; its rank error is at
    most n / accuracy, well inside one percent of the group.
    """
    files = primary_files(record_file).where(F.col("size").isNotNull())
    return files.groupBy(F.lower("file_extension").alias("file_extension")).agg(
        F.count(F.lit(1)).alias("files"),
        F.percentile_approx("size", [0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "file_extension",
        "files",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
    )
