"""What the next run has to send once the last run's replies are in the ledger."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsync.config import SyncConfig
from regsync.functions.columns import url_basename
from regsync.operators.outbox import media_update_requests, outbox_requests
from regsync.operators.replies import MEDIA_STAGES, replies_with_success
from regsync.plans.run import RunContext
from regsync.session import materialise
from regsync.sources.tables import Tables


def following_run(last: RunContext) -> RunContext:
    """The uncapped run that starts from the ledger which the last run's replies lead to."""
    ledger = last.write_next_ledger(last.next_ledger(last.tables.ledger)).withColumn("md5", F.lit(None).cast("string"))
    return RunContext.start(
        last.spark, last.tables.with_(ledger=ledger), replace(last.cfg, batch_size=None), "next_run", lists=False
    )


def failed_targets(latest: DataFrame) -> DataFrame:
    """Stage and target of each request that failed; a new file is updated from then on."""
    stage = F.when(F.col("stage").isin(*MEDIA_STAGES), F.lit("media_update")).otherwise(F.col("stage"))
    target = F.when(F.col("stage") == "new_metadata", F.col("pub_id")).otherwise(F.col("registry_id"))
    failed = replies_with_success(latest).where(~F.col("success"))
    return failed.select(stage.alias("stage"), target.alias("_target"), F.lit(True).alias("_failed")).distinct()


def next_run_requests(spark: SparkSession, tables: Tables, cfg: SyncConfig) -> DataFrame:
    """The next run's first requests, uncapped; ``retried`` marks those that failed last time.

    The next ledger decides what is sent: an accepted request comes back only
    if the catalog still differs from it, and a failed one comes back by itself.
    """
    last = RunContext.start(spark, tables, cfg, "last_run", lists=False)
    following = following_run(last)
    no_replies = last.latest.where(F.lit(False))
    requests = outbox_requests(following.new_rows, following.update_rows, following.media_rows, no_replies)
    target = F.when(F.col("stage") == "new_metadata", F.col("pub_id")).otherwise(F.col("registry_id"))
    return (
        requests.withColumn("_target", target)
        .join(failed_targets(last.latest), ["stage", "_target"], "left")
        .select(
            "stage", "pub_id", "registry_id", "method", "path", F.col("_failed").isNotNull().alias("retried")
        )
    )


def newest_downloads(urls: DataFrame, downloads: DataFrame) -> DataFrame:
    """The content last downloaded without an error from each wanted ``file_url``.

    Which download that is gets settled on ids alone, so only the chosen
    files' bytes are moved.
    """
    fetched = downloads.where((F.col("status") == 200) & F.col("content").isNotNull())
    chosen = (
        fetched.select("file_url", "download_id")
        .join(urls.select("file_url").distinct(), "file_url", "left_semi")
        .groupBy("file_url")
        .agg(F.max("download_id").alias("download_id"))
    )
    return fetched.join(chosen, ["file_url", "download_id"], "left_semi").select("file_url", "content")


def media_uploads(spark: SparkSession, tables: Tables, downloads: DataFrame, cfg: SyncConfig) -> DataFrame:
    """The next run's file uploads, each with its title and the file's bytes.

    ``downloads`` holds what was fetched from the repository (``download_id``,
    ``file_url``, ``status``, ``content``).  A file that was never fetched whole
    is ``missing``, and its request must wait: an error page is never sent.
    """
    last = RunContext.start(spark, tables, cfg, "last_run", lists=False)
    failed = failed_targets(last.latest).select("stage", F.col("_target").alias("registry_id"), "_failed")
    requests = media_update_requests(following_run(last).media_rows)
    uploads = materialise(requests.join(failed, ["stage", "registry_id"], "left"))
    return uploads.join(newest_downloads(uploads, downloads), "file_url", "left").select(
        "registry_id",
        "pub_id",
        "method",
        "path",
        "title",
        url_basename("file_url").alias("upload_name"),
        "content",
        F.col("content").isNull().alias("missing"),
        F.col("_failed").isNotNull().alias("retried"),
    )
