"""One full sync cycle: snapshot, outbox, delivery, folding replies, next ledger, summary.

Delivery runs in two waves because a new record's file can only be posted
once the registry has returned its id.  Replies are appended to the run's own
table after each wave, so a stopped cycle resumes without resending, while the
next cycle sends failed requests again.  A dry run writes the payload files and
stops before any request.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsync.config import SyncConfig
from regsync.operators.ledger_changes import apply_responses
from regsync.operators.outbox import Sender, deliver, outbox_requests_full, pending_requests
from regsync.operators.replies import MEDIA_STAGES, METADATA_STAGES, REPLY_COLUMNS, latest_replies, run_summary
from regsync.plans.run import RunContext
from regsync.session import materialise
from regsync.sources import sinks
from regsync.sources.loaders import file_reader, locate_media
from regsync.sources.tables import Tables

# The requests that each flow of a run sends.
STAGES_OF = {
    "new": ("new_metadata", "new_media"),
    "metadata": ("metadata_update",),
    "media": ("media_update",),
}
FLOWS = tuple(STAGES_OF)


@dataclass
class CycleResult:
    run_dir: str
    summary: DataFrame
    next_ledger: DataFrame | None
    replies: DataFrame


def _with_documents(requests: DataFrame, run: RunContext) -> DataFrame:
    """Attach each metadata request's document (new: lowest ordinal of the work; update: of the id)."""
    new_docs = (
        run.new_rows.groupBy("pub_id")
        .agg(F.min_by("document", "ordinal").alias("_new_doc"))
    )
    upd_docs = run.update_rows.groupBy("registry_id").agg(F.min_by("document", "ordinal").alias("_upd_doc"))
    return (
        requests.join(new_docs, "pub_id", "left")
        .join(upd_docs, "registry_id", "left")
        .withColumn(
            "document",
            F.when(F.col("stage") == "new_metadata", F.col("_new_doc")).when(
                F.col("stage") == "metadata_update", F.col("_upd_doc")
            ),
        )
        .drop("_new_doc", "_upd_doc")
    )


def _send_media(requests: DataFrame, t: Tables, store_dir: str, send: Sender, partitions: int) -> DataFrame:
    """Upload files with their works' titles; a request whose file the store lacks is never sent."""
    titled = requests.join(t.publication.select("pub_id", "title"), "pub_id", "left")
    return deliver(locate_media(titled, store_dir), send, partitions, file_reader())


def sync_cycle(
    spark: SparkSession,
    tables: Tables,
    cfg: SyncConfig,
    send: Sender,
    store_dir: str,
    flows: Collection[str] = FLOWS,
    partitions: int = 8,
    dry_run: bool = False,
    resumed: DataFrame | None = None,
    label: str = "sync_cycle",
) -> CycleResult:
    """Run the chosen flows against one snapshot, deliver, fold replies and write the next ledger.

    ``store_dir`` holds the files to upload.  ``resumed`` holds the replies
    that this same run had stored before it was stopped; replies of earlier
    runs don't belong there, as they would hold back retries.  ``cfg.pub_ids``
    narrows both update flows.
    """
    unknown = set(flows) - set(FLOWS)
    if unknown:
        raise ValueError(f"unknown flows {sorted(unknown)}; choose from {FLOWS}")
    run = RunContext.start(spark, tables, cfg, label)
    docs = sinks.payload_rows(run.new_rows, "NEW").unionByName(sinks.payload_rows(run.update_rows, "UPDATE"))
    kinds = [kind for flow, kind in (("new", "NEW"), ("metadata", "UPDATE")) if flow in flows]
    sinks.write_payload_rows(docs.where(F.col("kind").isin(kinds)), run.run_dir)
    known = tables.registry_response.where(F.lit(False)) if resumed is None else resumed
    known = known.select(*REPLY_COLUMNS)
    if dry_run:
        return CycleResult(run.run_dir, run_summary(latest_replies(known)), None, known)

    replies_path = f"{run.run_dir}/replies"
    known.write.parquet(replies_path)

    def stored() -> DataFrame:
        return spark.read.parquet(replies_path)

    stages = [stage for flow in flows for stage in STAGES_OF[flow]]
    outbox = run.write_outbox().where(F.col("stage").isin(stages))
    documents = pending_requests(outbox.where(F.col("stage").isin(*METADATA_STAGES)), stored())
    deliver(_with_documents(documents, run), send, partitions).write.mode("append").parquet(replies_path)

    # New records have registry ids only now, so their files come last.
    uploads = outbox_requests_full(run.new_rows, run.update_rows, run.media_rows, latest_replies(stored())).where(
        F.col("stage").isin(*MEDIA_STAGES) & F.col("stage").isin(stages)
    )
    uploads = materialise(pending_requests(uploads, stored()), f"{run.run_dir}/uploads")
    _send_media(uploads, tables, store_dir, send, partitions).write.mode("append").parquet(replies_path)

    latest = latest_replies(stored())
    next_ledger = run.write_next_ledger(
        apply_responses(tables.ledger, latest, run.new_rows, run.update_rows, run.media_rows, cfg)
    )
    return CycleResult(run.run_dir, run_summary(latest), next_ledger, stored())
