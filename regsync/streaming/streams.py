"""Continuous jobs on Structured Streaming.

Each job keeps per-key state with a streaming aggregation (a max over a
struct, so late rows simply lose or win by value and redelivered rows change
nothing), emits the updated keys of every micro-batch with ``foreachBatch``,
and writes them to ``<state_dir>/updates/batch=<id>``.  A replayed batch
overwrites its own folder, and offsets plus aggregation state live in the
query's checkpoint, so a restart after a stop neither loses nor
double-applies a row.  No watermark is set: a reply may arrive arbitrarily
late and must still count, so state is kept for every key (use the RocksDB
state store provider for large key counts).

``run_to_end`` drives a query with ``availableNow`` and returns when all
input present at start has been processed; the same query runs continuously
with a processing-time trigger.  Started again with the same ``state_dir``, a
job goes on after the last file it finished.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regsync.config import SyncConfig
from regsync.functions.columns import lit_timestamp, utc_time
from regsync.operators.matching import match_submissions, updatable
from regsync.operators.replies import REPLY_COLUMNS
from regsync.operators.selection import repository_records
from regsync.session import materialise
from regsync.sources.schemas import ALL_SCHEMAS
from regsync.functions.columns import truncate_to_millis


#: Input of one batch, so that a long backlog is worked off in batches that a cluster can hold.
BATCH_BYTES = 64 << 30


def table_stream(spark: SparkSession, table_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream the Parquet files of one table: ``<name>.parquet``, a file or a folder of files."""
    # A stream takes a plain path for a folder; a pattern, here of one name only, may match either.
    return (
        spark.readStream.schema(ALL_SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(f"{table_dir.rstrip('/')}/{name}.parque[t]")
    )


def run_to_end(
    aggregated: DataFrame,
    state_dir: str,
    on_batch: Callable[[DataFrame, int], DataFrame] | None = None,
) -> str:
    """Run an update-mode aggregation over all available input; return the updates folder."""
    updates = f"{state_dir}/updates"

    def write(batch: DataFrame, batch_id: int) -> None:
        out = on_batch(batch, batch_id) if on_batch else batch
        out.write.mode("overwrite").parquet(f"{updates}/batch={batch_id}")

    query = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return updates


def _read_updates(spark: SparkSession, updates: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(updates)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema + ", batch int")
        raise


# ---------------------------------------------------------------- replies


def latest_reply_stream(replies: DataFrame) -> DataFrame:
    """Streaming latest reply per request key."""
    rest = [c for c in REPLY_COLUMNS if c not in ("request_key", "received_at")]
    return replies.groupBy("request_key").agg(F.max(F.struct("received_at", *rest)).alias("r")).select(
        "request_key", *[F.col(f"r.{c}").alias(c) for c in rest], F.col("r.received_at").alias("received_at")
    )


def stream_latest_replies(spark: SparkSession, table_dir: str, state_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Consume the reply table as a stream; return the latest reply per key seen so far."""
    updates = run_to_end(latest_reply_stream(table_stream(spark, table_dir, "registry_response", batch_bytes)), state_dir)
    rows = _read_updates(
        spark,
        updates,
        "request_key string, stage string, pub_id bigint, registry_id bigint, status int, body string, "
        "received_at timestamp_ntz",
    )
    from regsync.operators.replies import latest_replies

    return latest_replies(rows.select(*REPLY_COLUMNS))


# ---------------------------------------------------------------- catalog changes


def latest_record_stream(records: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Streaming latest repository record per work (created since the cutoff)."""
    cutoff = lit_timestamp(dt.datetime.combine(cfg.lookback_cutoff, dt.time()))
    cands = repository_records(records, cfg).where(F.col("created_when") >= cutoff)
    return cands.groupBy("pub_id").agg(
        F.max(F.struct("record_id", "doi", "repo_id", "modified_when")).alias("r")
    ).select("pub_id", "r.record_id", "r.doi", "r.repo_id", "r.modified_when")


def changes_for(latest: DataFrame, ledger: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Change rows (registry_id, record_id, times) of the given latest records."""
    pairs = match_submissions(latest.select("record_id", "pub_id", "doi", "repo_id"), updatable(ledger, cfg))
    led = updatable(ledger, cfg).select("registry_id", F.col("modified_when").alias("ledger_modified_when"))
    return (
        pairs.select("pub_id", "record_id", "registry_id")
        .join(latest.select("record_id", truncate_to_millis("modified_when").alias("record_modified_when")), "record_id")
        .join(led, "registry_id")
        .where(F.col("record_modified_when") > F.col("ledger_modified_when"))
        .select("pub_id", "registry_id", "record_id", "record_modified_when", "ledger_modified_when")
        .distinct()
    )


def stream_catalog_changes(
    spark: SparkSession, table_dir: str, ledger: DataFrame, cfg: SyncConfig, state_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Watch records as a stream; the change rows of each work's current latest record."""
    ledger = materialise(ledger)

    def emit(batch: DataFrame, batch_id: int) -> DataFrame:
        latest = batch.select("pub_id", "record_id", "doi", "repo_id", "modified_when")
        changes = changes_for(latest, ledger, cfg)
        heads = latest.select("pub_id", "record_id", F.lit(None).cast("bigint").alias("registry_id"),
                              F.lit(None).cast("timestamp_ntz").alias("record_modified_when"),
                              F.lit(None).cast("timestamp_ntz").alias("ledger_modified_when"),
                              F.lit(True).alias("is_head"))
        return heads.unionByName(changes.withColumn("is_head", F.lit(False)))

    updates = run_to_end(
        latest_record_stream(table_stream(spark, table_dir, "pub_record", batch_bytes), cfg), state_dir, emit
    )
    rows = _read_updates(
        spark,
        updates,
        "pub_id bigint, record_id bigint, registry_id bigint, record_modified_when timestamp_ntz, "
        "ledger_modified_when timestamp_ntz, is_head boolean",
    )
    heads = rows.where("is_head").groupBy("pub_id").agg(F.max("record_id").alias("record_id"))
    return (
        rows.where(~F.col("is_head"))
        .join(heads, ["pub_id", "record_id"], "left_semi")
        .select("registry_id", "record_id", "record_modified_when", "ledger_modified_when")
        .distinct()
    )


# ---------------------------------------------------------------- comments


def comment_state_stream(comments: DataFrame) -> DataFrame:
    """Streaming last comment per record: highest seq, then later date text, then greater state."""
    return comments.groupBy("registry_id").agg(F.max(F.struct("seq", "date_added", "state")).alias("c")).select(
        "registry_id", F.col("c.seq").alias("last_seq"), F.col("c.date_added").alias("date_added"),
        F.col("c.state").alias("last_state"),
    )


def stream_comment_issues(spark: SparkSession, table_dir: str, state_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Per registry record: its last comment seq and state, and whether an issue is open."""
    updates = run_to_end(comment_state_stream(table_stream(spark, table_dir, "registry_comment", batch_bytes)), state_dir)
    rows = _read_updates(spark, updates, "registry_id bigint, last_seq int, date_added string, last_state string")
    last = rows.groupBy("registry_id").agg(F.max(F.struct("last_seq", "date_added", "last_state")).alias("c"))
    return last.select(
        "registry_id",
        F.col("c.last_seq").alias("last_seq"),
        F.col("c.last_state").alias("last_state"),
        F.coalesce(F.col("c.last_state") == "O", F.lit(False)).alias("open"),
    )


# ---------------------------------------------------------------- overdue issues


def issue_stream(comments: DataFrame) -> DataFrame:
    """Streaming openings and closings of each record, copies once."""
    event = F.struct(utc_time("date_added").alias("at"), "seq", (F.col("state") == "C").alias("closes"))
    return comments.where(F.col("state").isin("O", "C")).groupBy("registry_id").agg(F.collect_set(event).alias("events"))


def issues_with_closing(events: DataFrame) -> DataFrame:
    """Each opened issue with the time of the record's next closing comment, NULL while there is none."""
    rows = events.select("registry_id", F.explode("events").alias("e")).select("registry_id", "e.*")
    # From the last comment back, the closing passed last is the next one in time.
    later = Window.partitionBy("registry_id").orderBy(F.desc("at"), F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    closing = F.last(F.when(F.col("closes"), F.col("at")), ignorenulls=True).over(later)
    return rows.withColumn("closed_at", closing).where("not closes").select(
        "registry_id", "seq", F.col("at").alias("opened_at"), "closed_at"
    )


def stream_overdue_issues(
    spark: SparkSession, table_dir: str, state_dir: str, as_of: dt.datetime, days: int, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Issues due before ``as_of`` that weren't closed within ``days`` times 24 hours.

    The stream keeps every issue with its closing.  Whether an alarm is due is
    asked of that table, so an issue becomes overdue as time passes even when
    its record gets no more comments, and a closing that arrives late takes its
    alarm back.  State grows with the comments of a record that open or close
    issues.  Comments whose time can't be read are left out.
    """
    updates = run_to_end(
        issue_stream(table_stream(spark, table_dir, "registry_comment", batch_bytes)),
        state_dir,
        lambda batch, _: issues_with_closing(batch),
    )
    rows = _read_updates(spark, updates, "registry_id bigint, seq int, opened_at timestamp_ntz, closed_at timestamp_ntz")
    # Each batch repeats all issues of the records it touches, so an issue's last version counts.
    latest = rows.groupBy("registry_id", "seq", "opened_at").agg(F.max_by("closed_at", "batch").alias("closed_at"))
    due = latest.withColumn("due_at", F.col("opened_at") + F.expr(f"interval {24 * days} hours"))
    in_time = F.coalesce(F.col("closed_at") <= F.col("due_at"), F.lit(False))
    return due.where((F.col("due_at") < lit_timestamp(as_of)) & ~in_time).select(
        "registry_id", "seq", "opened_at", "due_at", "closed_at"
    )
