"""Folding registry replies into the ledger as set operations.

Plain Parquet tables support neither MERGE nor UPDATE, and the live ledger
must never be overwritten while it is read, so the result is a new ledger
version: the old rows with changes joined in by registry_id, plus inserts.
Every change is keyed by registry_id and carries the values to write, so
applying the same replies twice gives the same ledger.

The change tables are small (one row per reply); adaptive execution
broadcasts them at run time when their measured size allows, and falls back
to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsync.config import SyncConfig
from regsync.functions.columns import ark_from_repo_id, placeholder_to_null
from regsync.operators.outbox import first_rows_by
from regsync.operators.replies import parse_media_replies, parse_metadata_replies, route_media_outcomes

NEXT_LEDGER_COLUMNS = (
    "id",
    "registry_id",
    "pub_id",
    "doi",
    "ark",
    "repo_id",
    "modified_when",
    "filename",
    "size",
    "media_response_code",
    "media_id",
    "media_file_id",
    "media_deleted",
    "date_stamp",
    "report_number",
    "registry_doi",
)


def ledger_inserts(latest: DataFrame, new_rows: DataFrame, ledger: DataFrame, cfg: SyncConfig) -> DataFrame:
    """New ledger rows for accepted new records whose registry id no ledger row holds."""
    accepted = (
        parse_metadata_replies(latest)
        .where((F.col("stage") == "new_metadata") & F.col("success") & F.col("body_registry_id").isNotNull())
        .select("pub_id", F.col("body_registry_id").alias("registry_id"))
        .join(ledger.select("registry_id"), "registry_id", "left_anti")
    )
    first = first_rows_by(
        new_rows,
        "pub_id",
        ["ordinal"],
        ["doi", "ark", "repo_id", "report_number", "record_modified_when"],
    )
    return accepted.join(first, "pub_id", "left").select(
        "registry_id",
        "pub_id",
        placeholder_to_null("doi").alias("doi"),
        placeholder_to_null("ark").alias("ark"),
        placeholder_to_null("repo_id").alias("repo_id"),
        placeholder_to_null("report_number").alias("report_number"),
        F.col("record_modified_when").alias("modified_when"),
        F.lit(cfg.as_of_date).alias("date_stamp"),
    )


def metadata_refresh_values(latest: DataFrame, update_rows: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Per accepted metadata update, the values to write (lowest-ordinal update row)."""
    accepted = (
        parse_metadata_replies(latest)
        .where((F.col("stage") == "metadata_update") & F.col("success"))
        .select("registry_id")
        .distinct()
    )
    first = first_rows_by(
        update_rows,
        "registry_id",
        ["ordinal"],
        ["pub_id", "doi", "repo_id", "report_number", "record_modified_when"],
    )
    return accepted.join(first, "registry_id").select(
        "registry_id",
        F.col("pub_id").alias("new_pub_id"),
        placeholder_to_null(ark_from_repo_id("repo_id", cfg.ark_prefix)).alias("new_ark"),
        placeholder_to_null("doi").alias("new_doi"),
        placeholder_to_null("report_number").alias("new_report_number"),
        placeholder_to_null("repo_id").alias("new_repo_id"),
        F.col("record_modified_when").alias("new_modified_when"),
    )


def ledger_metadata_refresh(
    latest: DataFrame, update_rows: DataFrame, ledger: DataFrame, cfg: SyncConfig
) -> DataFrame:
    """One row per ledger id whose registry accepted a metadata update, with the new values."""
    vals = metadata_refresh_values(latest, update_rows, cfg)
    return ledger.select("id", "registry_id").join(vals, "registry_id").select(
        "id",
        "registry_id",
        F.col("new_pub_id").alias("pub_id"),
        F.col("new_doi").alias("doi"),
        F.col("new_ark").alias("ark"),
        F.col("new_repo_id").alias("repo_id"),
        F.col("new_report_number").alias("report_number"),
        F.col("new_modified_when").alias("modified_when"),
    )


def media_refresh_values(
    latest: DataFrame, new_rows: DataFrame | None, media_rows: DataFrame
) -> DataFrame:
    """Per registry id, media fields to write after a reply routed 'refresh'.

    Failures refresh too: their NULL ids erase the stored ones, so the next run
    posts the file again.  With both a new-media and a media-update reply for
    one registry id, the update (the later stage) wins.  ``file_known`` is true
    where the request, and so its file's name and size, is known.
    """
    parsed = parse_media_replies(latest)
    routed = route_media_outcomes(parsed).where(F.col("action") == "refresh").select("request_key")
    refresh = parsed.join(routed, "request_key")
    known = F.lit(True).alias("file_known")
    update_files = first_rows_by(media_rows, "registry_id", ["filename", "file_size", "pub_id"], ["filename", "file_size"])
    fields = ["code", "media_id", "media_file_id", "filename", "file_size", "file_known"]
    upd = (
        refresh.where(F.col("stage") == "media_update")
        .join(update_files.select("*", known), "registry_id", "left")
        .select("registry_id", "pub_id", *fields, F.lit(2).alias("_rank"))
    )
    parts = [upd]
    if new_rows is not None:
        new_files = first_rows_by(new_rows, "pub_id", ["ordinal"], ["filename", "file_size"])
        parts.append(
            refresh.where(F.col("stage") == "new_media")
            .join(new_files.select("*", known), "pub_id", "left")
            .select("registry_id", "pub_id", *fields, F.lit(1).alias("_rank"))
        )
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p)
    return (
        allv.where(F.col("registry_id").isNotNull())
        .groupBy("registry_id")
        .agg(F.max(F.struct("_rank", "pub_id", *fields)).alias("_m"))
        .select("registry_id", *[F.col(f"_m.{f}").alias(f) for f in fields])
    )


def ledger_media_refresh(
    latest: DataFrame, media_rows: DataFrame, ledger: DataFrame
) -> DataFrame:
    """One row per ledger id after a media-update reply routed 'refresh', failures included."""
    vals = media_refresh_values(latest.where(F.col("stage") == "media_update"), None, media_rows)
    return ledger.select("id", "registry_id").join(vals, "registry_id").select(
        "id",
        "registry_id",
        F.col("code").alias("media_response_code"),
        "media_id",
        "media_file_id",
        placeholder_to_null("filename").alias("filename"),
        F.col("file_size").alias("size"),
    )


def deletion_registry_ids(latest: DataFrame) -> DataFrame:
    """Registry ids whose media-update reply says the media is gone (JSON 404)."""
    routed = route_media_outcomes(parse_media_replies(latest))
    return routed.where(F.col("action") == "mark_deleted").select("registry_id").distinct()


def ledger_deletion_marks(latest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger ids to flag as deleted; nothing else changes."""
    return ledger.select("id", "registry_id").join(deletion_registry_ids(latest), "registry_id").select(
        "id", "registry_id", F.lit(True).alias("media_deleted")
    )


def apply_responses(
    ledger: DataFrame,
    latest: DataFrame,
    new_rows: DataFrame,
    update_rows: DataFrame,
    media_rows: DataFrame,
    cfg: SyncConfig,
) -> DataFrame:
    """The next ledger version: inserts, metadata and media refreshes and deletion marks.

    ``ledger`` is the ledger as stored; ``new_rows``, ``update_rows`` and
    ``media_rows`` are the run's flows computed against its pinned snapshot,
    so re-applying the same replies finds the same requests.
    """
    base = ledger.select(*NEXT_LEDGER_COLUMNS)
    inserts = ledger_inserts(latest, new_rows, ledger, cfg)
    rows = base.unionByName(inserts, allowMissingColumns=True)
    meta = metadata_refresh_values(latest, update_rows, cfg)
    media = media_refresh_values(latest, new_rows, media_rows).select(
        "registry_id",
        F.lit(True).alias("_media_hit"),
        F.col("code").alias("new_code"),
        F.col("media_id").alias("new_media_id"),
        F.col("media_file_id").alias("new_media_file_id"),
        placeholder_to_null("filename").alias("new_filename"),
        F.col("file_size").alias("new_size"),
        F.coalesce("file_known", F.lit(False)).alias("_file_hit"),
    )
    deleted = deletion_registry_ids(latest).withColumn("_deleted", F.lit(True))
    joined = (
        rows.join(meta.withColumn("_meta_hit", F.lit(True)), "registry_id", "left")
        .join(media, "registry_id", "left")
        .join(deleted, "registry_id", "left")
    )
    m = F.coalesce(F.col("_meta_hit"), F.lit(False))
    md = F.coalesce(F.col("_media_hit"), F.lit(False))
    # A reply whose request is no longer known says nothing about the file.
    file = F.coalesce(F.col("_file_hit"), F.lit(False))

    def pick(hit, new, old):
        return F.when(hit, F.col(new)).otherwise(F.col(old)).alias(old)

    return joined.select(
        "id",
        "registry_id",
        pick(m, "new_pub_id", "pub_id"),
        pick(m, "new_doi", "doi"),
        pick(m, "new_ark", "ark"),
        pick(m, "new_repo_id", "repo_id"),
        pick(m, "new_modified_when", "modified_when"),
        pick(file, "new_filename", "filename"),
        pick(file, "new_size", "size"),
        pick(md, "new_code", "media_response_code"),
        pick(md, "new_media_id", "media_id"),
        pick(md, "new_media_file_id", "media_file_id"),
        F.when(F.coalesce(F.col("_deleted"), F.lit(False)), F.lit(True)).otherwise(F.col("media_deleted")).alias(
            "media_deleted"
        ),
        "date_stamp",
        pick(m, "new_report_number", "report_number"),
        "registry_doi",
    )
