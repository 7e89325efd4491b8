"""Registry requests: the outbox, what is still pending, and partition-parallel delivery.

Requests are data.  The outbox is written once before anything is sent; a
delivery job sends only requests without a stored reply, so a stopped run
restarts where it left off.  Each request has a stable key (a hash of stage,
work and registry id), so a caller's client can make retries idempotent.
Delivery is at-least-once: a task that is lost after sending but before its
reply is stored will send again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsync.operators.replies import parse_metadata_replies

OUTBOX_COLUMNS = ("request_key", "stage", "pub_id", "registry_id", "method", "path", "filename")
# The outbox as written also carries the file URL media requests upload from.
OUTBOX_FULL_COLUMNS = OUTBOX_COLUMNS + ("file_url",)


def request_key(stage: Column, pub_id: Column, registry_id: Column) -> Column:
    """First 32 hex digits of SHA-256 over 'stage|pub_id|registry_id' (empty when NULL)."""
    text = F.concat_ws(
        "|", stage, pub_id.cast("string"), F.coalesce(registry_id.cast("string"), F.lit(""))
    )
    return F.substring(F.sha2(text, 256), 1, 32)


def _finish(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "request_key", request_key(F.col("stage"), F.col("pub_id"), F.col("registry_id"))
    ).select(*OUTBOX_FULL_COLUMNS)


def first_rows_by(df: DataFrame, key: str, order: list[str], fields: list[str]) -> DataFrame:
    """Per ``key``, the fields of the row lowest in ``order``."""
    ordered = F.struct(
        *[F.col(c).alias(f"_order{i}") for i, c in enumerate(order)], *[F.col(f).alias(f) for f in fields]
    )
    return df.groupBy(key).agg(F.min(ordered).alias("_m")).select(
        key, *[F.col(f"_m.{f}").alias(f) for f in fields]
    )


def media_update_requests(media_rows: DataFrame) -> DataFrame:
    """One upload per submission whose file changed, with the work's ``title``."""
    media_first = first_rows_by(
        media_rows, "registry_id", ["filename", "file_size", "pub_id"], ["pub_id", "filename", "media_id", "file_url", "title"]
    )
    rid = F.col("registry_id").cast("string")
    return media_first.select(
        F.lit("media_update").alias("stage"),
        "pub_id",
        "registry_id",
        F.when(F.col("media_id").isNull(), F.lit("POST")).otherwise(F.lit("PUT")).alias("method"),
        F.when(F.col("media_id").isNull(), F.concat(F.lit("/media/"), rid)).otherwise(
            F.concat(F.lit("/media/"), rid, F.lit("/"), F.col("media_id").cast("string"))
        ).alias("path"),
        "filename",
        "file_url",
        "title",
    )


def outbox_requests_full(
    new_rows: DataFrame, update_rows: DataFrame, media_rows: DataFrame, latest: DataFrame
) -> DataFrame:
    """Every request a run sends, one per target.

    ``new_rows`` / ``update_rows`` are the new-submission and metadata-update
    rows with ordinal and in_batch; ``media_rows`` the media updates;
    ``latest`` the latest stored replies (new media waits for its record).
    """
    new_meta = (
        new_rows.where("in_batch")
        .select("pub_id")
        .distinct()
        .select(
            F.lit("new_metadata").alias("stage"),
            "pub_id",
            F.lit(None).cast("bigint").alias("registry_id"),
            F.lit("POST").alias("method"),
            F.lit("/records/submit").alias("path"),
            F.lit(None).cast("string").alias("filename"),
            F.lit(None).cast("string").alias("file_url"),
        )
    )
    upd = first_rows_by(update_rows.where("in_batch"), "registry_id", ["ordinal"], ["pub_id"]).select(
        F.lit("metadata_update").alias("stage"),
        "pub_id",
        "registry_id",
        F.lit("PUT").alias("method"),
        F.concat(F.lit("/records/"), F.col("registry_id").cast("string"), F.lit("/submit")).alias("path"),
        F.lit(None).cast("string").alias("filename"),
        F.lit(None).cast("string").alias("file_url"),
    )
    new_meta = _finish(new_meta)
    accepted = (
        parse_metadata_replies(latest)
        .where(F.col("success") & F.col("body_registry_id").isNotNull())
        .select("request_key", "body_registry_id")
    )
    new_files = first_rows_by(new_rows, "pub_id", ["ordinal"], ["filename", "file_url"])
    new_media = (
        new_meta.join(accepted, "request_key")
        .select("pub_id", F.col("body_registry_id").alias("registry_id"))
        .join(new_files, "pub_id", "left")
        .select(
            F.lit("new_media").alias("stage"),
            "pub_id",
            "registry_id",
            F.lit("POST").alias("method"),
            F.concat(F.lit("/media/"), F.col("registry_id").cast("string")).alias("path"),
            "filename",
            "file_url",
        )
    )
    media = media_update_requests(media_rows)
    return new_meta.unionByName(_finish(upd)).unionByName(_finish(media)).unionByName(_finish(new_media))


def outbox_requests(
    new_rows: DataFrame, update_rows: DataFrame, media_rows: DataFrame, latest: DataFrame
) -> DataFrame:
    """The outbox's published columns."""
    return outbox_requests_full(new_rows, update_rows, media_rows, latest).select(*OUTBOX_COLUMNS)


def pending_requests(outbox: DataFrame, responses: DataFrame) -> DataFrame:
    """Outbox requests with no stored reply at all; those are the only ones to (re)send."""
    return outbox.join(responses.select("request_key").distinct(), "request_key", "left_anti")


REPLY_SCHEMA = (
    "request_key string, stage string, pub_id bigint, registry_id bigint, status int, "
    "body string, received_at timestamp_ntz"
)

# Status of a request whose call raised an error, above all that a registry sends.
FAILED_CALL = 599

Sender = Callable[[dict], tuple[int, str]]


def deliver(
    requests: DataFrame, send: Sender, partitions: int, read_file: Callable[[str], bytes] | None = None
) -> DataFrame:
    """Send requests from ``partitions`` parallel tasks; one reply row per request.

    ``send`` receives the request as a dict (plus any extra columns, such as a
    document or file bytes) and returns (status, body).  It is the caller's
    client: authentication, rate limits and retries live there.  A call that
    raises becomes a reply with status 599 and the error as its body, so one
    bad request neither stops nor repeats the others of its task.

    With ``read_file``, each request's ``store_path`` is read just before the
    call and passed as ``content``, one file at a time.  Without a path nothing
    is sent, and the reply says so.
    """

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for req in batch.to_dict("records"):
                try:
                    if read_file is not None:
                        if req["store_path"] is None:
                            raise FileNotFoundError(req["filename"])
                        req["content"] = read_file(req["store_path"])
                    status, body = send(req)
                except Exception as error:
                    status, body = FAILED_CALL, f"{type(error).__name__}: {error}"
                out.append(
                    {
                        "request_key": req["request_key"],
                        "stage": req["stage"],
                        "pub_id": req["pub_id"],
                        "registry_id": req["registry_id"],
                        "status": int(status),
                        "body": body,
                        "received_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                    }
                )
                req.clear()
            yield pd.DataFrame(
                out, columns=["request_key", "stage", "pub_id", "registry_id", "status", "body", "received_at"]
            ).astype({"pub_id": "Int64", "registry_id": "Int64", "status": "int32"})

    return requests.repartition(partitions, "request_key").mapInPandas(call, REPLY_SCHEMA)
