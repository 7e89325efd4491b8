"""Registry replies: the one that counts per request, what it says, and run totals.

Replies can be redelivered (exact copies) and a retried request stores a new
reply under the same key.  The latest ``received_at`` wins; a max over a
struct led by the timestamp is an ordinary aggregation, so it pre-aggregates
in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STAGES = ("new_metadata", "new_media", "metadata_update", "media_update")
METADATA_STAGES = ("new_metadata", "metadata_update")
MEDIA_STAGES = ("new_media", "media_update")
REPLY_COLUMNS = ("request_key", "stage", "pub_id", "registry_id", "status", "body", "received_at")


def latest_replies(responses: DataFrame) -> DataFrame:
    """Per request_key, its reply with the latest received_at."""
    rest = [c for c in REPLY_COLUMNS if c not in ("request_key", "received_at")]
    return (
        responses.groupBy("request_key")
        .agg(F.max(F.struct("received_at", *rest)).alias("r"))
        .select("request_key", *[F.col(f"r.{c}").alias(c) for c in rest], F.col("r.received_at").alias("received_at"))
    )


def _integer_field(v: Column, path: str) -> Column:
    """An integer JSON field of a variant, else NULL."""
    field = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(field).isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
                  F.try_variant_get(field, "$", "bigint"))


def parse_metadata_replies(latest: DataFrame) -> DataFrame:
    """Success (status < 300) and the registry id in the body of metadata replies."""
    v = F.try_parse_json("body")
    return latest.where(F.col("stage").isin(*METADATA_STAGES)).select(
        "request_key",
        "stage",
        "pub_id",
        "registry_id",
        "status",
        (F.col("status") < 300).alias("success"),
        _integer_field(v, "$.registry_id").alias("body_registry_id"),
    )


def parse_media_replies(latest: DataFrame) -> DataFrame:
    """Code, success and media ids of media replies; a non-JSON body fails without a code."""
    v = F.try_parse_json("body")
    is_json = v.isNotNull()
    success = is_json & (F.col("status") < 300)
    return latest.where(F.col("stage").isin(*MEDIA_STAGES)).select(
        "request_key",
        "stage",
        "pub_id",
        "registry_id",
        F.when(is_json, F.col("status")).alias("code"),
        success.alias("success"),
        F.when(success, _integer_field(v, "$.files[0].media_id")).alias("media_id"),
        F.when(success, _integer_field(v, "$.files[0].media_file_id")).alias("media_file_id"),
    )


def route_media_outcomes(media: DataFrame) -> DataFrame:
    """Ledger action of each media reply: 'refresh', 'mark_deleted' or 'keep'."""
    is_update = F.col("stage") == "media_update"
    action = (
        F.when(is_update & (F.col("code") == 404), F.lit("mark_deleted"))
        .when(is_update & (F.col("code") == 409), F.lit("keep"))
        .otherwise(F.lit("refresh"))
    )
    return media.select("request_key", "stage", "registry_id", "code", action.alias("action"))


def replies_with_success(latest: DataFrame) -> DataFrame:
    """Latest replies with the success flag of their stage; a media body must also be JSON."""
    accepted = F.col("status") < 300
    return latest.withColumn(
        "success",
        F.when(F.col("stage").isin(*METADATA_STAGES), accepted).when(
            F.col("stage").isin(*MEDIA_STAGES), F.try_parse_json("body").isNotNull() & accepted
        ),
    )


def run_summary(latest: DataFrame) -> DataFrame:
    """Per stage: totals, success and failure counts, the works of each and failure bodies."""
    rows = replies_with_success(latest)
    ok = F.col("success")
    agg = rows.groupBy("stage").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(ok).alias("successes"),
        F.count_if(~ok).alias("failures"),
        F.sort_array(F.collect_list(F.when(ok, F.col("pub_id")))).alias("success_ids"),
        F.sort_array(F.collect_list(F.when(~ok, F.col("pub_id")))).alias("failure_ids"),
        F.transform(
            F.array_sort(F.collect_list(F.when(~ok, F.struct("pub_id", "request_key", "body")))),
            lambda e: e["body"],
        ).alias("failure_bodies"),
    )
    stages = latest.sparkSession.createDataFrame([(s,) for s in STAGES], "stage string")
    empty_ids = F.array().cast("array<bigint>")
    return stages.join(agg, "stage", "left").select(
        "stage",
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.coalesce("successes", F.lit(0)).cast("bigint").alias("successes"),
        F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
        F.coalesce("success_ids", empty_ids).alias("success_ids"),
        F.coalesce("failure_ids", empty_ids).alias("failure_ids"),
        F.coalesce("failure_bodies", F.array().cast("array<string>")).alias("failure_bodies"),
    )


def batch_success_counts(latest: DataFrame) -> DataFrame:
    """Headline numbers: metadata successes of all sent; media successes among those."""
    meta = parse_metadata_replies(latest)
    media = parse_media_replies(latest)
    new_ok = meta.where((F.col("stage") == "new_metadata") & F.col("success")).select("pub_id").distinct()
    media_ok = (
        media.where((F.col("stage") == "new_media") & F.col("success"))
        .join(new_ok, "pub_id", "left_semi")
        .agg(F.count(F.lit(1)).alias("media_ok"))
    )
    counts = meta.groupBy("stage").agg(
        F.count(F.lit(1)).alias("sent"), F.count_if(F.col("status") < 300).alias("metadata_ok")
    )
    spark = latest.sparkSession
    flows = spark.createDataFrame([("new", "new_metadata"), ("update", "metadata_update")], "flow string, stage string")
    base = flows.join(counts, "stage", "left")
    base = base.join(media_ok.withColumn("stage", F.lit("new_metadata")), "stage", "left")
    return base.select(
        "flow",
        F.coalesce("sent", F.lit(0)).cast("bigint").alias("sent"),
        F.coalesce("metadata_ok", F.lit(0)).cast("bigint").alias("metadata_ok"),
        F.when(F.col("flow") == "new", F.coalesce("media_ok", F.lit(0))).cast("bigint").alias("media_ok"),
    )
