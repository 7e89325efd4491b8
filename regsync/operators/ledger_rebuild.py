"""A new ledger from the registry's export, for when the old one is lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsync.config import SyncConfig
from regsync.functions.columns import match_key, repo_id_from_ark
from regsync.operators.selection import repository_records


def rebuild_ledger(registry_record: DataFrame, pub_record: DataFrame, cfg: SyncConfig) -> DataFrame:
    """One ledger row per registry record of the site.

    The ark among a record's identifiers leads back to the catalog.  The
    stored time is the start of the day of submission, so later changes are
    sent again; a media code stands only where the registry holds a file, so
    missing files are sent again too.
    """
    arks = F.filter(F.transform("identifiers", lambda i: i["value"]), lambda v: v.startswith(cfg.ark_prefix))
    urls = F.flatten(F.transform("media", lambda m: F.coalesce(m["files"], F.array())))
    has_file = F.exists(urls, lambda f: F.coalesce(f["url"] != "", F.lit(False)))
    submitted = (
        registry_record.where(F.col("site_ownership_code") == cfg.site_code)
        .select(
            "registry_id",
            F.array_min(arks).alias("ark"),
            F.col("date_first_submitted").alias("date_stamp"),
            F.when(~F.col("doi").isin("", "None"), F.col("doi")).alias("registry_doi"),
            F.when(has_file, 200).alias("media_response_code"),
        )
        .dropDuplicates(["registry_id"])
        .withColumn("repo_id", repo_id_from_ark("ark"))
        .withColumn("_repo", match_key("repo_id"))
    )
    records = (
        repository_records(pub_record, cfg)
        .where(F.col("repo_id").isNotNull())
        .groupBy(match_key("repo_id").alias("_repo"))
        .agg(F.max(F.struct("record_id", "pub_id", "doi")).alias("_r"))
    )
    return submitted.join(records, "_repo", "left").select(
        "registry_id",
        F.col("_r.pub_id").alias("pub_id"),
        F.col("_r.doi").alias("doi"),
        "ark",
        "repo_id",
        F.col("date_stamp").cast("timestamp_ntz").alias("modified_when"),
        "date_stamp",
        "registry_doi",
        "media_response_code",
    )
