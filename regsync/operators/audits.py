"""Consistency audits between the catalog, the ledger and the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsync.config import SyncConfig
from regsync.functions.columns import fiscal_year_of, match_key, repo_id_from_ark
from regsync.operators.matching import drop_submitted
from regsync.operators.selection import (
    eligible_candidates,
    eligible_works,
    latest_records,
    primary_files,
    repository_records,
)
from regsync.sources.tables import Tables


def orphan_submissions(ledger: DataFrame, publication: DataFrame, pub_record: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Ledger rows whose work left the catalog or has no repository record."""
    works = publication.select("pub_id").distinct().withColumn("_work", F.lit(True))
    repo = repository_records(pub_record, cfg).select("pub_id").distinct().withColumn("_repo", F.lit(True))
    joined = ledger.select("id", "registry_id", "pub_id").join(works, "pub_id", "left").join(repo, "pub_id", "left")
    reason = F.when(F.col("_work").isNull(), F.lit("work missing")).when(
        F.col("_repo").isNull(), F.lit("no repository record")
    )
    return joined.select("id", "registry_id", "pub_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def ledger_catalog_drift(ledger: DataFrame, pub_record: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Submissions whose DOI or repository id disagrees with the work's latest record."""
    latest = latest_records(pub_record, cfg).select(
        "pub_id", "record_id", F.col("doi").alias("r_doi"), F.col("repo_id").alias("r_repo")
    )
    led = ledger.select("id", "registry_id", "pub_id", "doi", repo_id_from_ark("ark").alias("l_repo"))
    j = led.join(latest, "pub_id")
    doi_differs = F.coalesce(match_key("doi") != match_key("r_doi"), F.lit(False))
    repo_differs = F.coalesce(F.lower("l_repo") != F.lower("r_repo"), F.lit(False))
    doi_missing = F.col("doi").isNull() & F.col("r_doi").isNotNull()
    return j.select(
        "id",
        "registry_id",
        "pub_id",
        "record_id",
        doi_differs.alias("doi_differs"),
        repo_differs.alias("repo_id_differs"),
        doi_missing.alias("doi_missing"),
    ).where(F.col("doi_differs") | F.col("repo_id_differs") | F.col("doi_missing"))


def duplicate_submissions(ledger: DataFrame) -> DataFrame:
    """Registry ids under several ledger rows, and works under several registry ids."""
    by_registry = (
        ledger.groupBy("registry_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sort_array(F.collect_list("id")).alias("ledger_ids"),
        )
        .where(F.col("_n") >= 2)
        .select(
            F.lit("registry_id").alias("kind"),
            F.col("registry_id").alias("value"),
            "ledger_ids",
            F.array(F.col("registry_id")).alias("registry_ids"),
        )
    )
    by_work = (
        ledger.groupBy("pub_id")
        .agg(
            F.count_distinct("registry_id").alias("_n"),
            F.sort_array(F.collect_list("id")).alias("ledger_ids"),
            F.sort_array(F.collect_set("registry_id")).alias("registry_ids"),
        )
        .where(F.col("_n") >= 2)
        .select(F.lit("pub_id").alias("kind"), F.col("pub_id").alias("value"), "ledger_ids", "registry_ids")
    )
    return by_registry.unionByName(by_work)


def registry_ledger_reconciliation(ledger: DataFrame, registry_record: DataFrame) -> DataFrame:
    """Registry ids on one side only, or on both with disagreeing DOIs."""
    led = ledger.groupBy("registry_id").agg(
        F.collect_set(F.lower("registry_doi")).alias("_ledger_dois")
    ).withColumn("in_ledger", F.lit(True))
    reg = (
        registry_record.select("registry_id", "doi")
        .distinct()
        .groupBy("registry_id")
        .agg(F.first("doi").alias("_reg_doi"))
        .withColumn("in_registry", F.lit(True))
    )
    j = led.join(reg, "registry_id", "full")
    usable = F.col("_reg_doi").isNotNull() & (F.col("_reg_doi") != "None")
    differs = F.exists(
        F.coalesce(F.col("_ledger_dois"), F.array().cast("array<string>")),
        lambda d: d != F.lower(F.col("_reg_doi")),
    )
    both = F.coalesce(F.col("in_ledger"), F.lit(False)) & F.coalesce(F.col("in_registry"), F.lit(False))
    return j.select(
        "registry_id",
        F.coalesce("in_ledger", F.lit(False)).alias("in_ledger"),
        F.coalesce("in_registry", F.lit(False)).alias("in_registry"),
        F.coalesce(both & usable & differs, F.lit(False)).alias("doi_mismatch"),
    )


def submission_coverage(t: Tables, cfg: SyncConfig, ledger: DataFrame) -> DataFrame:
    """Per fiscal year of reporting: eligible works, those with a file, those still unsubmitted."""
    works = eligible_works(t, cfg).select("pub_id", fiscal_year_of("reporting_date").alias("fiscal_year"))
    cands = eligible_candidates(t, cfg)
    with_file = cands.select("pub_id").distinct().withColumn("_file", F.lit(True))
    unsub = drop_submitted(cands, ledger).select("pub_id").distinct().withColumn("_new", F.lit(True))
    j = works.join(with_file, "pub_id", "left").join(unsub, "pub_id", "left")
    return j.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("eligible_works"),
        F.count_if(F.col("_file").isNotNull()).alias("with_file"),
        F.count_if(F.col("_new").isNotNull()).alias("unsubmitted"),
    )


def dual_flow_works(new_rows: DataFrame, update_rows: DataFrame) -> DataFrame:
    """Works that one run both submits as new and updates."""
    new_counts = new_rows.groupBy("pub_id").agg(F.count(F.lit(1)).alias("new_rows"))
    upd = update_rows.groupBy("pub_id").agg(
        F.count(F.lit(1)).alias("update_rows"), F.sort_array(F.collect_set("registry_id")).alias("registry_ids")
    )
    return new_counts.join(upd, "pub_id").select("pub_id", "new_rows", "update_rows", "registry_ids")


def stuck_media_updates(media_rows: DataFrame, routed: DataFrame) -> DataFrame:
    """Media updates whose last reply (a JSON 409) left the ledger unchanged."""
    keep = (
        routed.where((F.col("stage") == "media_update") & (F.col("action") == "keep"))
        .groupBy("registry_id")
        .agg(F.max("code").alias("last_code"))
    )
    return (
        media_rows.join(keep, "registry_id")
        .select("registry_id", "record_id", "filename", "file_size", "last_code")
        .distinct()
    )


def upcoming_embargo_releases(t: Tables, cfg: SyncConfig, ledger: DataFrame) -> DataFrame:
    """Eligible, unsubmitted works held back only by an embargo, with the release date."""
    as_of = F.lit(cfg.as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    works = eligible_works(t, cfg).select("pub_id")
    latest = latest_records(t.pub_record, cfg).select("pub_id", "record_id", "doi", "repo_id")
    held = primary_files(t.record_file).where(
        F.col("embargo_release_date").isNotNull()
        & ~(F.col("embargo_release_date").cast("timestamp_ntz") < as_of)
    ).select("record_id", "embargo_release_date")
    rows = works.join(latest, "pub_id").join(held, "record_id")
    rows = rows.join(eligible_candidates(t, cfg).select("pub_id").distinct(), "pub_id", "left_anti")
    rows = drop_submitted(rows, ledger)
    return rows.groupBy("pub_id", "record_id").agg(F.min("embargo_release_date").alias("release_date"))
