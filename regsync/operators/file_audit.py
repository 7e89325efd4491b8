"""Submissions whose file at the registry isn't what the ledger says."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsync.functions.columns import repo_id_from_ark


def registry_file_audit(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """Registry ids whose file is missing, unrecorded or another item's, with the file URLs of the record."""
    sent = F.coalesce(F.col("media_response_code") < 300, F.lit(False)) & ~F.coalesce("media_deleted", F.lit(False))
    repo_id = repo_id_from_ark("ark")
    ours = ledger.groupBy("registry_id").agg(
        F.max(sent).alias("sent"), F.collect_set(F.when(repo_id != "", F.lower(repo_id))).alias("repo_ids")
    )
    urls = F.flatten(F.transform(F.coalesce("media", F.array().cast("array<struct<files:array<struct<url:string>>>>")),
                                 lambda m: F.coalesce(m["files"]["url"], F.array().cast("array<string>"))))
    theirs = records.groupBy("registry_id").agg(F.first("media").alias("media")).select(
        "registry_id", F.array_sort(F.array_distinct(F.filter(urls, lambda u: u != ""))).alias("file_urls")
    )
    known = F.exists("file_urls", lambda u: F.exists("repo_ids", lambda r: F.lower(u).contains(r)))
    problem = (
        F.when(F.col("sent") & (F.size("file_urls") == 0), "missing")
        .when(~F.col("sent") & (F.size("file_urls") > 0), "unrecorded")
        .when(F.col("sent") & (F.size("repo_ids") > 0) & ~known, "other item")
    )
    return ours.join(theirs, "registry_id").select("registry_id", problem.alias("problem"), "file_urls").where("problem is not null")
