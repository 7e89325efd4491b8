"""Where each catalog work stands on its way to the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsync.config import SyncConfig
from regsync.operators.matching import drop_submitted
from regsync.operators.selection import eligible_works, latest_records, primary_files, unembargoed
from regsync.sources.tables import Tables


def work_status(t: Tables, cfg: SyncConfig, ledger: DataFrame) -> DataFrame:
    """One row per work: its newest registry id and the first thing that applies to it.

    Each condition is worked out once per work and joined as a flag; the order
    of the conditions is that of the ``when`` chain.
    """
    submitted = ledger.groupBy("pub_id").agg(F.max("registry_id").alias("registry_id"))
    registry = t.registry_record.groupBy("registry_id").agg(
        F.max("hidden_flag").alias("_hidden"), F.max(F.col("workflow_status") == "R").alias("_released")
    )
    files = primary_files(t.record_file)
    with_file = files.select("record_id").distinct().withColumn("_file", F.lit(True))
    downloadable = unembargoed(files, cfg).select("record_id").distinct().withColumn("_open", F.lit(True))
    latest = latest_records(t.pub_record, cfg).select("pub_id", "record_id", "repo_id", "doi")
    unknown = drop_submitted(latest, ledger).select("pub_id", F.lit(True).alias("_unknown"))
    deposits = (
        latest.select("pub_id", "record_id")
        .join(with_file, "record_id", "left")
        .join(downloadable, "record_id", "left")
        .join(unknown, "pub_id", "left")
    )
    eligible = eligible_works(t, cfg).select("pub_id").distinct().withColumn("_eligible", F.lit(True))
    status = (
        F.when(F.col("_hidden"), "hidden")
        .when(F.col("_released"), "released")
        .when(F.col("registry_id").isNotNull(), "submitted")
        .when(F.col("_eligible").isNull(), "not reportable")
        .when(F.col("record_id").isNull(), "no recent deposit")
        .when(F.col("_file").isNull(), "no file")
        .when(F.col("_open").isNull(), "embargoed")
        .when(F.col("_unknown").isNull(), "known")
        .otherwise("ready")
    )
    return (
        t.publication.select("pub_id")
        .distinct()
        .join(submitted, "pub_id", "left")
        .join(registry, "registry_id", "left")
        .join(eligible, "pub_id", "left")
        .join(deposits, "pub_id", "left")
        .select("pub_id", "registry_id", status.alias("status"))
    )
