"""The submission ledger as every flow reads it, and its pinned per-run snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsync.functions.columns import placeholder_to_null, repo_id_from_ark, truncate_to_millis
from regsync.sources.schemas import LEDGER, column_names

LEDGER_COLUMNS = column_names(LEDGER)

SNAPSHOT_COLUMNS = (
    "id",
    "registry_id",
    "pub_id",
    "doi",
    "repo_id",
    "modified_when",
    "filename",
    "size",
    "media_response_code",
    "media_id",
    "media_file_id",
    "media_deleted",
)


def ledger_load(ledger: DataFrame) -> DataFrame:
    """Every ledger row, with repo_id recomputed from the ark (the stored column can be stale)."""
    return ledger.withColumn("repo_id", repo_id_from_ark("ark")).select(*LEDGER_COLUMNS)


def snapshot_frame(ledger: DataFrame) -> DataFrame:
    """The ledger as a run joins against it: ark-derived repo_id, times cut to milliseconds."""
    return ledger_load(ledger).withColumn("modified_when", truncate_to_millis("modified_when"))


def pin_snapshot(spark: SparkSession, ledger: DataFrame, run_dir: str, audit_csv: bool = True) -> DataFrame:
    """Write the run's ledger snapshot once and return it read back.

    Every flow of the run joins against this one written copy, so later ledger
    writes (this run's inserts and updates) cannot leak into the run, and the
    lineage back to the live ledger is cut.  An audit copy is written as CSV
    with ISO timestamps.
    """
    path = f"{run_dir}/ledger_snapshot"
    snapshot_frame(ledger).write.mode("errorifexists").parquet(path)
    pinned = spark.read.parquet(path)
    if audit_csv:
        (
            pinned.write.mode("errorifexists")
            .option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
            .option("dateFormat", "yyyy-MM-dd")
            .csv(f"{run_dir}/ledger_snapshot_csv")
        )
    return pinned


def snapshot_view(pinned: DataFrame) -> DataFrame:
    """The snapshot's published columns."""
    return pinned.select(*SNAPSHOT_COLUMNS)


LEDGER_TEXT_COLUMNS = ("doi", "ark", "repo_id", "md5", "filename", "report_number", "registry_doi")


def null_cleanup(ledger: DataFrame) -> DataFrame:
    """Placeholder texts ('', 'None', 'Null', exact) become NULL in the ledger's text columns."""
    return ledger.select(
        *[placeholder_to_null(c).alias(c) if c in LEDGER_TEXT_COLUMNS else F.col(c) for c in ledger.columns]
    )
