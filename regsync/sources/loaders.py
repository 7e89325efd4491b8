"""Landing inputs: the catalog with quarantine, registry JSON exports, ledger CSV, media files."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsync.functions.columns import url_basename
from regsync.session import materialise
from regsync.sources.schemas import CATALOG_JOIN_IDS, CATALOG_SCHEMAS, REGISTRY_COMMENT, REGISTRY_RECORD

# ---------------------------------------------------------------- catalog


#: Where the good rows of a landed table are; each other folder beside it is named for what its rows lack.
GOOD_ROWS = "landing_state=good"


def catalog_load(spark: SparkSession, table_dir: str, landing_dir: str) -> DataFrame:
    """Land the eight catalog tables; rows lacking a join id go to quarantine.

    Each table is read once with its declared schema and written once, good
    rows unchanged (repeats included) to ``<landing_dir>/<table>/landing_state=good``
    and bad rows beside them.  ``<landing_dir>/quarantine`` then gathers the bad
    rows of all tables with the table name and reason.  Counts come from the
    written output, so they describe what was landed.
    """
    counts, quarantined = [], []
    for name, ddl in CATALOG_SCHEMAS.items():
        df = spark.read.schema(ddl).parquet(f"{table_dir.rstrip('/')}/{name}.parquet")
        reason = F.concat_ws("; ", *(F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in CATALOG_JOIN_IDS[name]))
        state = F.when(reason == "", F.lit("good")).otherwise(reason)
        df.withColumn("landing_state", state).write.partitionBy("landing_state").parquet(f"{landing_dir}/{name}")
        landed = spark.read.schema(f"{ddl}, landing_state STRING").parquet(f"{landing_dir}/{name}")
        good = F.col("landing_state") == "good"
        counts.append(
            landed.agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.count_if(good).alias("rows_kept"),
                F.count_if(~good).alias("rows_quarantined"),
            ).select(F.lit(name).alias("table_name"), "rows_read", "rows_kept", "rows_quarantined")
        )
        quarantined.append(
            landed.where(~good).select(
                F.lit(name).alias("table_name"),
                F.col("landing_state").alias("reason"),
                F.to_json(F.struct(*df.columns)).alias("row_json"),
            )
        )
    reduce(DataFrame.unionByName, quarantined).write.parquet(f"{landing_dir}/quarantine")
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- registry exports


def _read_json_lines(spark: SparkSession, path: str, ddl: str) -> tuple[DataFrame, DataFrame]:
    """Read JSON lines with a schema; lines that are not JSON objects are split off."""
    raw = spark.read.schema(ddl + ", _corrupt_record STRING").option(
        "columnNameOfCorruptRecord", "_corrupt_record"
    ).option("mode", "PERMISSIVE").json(path)
    raw = materialise(raw)
    good = raw.where(F.col("_corrupt_record").isNull()).drop("_corrupt_record")
    bad = raw.where(F.col("_corrupt_record").isNotNull()).select(F.col("_corrupt_record").alias("line"))
    return good, bad


def read_registry_export(spark: SparkSession, path: str, quarantine_dir: str | None = None) -> DataFrame:
    """Registry records from a JSON-lines export; unknown fields ignored, bad lines quarantined."""
    good, bad = _read_json_lines(spark, path, REGISTRY_RECORD)
    if quarantine_dir:
        bad.write.mode("append").parquet(quarantine_dir)
    return good


def read_comment_export(spark: SparkSession, path: str, quarantine_dir: str | None = None) -> DataFrame:
    """Registry comments from a JSON-lines export; an empty list stays empty, not NULL."""
    good, bad = _read_json_lines(spark, path, REGISTRY_COMMENT)
    if quarantine_dir:
        bad.write.mode("append").parquet(quarantine_dir)
    return good


# ---------------------------------------------------------------- ledger CSV


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """A ledger export in CSV with a header: every column as text, empty fields NULL.

    Quotes are doubled inside quoted fields and quoted fields may span lines.
    """
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# ---------------------------------------------------------------- media files


def file_reader() -> Callable[[str], bytes]:
    """A function that reads one file by its full path inside a task, shipped there by value."""

    def read(path: str) -> bytes:
        from urllib.parse import quote

        import pyarrow.fs as pafs

        # Spark lists paths as plain text; file systems are opened by escaped addresses.
        address = quote(path, safe="/:@")
        if address.startswith("file:/") and "://" not in address:
            address = address.replace("file:", "file://", 1)
        fs, inner = pafs.FileSystem.from_uri(address)
        with fs.open_input_stream(inner) as stream:
            return stream.read()

    return read


def locate_media(requests: DataFrame, store_dir: str) -> DataFrame:
    """Media requests with the path of their file in the store, NULL where it has none.

    ``requests`` is the written outbox (with ``file_url``); the upload name is
    the URL's last segment and must equal a store file's name exactly.  The
    store is listed without reading content.
    """
    listing = (
        requests.sparkSession.read.format("binaryFile")
        .load(store_dir)
        .groupBy(url_basename("path").alias("upload_name"))
        .agg(F.min("path").alias("store_path"))
    )
    media = requests.where(F.col("stage").isin("new_media", "media_update"))
    return media.withColumn("upload_name", url_basename("file_url")).join(listing, "upload_name", "left")


def attach_media(requests: DataFrame, store_dir: str, partitions: int) -> DataFrame:
    """Pair each media request with the bytes of its file; a missing file is a failure row.

    Only matched files are read, in parallel tasks, and each leaves its task
    before the next is read.
    """
    read = file_reader()

    def read_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                path = row.pop("store_path")
                yield pd.DataFrame([{**row, "content": None if path is None else read(path)}])

    located = locate_media(requests, store_dir).select("upload_name", "request_key", "store_path")
    with_bytes = located.repartition(partitions, "request_key").mapInPandas(
        read_bytes, "upload_name string, request_key string, content binary"
    )
    return with_bytes.select(
        "request_key", "upload_name", "content", F.col("content").isNull().alias("missing")
    )
