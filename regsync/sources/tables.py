"""Lazy, typed access to the input tables of one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from regsync.sources.schemas import ALL_SCHEMAS, OPTIONAL_SCHEMAS


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read ``<table_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema({**ALL_SCHEMAS, **OPTIONAL_SCHEMAS}[name]).parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """The catalog, the ledger and the registry exports as DataFrames."""

    publication: DataFrame
    pub_record: DataFrame
    record_file: DataFrame
    record_person: DataFrame
    funding_grant: DataFrame
    grant_link: DataFrame
    lab_user: DataFrame
    user_link: DataFrame
    ledger: DataFrame
    registry_record: DataFrame
    registry_comment: DataFrame
    registry_response: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, table_dir: str) -> "Tables":
        return cls(**{name: read_table(spark, table_dir, name) for name in ALL_SCHEMAS})

    def with_(self, **replacements: DataFrame) -> "Tables":
        values = {name: getattr(self, name) for name in ALL_SCHEMAS}
        values.update(replacements)
        return Tables(**values)
