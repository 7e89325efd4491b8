"""Comparison helpers: Spark rows and DuckDB rows as sorted, normalised multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os

import duckdb

TABLES = (
    "publication", "pub_record", "record_file", "record_person", "funding_grant", "grant_link",
    "lab_user", "user_link", "ledger", "registry_record", "registry_comment", "registry_response",
    "review_outcome", "file_download",
)


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(table_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return norm(value.asDict(recursive=True))
    return value


def spark_rows(df) -> list:
    return sorted((tuple(norm(v) for v in row) for row in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list:
    return sorted((tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)


def json_equal(a: str | None, b: str | None) -> bool:
    if a is None or b is None:
        return a is b
    return json.loads(a) == json.loads(b)
