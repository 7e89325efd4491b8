"""Column helpers on hand-worked values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from regsync.config import SyncConfig
from regsync.functions.columns import (
    clean_timestamp_text,
    detect_report_number,
    lookback_cutoff,
    normalise_report_number,
    placeholder_to_null,
    truncate_to_millis,
    url_basename,
)


def test_lookback_cutoff_moves_back_each_october(spark):
    cases = {
        dt.datetime(2025, 9, 30): dt.date(2023, 10, 1),
        dt.datetime(2025, 10, 1): dt.date(2022, 10, 1),
        dt.datetime(2026, 1, 1): dt.date(2024, 10, 1),
        dt.datetime(2027, 1, 1): dt.date(2025, 10, 1),
    }
    for as_of, expected in cases.items():
        assert SyncConfig(as_of=as_of).lookback_cutoff == expected
    df = spark.createDataFrame([(k,) for k in cases], "d timestamp_ntz")
    got = {r[0]: r[1] for r in df.select("d", lookback_cutoff(F.col("d"))).collect()}
    assert got == cases


def test_fiscal_year_start():
    assert SyncConfig(as_of=dt.datetime(2027, 1, 1)).fiscal_year_start == dt.date(2026, 10, 1)
    assert SyncConfig(as_of=dt.datetime(2026, 10, 1)).fiscal_year_start == dt.date(2026, 10, 1)
    assert SyncConfig(as_of=dt.datetime(2026, 9, 30, 23)).fiscal_year_start == dt.date(2025, 10, 1)


def test_truncate_to_millis_keeps_wall_clock(spark):
    df = spark.sql(
        "select timestamp_ntz'2025-03-09 02:30:00.123999' as t union all "
        "select timestamp_ntz'2025-01-01 00:00:00.000999' union all select null"
    )
    got = [r[0] for r in df.select(truncate_to_millis("t")).collect()]
    assert got == [dt.datetime(2025, 3, 9, 2, 30, 0, 123000), dt.datetime(2025, 1, 1), None]


def test_clean_timestamp_text(spark):
    cases = {
        "2025-01-02T03:04:05.678+00:00": "2025-01-02 03:04:05",
        "2025-01-02T03:04:05Z": "2025-01-02 03:04:05Z",
        "2025-08-06T09:26:25-07:00": "2025-08-06 09:26:25-07:00",
        "2025-08-09T05:18:35.854720": "2025-08-09 05:18:35",
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r[0]: r[1] for r in df.select("s", clean_timestamp_text("s")).collect()}
    assert got == cases


def test_report_numbers(spark):
    df = spark.createDataFrame([("KXNL-7",), ("KXL-7",), ("kxnl-7",), ("X-7",), (None,)], "n string")
    detected = detect_report_number("n", ("KXL", "KXNL"))
    rows = df.select(detected.alias("d"), normalise_report_number(detected, "KXNL-").alias("rn")).collect()
    assert [tuple(r) for r in rows] == [
        ("KXNL-7", "KXNL-7"),
        ("KXL-7", "KXNL-KXL-7"),
        ("kxnl-7", "KXNL-kxnl-7"),
        (None, None),
        (None, None),
    ]


def test_placeholders_and_basename(spark):
    df = spark.createDataFrame([("",), ("None",), ("Null",), ("none",), (" None",), ("x",)], "s string")
    assert [r[0] for r in df.select(placeholder_to_null("s")).collect()] == [None, None, None, "none", " None", "x"]
    u = spark.createDataFrame([("https://f.example/a/b/it's é.pdf",)], "u string")
    assert u.select(url_basename("u")).first()[0] == "it's é.pdf"
