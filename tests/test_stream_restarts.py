"""Streams go on after a stop, on tables whose files arrive one after the other."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regsync import jobs
from regsync.sources.schemas import ALL_SCHEMAS
from tests.builders import frame
from tests.helpers import spark_rows


def grow(spark, source: str, target, name: str, part: int, parts: int = 3) -> None:
    """Add one part of a table's rows to the copy of the table in ``target``."""
    rows = spark.read.schema(ALL_SCHEMAS[name]).parquet(f"{source}/{name}.parquet")
    mine = rows.where(F.pmod(F.xxhash64(*[c for c in rows.columns[:2]]), F.lit(parts)) == part)
    mine.coalesce(1).write.mode("append").parquet(f"{target}/{name}.parquet")


@pytest.mark.parametrize(
    "job, batch_job, streamed",
    [
        (jobs.response_stream_ledger, jobs.apply_responses, "registry_response"),
        (jobs.catalog_change_feed, jobs.metadata_changes, "pub_record"),
    ],
)
def test_a_stopped_stream_ends_with_the_batch_result(spark, sf0001, tmp_path, job, batch_job, streamed):
    for name in ALL_SCHEMAS:
        if name != streamed:
            (tmp_path / f"{name}.parquet").symlink_to(f"{sf0001}/{name}.parquet")
    for part in range(3):
        grow(spark, sf0001, tmp_path, streamed, part)
        got = job(spark, str(tmp_path), state_dir=f"{tmp_path}/state")
    assert spark_rows(got) == spark_rows(batch_job(spark, sf0001))
    batches = [p.name for p in (tmp_path / "state" / "updates").iterdir() if p.name.startswith("batch=")]
    assert len(batches) == 3


def test_a_late_closing_takes_its_alarm_back_after_a_restart(spark, tmp_path):
    """Comments made up for the test: days of January 2026, in the order in which they arrive."""

    def arrive(*rows: tuple[int, int, str, int]) -> dict:
        made = [dict(registry_id=i, seq=s, state=c, date_added=f"2026-01-{day:02}T00:00:00") for i, s, c, day in rows]
        frame(spark, "registry_comment", made).write.mode("append").parquet(f"{tmp_path}/registry_comment.parquet")
        found = jobs.overdue_issues(spark, str(tmp_path), days=7, state_dir=f"{tmp_path}/state").collect()
        assert all(r.due_at - r.opened_at == dt.timedelta(7) for r in found)
        return {(r.registry_id, r.seq): r.closed_at and r.closed_at.day for r in found}

    assert arrive((1, 1, "O", 1), (2, 1, "O", 1), (2, 1, "O", 1), (3, 1, "I", 1)) == {(1, 1): None, (2, 1): None}
    # One issue was closed in time, exactly when it was due; the other one too late.
    assert arrive((1, 9, "C", 8), (2, 2, "O", 3), (2, 5, "C", 9)) == {(2, 1): 9}
    # At equal times the number of the comment decides.
    assert arrive((4, 2, "O", 5), (4, 1, "C", 5), (1, 3, "C", 20)) == {(2, 1): 9, (4, 2): None}
