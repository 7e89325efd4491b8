"""Recomputing only affected works gives the same changes as comparing all works."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regsync import jobs
from regsync.config import SyncConfig
from regsync.operators.status_changes import ARRIVED, affected_works
from regsync.operators.work_status import work_status
from regsync.sources.tables import Tables


@pytest.mark.parametrize("since", [dt.date(2026, 12, 1), dt.date(2026, 3, 1)])
def test_changes_equal_a_full_comparison(spark, sf001, since):
    cfg, now = SyncConfig(), Tables.read(spark, sf001)
    old = {name: getattr(now, name).where(F.col(column) < F.lit(since)) for name, column in ARRIVED.items()}
    states = [{r.pub_id: (r.status, r.registry_id) for r in work_status(t, cfg, t.ledger).collect()} for t in (now.with_(**old), now)]
    expected = {(i, *states[0][i], *states[1][i]) for i in states[1] if states[0][i] != states[1][i]}
    got = jobs.status_changes(spark, sf001, cfg, since).collect()
    assert len(expected) > 10 and len(got) == len(expected)
    assert {(r.pub_id, r.status_before, r.registry_id_before, r.status, r.registry_id) for r in got} == expected
    assert affected_works(now, since).count() < now.publication.count()
