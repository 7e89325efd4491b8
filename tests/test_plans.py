"""Physical plans of the main flows: no nested-loop or Cartesian joins, no Python UDFs."""

from __future__ import annotations

import pytest

from regsync.config import SyncConfig
from regsync.operators import registry_reports
from regsync.plans import flows
from regsync.sources.ledger import snapshot_frame
from regsync.sources.tables import Tables

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("flow", ["new", "metadata", "media", "matches", "report"])
def test_flow_plans_use_equi_joins_only(spark, sf0001, flow):
    cfg = SyncConfig()
    t = Tables.read(spark, sf0001)
    led = snapshot_frame(t.ledger)
    df = {
        "new": lambda: flows.new_submission_candidates(t, cfg, led),
        "metadata": lambda: flows.metadata_update_candidates(t, cfg, led),
        "media": lambda: flows.media_updates(t, cfg, led),
        "matches": lambda: flows.ledger_matches(t, cfg, led),
        "report": lambda: registry_reports.issue_report(t.registry_record, t.registry_comment, cfg),
    }[flow]()
    plan = _plan(df)
    for op in FORBIDDEN:
        assert op not in plan, f"{op} in {flow} plan"
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in scan or "FileScan" in scan
