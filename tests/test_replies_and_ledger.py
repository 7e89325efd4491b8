"""Reply parsing and routing, and ledger folding that is safe to repeat."""

from __future__ import annotations

import datetime as dt

from regsync.config import SyncConfig
from regsync.operators import replies
from regsync.operators.ledger_changes import apply_responses
from regsync.plans.run import RunContext
from regsync.sources.tables import Tables
from tests.builders import frame
from tests.helpers import spark_rows

T0 = dt.datetime(2026, 12, 30, 0, 0, 0)


def _reply(key, stage, status, body, seconds, pub_id=1, registry_id=3000001):
    return dict(request_key=key, stage=stage, pub_id=pub_id, registry_id=registry_id, status=status, body=body,
                received_at=T0 + dt.timedelta(seconds=seconds))


def test_latest_reply_decided_by_stamp(spark):
    rows = [
        _reply("k", "media_update", 500, "{}", 10),
        _reply("k", "media_update", 200, "{}", 5),
        _reply("k", "media_update", 500, "{}", 10),
    ]
    latest = replies.latest_replies(frame(spark, "registry_response", rows)).collect()
    assert len(latest) == 1 and latest[0].status == 500


def test_media_routing(spark):
    # replies made up for the test: JSON 404, 409, 500, HTML 404 and a JSON 200
    rows = [
        _reply("a", "media_update", 404, '{"errors": []}', 1, registry_id=1),
        _reply("b", "media_update", 409, '{"errors": []}', 1, registry_id=2),
        _reply("c", "media_update", 500, '{"errors": []}', 1, registry_id=3),
        _reply("d", "media_update", 404, "<html>gone</html>", 1, registry_id=4),
        _reply("e", "new_media", 200, '{"files": [{"media_id": 7, "media_file_id": 8}]}', 1, registry_id=5),
        _reply("f", "media_update", 300, '{"files": [{"media_id": 7, "media_file_id": 8}]}', 1, registry_id=6),
    ]
    parsed = replies.parse_media_replies(frame(spark, "registry_response", rows))
    routed = {r.request_key: (r.code, r.action) for r in replies.route_media_outcomes(parsed).collect()}
    assert routed == {
        "a": (404, "mark_deleted"),
        "b": (409, "keep"),
        "c": (500, "refresh"),
        "d": (None, "refresh"),
        "e": (200, "refresh"),
        "f": (300, "refresh"),
    }
    ids = {r.request_key: (r.success, r.media_id, r.media_file_id) for r in parsed.collect()}
    assert ids["e"] == (True, 7, 8) and ids["f"] == (False, None, None) and ids["d"] == (False, None, None)


def test_metadata_parse(spark):
    rows = [
        _reply("m1", "new_metadata", 200, '{"registry_id": 8000001}', 1, registry_id=None),
        _reply("m2", "new_metadata", 200, "<html/>", 1, registry_id=None),
        _reply("m3", "metadata_update", 500, '{"registry_id": "x"}', 1),
    ]
    got = {r.request_key: (r.success, r.body_registry_id) for r in replies.parse_metadata_replies(frame(spark, "registry_response", rows)).collect()}
    assert got == {"m1": (True, 8000001), "m2": (True, None), "m3": (False, None)}


def test_applying_the_same_replies_twice_changes_nothing(spark, sf0001):
    cfg = SyncConfig()
    t = Tables.read(spark, sf0001)
    run = RunContext.start(spark, t, cfg, "idempotence-test", lists=False)
    once = run.write_next_ledger(run.next_ledger(t.ledger))
    twice = apply_responses(once, run.latest, run.new_rows, run.update_rows, run.media_rows, cfg)
    assert spark_rows(once) == spark_rows(twice)
    assert once.count() >= t.ledger.count()


def test_run_summary_lists_every_stage(spark, sf0001):
    t = Tables.read(spark, sf0001)
    summary = {r.stage: r for r in replies.run_summary(replies.latest_replies(t.registry_response)).collect()}
    assert set(summary) == set(replies.STAGES)
    for r in summary.values():
        assert r.total == r.successes + r.failures == len(r.success_ids) + len(r.failure_ids)
        assert r.success_ids == sorted(r.success_ids)


def test_a_file_of_unknown_size_replaces_the_old_size(spark):
    """Made-up rows: one upload whose request is known and has no size, and one whose request is gone."""
    from regsync.operators.ledger_changes import media_refresh_values
    from regsync.plans import flows

    ledger = frame(spark, "ledger", [
        dict(id=i, registry_id=3000000 + i, pub_id=i, filename="old.pdf", size=111) for i in (1, 2)
    ])
    ok = '{"files": [{"media_id": 7, "media_file_id": 8}]}'
    rows = [_reply(f"k{i}", "media_update", 200, ok, i, pub_id=i, registry_id=3000000 + i) for i in (1, 2)]
    latest = replies.latest_replies(frame(spark, "registry_response", rows))
    tables = Tables(**{n: frame(spark, n, []) for n in Tables.__dataclass_fields__})
    cfg = SyncConfig()
    media = spark.createDataFrame([(3000001, 1, "new.pdf", None)], "registry_id long, pub_id long, filename string, file_size long")
    assert media_refresh_values(latest, None, media).count() == 2
    new = flows.with_ordinal(flows.new_submission_candidates(tables, cfg, ledger), flows.NEW_ORDER, cfg)
    updates = flows.with_ordinal(flows.metadata_update_candidates(tables, cfg, ledger), flows.UPDATE_ORDER, cfg)
    got = apply_responses(ledger, latest, new, updates, media, cfg).collect()
    assert {r.id: (r.filename, r.size, r.media_id) for r in got} == {1: ("new.pdf", None, 7), 2: ("old.pdf", 111, 7)}
