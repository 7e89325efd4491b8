"""Templates keep their fields, caps can be off, failed calls become replies, failures come back."""

from __future__ import annotations

import datetime as dt
import json

from regsync.config import SyncConfig
from regsync.operators.matching import drop_submitted
from regsync.operators.outbox import FAILED_CALL, deliver
from regsync.plans import flows
from regsync.plans.next_run import media_uploads, next_run_requests
from regsync.sources.ledger import snapshot_frame
from tests.builders import frame, tables

WHEN = dt.datetime(2026, 11, 1)


def eligible_work(spark, **more):
    """One eligible work with a downloadable file and no DOI or abstract."""
    rows = dict(
        publication=[dict(pub_id=1, title="A report", pub_type="Report", reporting_date=dt.date(2026, 10, 5))],
        pub_record=[dict(record_id=10, pub_id=1, source="campusrepo", repo_id="qt1", created_when=WHEN, modified_when=WHEN)],
        record_file=[dict(record_id=10, file_key="a/content/b", filename="b.pdf", file_extension="pdf", size=5, file_url="u")],
        record_person=[dict(record_id=10, idx=i, property="authors", last_name=f"N{i}", first_name="F") for i in (0, 700)],
        funding_grant=[dict(grant_id=1, funder_name="USDOE")],
        grant_link=[dict(grant_id=1, pub_id=1)],
        lab_user=[dict(user_id=1, primary_group="KXL-a")],
        user_link=[dict(user_id=1, pub_id=1)],
    )
    return tables(spark, **{**rows, **more})


def _document(spark, cfg):
    t = eligible_work(spark)
    return json.loads(flows.new_submissions(t, cfg, snapshot_frame(t.ledger)).collect()[0].document)


def test_template_fields_stay(spark):
    template = {
        "doi": "10.1/given", "site": "lab", "title": "overwritten",
        "identifiers": [{"type": "CN", "value": "7", "note": "kept"}],
        "persons": [{"last_name": "Keeper", "orcid": "0"}],
        "organizations": [{"name": "Lab", "type": "RESEARCHING", "ror_id": "r"}],
    }
    doc = _document(spark, SyncConfig(template_json=json.dumps(template)))
    assert (doc["doi"], doc["site"], doc["title"]) == ("10.1/given", "lab", "A report")
    for name in ("identifiers", "persons", "organizations"):
        assert doc[name][0] == template[name][0]
    assert [p["last_name"] for p in doc["persons"]] == ["Keeper", "N0"]


def test_no_person_limit_lists_everyone(spark):
    people = _document(spark, SyncConfig(person_limit=None))["persons"]
    assert [p["last_name"] for p in people] == ["N0", "N700"]


def test_no_batch_size_sends_every_row(spark):
    rows = spark.range(500).withColumnRenamed("id", "pub_id")
    assert flows.with_ordinal(rows, ["pub_id"], SyncConfig()).where("in_batch").count() == 200
    assert flows.with_ordinal(rows, ["pub_id"], SyncConfig(batch_size=None)).where("in_batch").count() == 500


def test_records_without_keys_are_not_submitted(spark):
    records = spark.createDataFrame(
        [(1, None, None), (2, "10.1/a ", None), (3, None, "qt3"), (4, "", "qt4")],
        "pub_id bigint, doi string, repo_id string",
    )
    ledger = frame(spark, "ledger", [dict(id=1, registry_id=5, doi="10.1/A"), dict(id=2, registry_id=6, ark="ark:/99999/QT3"),
                                     dict(id=3, registry_id=7)])
    assert sorted(r.pub_id for r in drop_submitted(records, ledger).collect()) == [1, 4]


def test_failed_call_becomes_a_reply(spark):
    def send(request):
        if request["pub_id"] == 2:
            raise TimeoutError("no answer")
        return 200, "{}"

    requests = spark.createDataFrame(
        [(str(i), "metadata_update", i, i) for i in range(5)],
        "request_key string, stage string, pub_id bigint, registry_id bigint",
    )
    got = {r.pub_id: (r.status, r.body) for r in deliver(requests, send, 2).collect()}
    assert got.pop(2) == (FAILED_CALL, "TimeoutError: no answer")
    assert set(got) == {0, 1, 3, 4} and set(got.values()) == {(200, "{}")}


def _next(spark, *answers):
    replies = [
        dict(request_key=str(n), stage=stage, pub_id=1, registry_id=rid, status=status, body=body, received_at=WHEN)
        for n, (stage, rid, status, body) in enumerate(answers)
    ]
    rows = next_run_requests(spark, eligible_work(spark, registry_response=replies), SyncConfig()).collect()
    return [(r.stage, r.registry_id, r.method, r.retried) for r in rows]


def test_next_run_sends_failures_again(spark):
    # replies made up for the test
    accepted = ("new_metadata", None, 200, '{"registry_id": 3000001}')
    stored = ("new_media", 3000001, 200, '{"files": [{"media_id": 7, "media_file_id": 8}]}')
    assert _next(spark) == [("new_metadata", None, "POST", False)]
    assert _next(spark, ("new_metadata", None, 500, "{}")) == [("new_metadata", None, "POST", True)]
    assert _next(spark, accepted, ("new_media", 3000001, 500, "{}")) == [("media_update", 3000001, "POST", True)]
    assert _next(spark, accepted, stored) == []


def test_uploads_carry_the_last_file_fetched_whole(spark):
    # replies and downloads made up for the test
    answers = (("new_metadata", None, 200, '{"registry_id": 3000001}'), ("new_media", 3000001, 500, "{}"))
    replies = [
        dict(request_key=str(n), stage=stage, pub_id=1, registry_id=rid, status=status, body=body, received_at=WHEN)
        for n, (stage, rid, status, body) in enumerate(answers)
    ]
    work = eligible_work(spark, registry_response=replies)

    def uploads(*downloads):
        files = spark.createDataFrame(downloads, "download_id bigint, file_url string, status int, content binary")
        return media_uploads(spark, work, files, SyncConfig()).collect()

    (waiting,) = uploads((1, "elsewhere/x.pdf", 200, b"x"), (2, None, 200, b"y"))
    assert (waiting.missing, waiting.content, waiting.retried, waiting.registry_id) == (True, None, True, 3000001)
    url = f"{SyncConfig().file_url_prefix}qt1/qt1.pdf"
    (ready,) = uploads((1, url, 200, b"old"), (2, url, 200, b"new"), (3, url, 503, b"<html>"), (4, url, 200, None))
    assert (ready.missing, bytes(ready.content), ready.method) == (False, b"new", "POST")
    assert url.endswith("/" + ready.upload_name)
