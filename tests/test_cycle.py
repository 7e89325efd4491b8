"""A cycle uploads each file with its title, survives failed requests and sends them again next time."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from regsync.config import SyncConfig
from regsync.plans.cycle import sync_cycle
from regsync.sources.loaders import attach_media
from tests.test_templates_caps_and_next_run import eligible_work


def registry(uploads_work: bool):
    """A registry made up for the test; it refuses uploads on demand and checks what it gets."""

    def send(request):
        if request["stage"] == "new_metadata":
            return 200, json.dumps({"registry_id": 3000001, "title": json.loads(request["document"])["title"]})
        if not uploads_work:
            raise ConnectionError("closed")
        assert (request["content"], request["title"]) == (b"%PDF made up", "A report")
        return 200, json.dumps({"files": [{"media_id": 7, "media_file_id": 8}]})

    return send


def counts(result):
    return {r.stage: (r.successes, r.failures) for r in result.summary.where("total > 0").collect()}


def test_failed_upload_comes_back_in_the_next_cycle(spark, tmp_path):
    t, cfg = eligible_work(spark), SyncConfig()
    (tmp_path / "other.pdf").write_bytes(b"x")
    missing = sync_cycle(spark, t, cfg, registry(True), str(tmp_path))
    assert counts(missing) == {"new_metadata": (1, 0), "new_media": (0, 1)}
    (tmp_path / "qt1.pdf").write_bytes(b"%PDF made up")
    refused = sync_cycle(spark, t, cfg, registry(False), str(tmp_path))
    assert counts(refused) == {"new_metadata": (1, 0), "new_media": (0, 1)}

    ledger = refused.next_ledger.withColumn("md5", F.lit(None).cast("string"))
    assert counts(sync_cycle(spark, t.with_(ledger=ledger), cfg, registry(True), str(tmp_path), flows=["new"])) == {}
    again = sync_cycle(spark, t.with_(ledger=ledger), cfg, registry(True), str(tmp_path))
    assert counts(again) == {"media_update": (1, 0)}
    row = again.next_ledger.collect()[0]
    assert (row.registry_id, row.media_response_code, row.media_id) == (3000001, 200, 7)


def test_unknown_flow_is_refused(spark):
    with pytest.raises(ValueError):
        sync_cycle(spark, eligible_work(spark), SyncConfig(), registry(True), "unused", flows=["all"])


def test_files_with_odd_names_are_read(spark, tmp_path):
    names = ["a b.pdf", "café 100%.pdf", "it's #1.pdf"]
    for name in names:
        (tmp_path / name).write_bytes(name.encode())
    requests = spark.createDataFrame(
        [(n, "media_update", f"https://files.example.org/{n}") for n in [*names, "gone.pdf"]],
        "request_key string, stage string, file_url string",
    )
    got = {r.request_key: r.content and bytes(r.content) for r in attach_media(requests, str(tmp_path), 2).collect()}
    assert got == {**{n: n.encode() for n in names}, "gone.pdf": None}
