"""Written outputs read back equal what was computed."""

from __future__ import annotations

import json

from regsync import jobs
from regsync.config import SyncConfig
from regsync.operators.nesting import author_lists
from regsync.sources.tables import Tables
from tests.builders import tables


def test_candidates_csv_round_trip(spark, sf001):
    back = jobs.candidates_csv_export(spark, sf001).collect()
    new = jobs.new_submissions(spark, sf001).collect()

    def key(r):
        return (str(r.pub_id), str(r.record_id), r.filename, None if r.file_size is None else str(r.file_size))

    assert sorted(map(key, back)) == sorted(map(key, new))
    t = Tables.read(spark, sf001)
    authors = {r.record_id: r.authors for r in author_lists(t.record_person, SyncConfig()).collect()}
    for r in back:
        expected = authors.get(int(r.record_id))
        if expected is None:
            assert r.authors_json is None
        else:
            assert json.loads(r.authors_json) == [a.asDict() for a in expected]


def test_payload_lines_round_trip(spark, sf001):
    back = {(r.kind, r.ordinal): r for r in jobs.payload_files(spark, sf001).collect()}
    new = [r for r in jobs.new_submissions(spark, sf001).collect() if r.in_batch]
    upd = [r for r in jobs.metadata_updates(spark, sf001).collect() if r.in_batch]
    assert len(back) == len(new) + len(upd)
    for kind, rows in (("NEW", new), ("UPDATE", upd)):
        for r in rows:
            got = back[(kind, r.ordinal)]
            assert got.pub_id == r.pub_id and json.loads(got.document) == json.loads(r.document)


def test_catalog_lands_good_rows_and_quarantines_the_rest(spark, tmp_path):
    from regsync.sources.loaders import GOOD_ROWS, catalog_load
    from regsync.sources.schemas import CATALOG_SCHEMAS

    made_up = tables(
        spark,
        publication=[dict(pub_id=1, title="a"), dict(pub_id=1, title="a"), dict(title="b")],
        grant_link=[dict(grant_id=1), dict(pub_id=2), dict()],
    )
    for name in CATALOG_SCHEMAS:
        getattr(made_up, name).write.parquet(f"{tmp_path}/in/{name}.parquet")
    got = {r[0]: tuple(r[1:]) for r in catalog_load(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()}
    assert set(got) == set(CATALOG_SCHEMAS)
    assert got["publication"] == (3, 2, 1) and got["grant_link"] == (3, 0, 3) and got["lab_user"] == (0, 0, 0)
    landed = spark.read.parquet(f"{tmp_path}/out/publication/{GOOD_ROWS}")
    assert landed.columns == made_up.publication.columns and landed.count() == 2
    bad = spark.read.parquet(f"{tmp_path}/out/quarantine").where("table_name = 'grant_link'").collect()
    assert sorted(r.reason for r in bad) == ["grant_id is null", "grant_id is null; pub_id is null", "pub_id is null"]
