"""Eligibility, nesting and documents on hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import json

from regsync.config import SyncConfig
from regsync.operators import nesting, selection
from regsync.plans import flows
from regsync.sources.ledger import snapshot_frame
from tests.builders import frame, tables

CFG = SyncConfig()
D = dt.date(2026, 3, 1)
T = dt.datetime(2026, 2, 1, 10, 0, 0, 123456)


def _catalog(spark, **extra):
    """Two works with one grant and user each, and repository records with files."""
    base = dict(
        publication=[
            dict(pub_id=1, title=None, pub_type="Journal article ", reporting_date=D, journal="J", canonical_journal_title=None, number="KXL-7"),
            dict(pub_id=2, title="P", pub_type="Poster", reporting_date=D, journal="Journal X", conference_name=""),
        ],
        funding_grant=[dict(grant_id=10, funder_name="USDOE Office"), dict(grant_id=11, funder_name="usdoe lab")],
        grant_link=[dict(grant_id=10, pub_id=1), dict(grant_id=11, pub_id=1), dict(grant_id=10, pub_id=1), dict(grant_id=10, pub_id=2)],
        lab_user=[dict(user_id=5, primary_group="KXL-Physics"), dict(user_id=6, primary_group="kxl"), dict(user_id=7, primary_group="KXNL Visitors")],
        user_link=[dict(user_id=5, pub_id=1), dict(user_id=6, pub_id=1), dict(user_id=5, pub_id=1), dict(user_id=5, pub_id=2)],
        pub_record=[
            dict(record_id=100, pub_id=1, source="campusrepo", repo_id="qa", doi="10.1/A", created_when=T, modified_when=T),
            dict(record_id=200, pub_id=2, source="CampusRepo", repo_id="qb", doi=None, created_when=T, modified_when=T),
            dict(record_id=201, pub_id=2, source="crossref", repo_id=None, doi=None, conference_name="Conf R", created_when=T, modified_when=T),
        ],
        record_file=[
            dict(record_id=100, file_key="x/content/1", filename="a.pdf", size=5, file_url="u"),
            dict(record_id=100, file_key="x/content/1", filename="a.pdf", size=5, file_url="u"),
            dict(record_id=200, file_key="x/content/2", filename="b.pdf", size=7, file_url="u"),
        ],
        record_person=[
            dict(record_id=100, idx=499, property="authors", last_name="Collaboration", first_name="ALPHA"),
            dict(record_id=100, idx=500, property="authors", last_name="Late"),
            dict(record_id=100, idx=1, property="editors", last_name="Smith", email="s@x"),
        ],
    )
    base.update(extra)
    return tables(spark, **base)


def test_repeated_links_and_grants_give_one_eligible_row(spark):
    t = _catalog(spark)
    rows = selection.eligible_works(t, CFG).select("pub_id").collect()
    assert sorted(r[0] for r in rows) == [1, 2]
    funded = {r.pub_id: r.matching_grants for r in selection.funded_works(t, CFG).collect()}
    assert funded == {1: 2, 2: 1}


def test_latest_record_without_file_drops_the_work(spark):
    t = _catalog(
        spark,
        pub_record=[
            dict(record_id=10, pub_id=1, source="campusrepo", repo_id="q10", created_when=T, modified_when=T),
            dict(record_id=11, pub_id=1, source="campusrepo", repo_id="q11", created_when=T, modified_when=T),
        ],
        record_file=[dict(record_id=10, file_key="k/content/x", filename="a.pdf", size=1, file_url="u")],
    )
    assert selection.eligible_candidates(t, CFG).where("pub_id = 1").count() == 0


def test_old_record_with_higher_id_does_not_hide_newer(spark):
    old = dt.datetime(2020, 1, 1)
    t = _catalog(
        spark,
        pub_record=[
            dict(record_id=10, pub_id=1, source="campusrepo", created_when=T, modified_when=T),
            dict(record_id=11, pub_id=1, source="campusrepo", created_when=old, modified_when=T),
        ],
    )
    assert selection.latest_records(t.pub_record, CFG).first().record_id == 10


def test_author_limit_and_org_split(spark):
    t = _catalog(spark)
    authors = nesting.author_lists(t.record_person, CFG).first().authors
    assert [a.idx for a in authors] == [1, 499]
    split = nesting.person_org_split(t.record_person, CFG).first()
    assert [p.last_name for p in split.persons] == ["Smith"]
    assert split.persons[0].email == ["s@x"] and split.persons[0].contributor_type == "Editor"
    assert [(o.name, o.type) for o in split.organizations] == [("ALPHA Collaboration", "AUTHOR")]


def test_org_name_with_dot_first_name(spark):
    rp = frame(spark, "record_person", [dict(record_id=1, idx=0, property="editors", last_name="KORU COLLABORATION", first_name=".")])
    split = nesting.person_org_split(rp, CFG).first()
    assert split.persons == [] and split.organizations[0].name == "KORU COLLABORATION"


def test_documents_follow_mixed_null_rules(spark):
    t = _catalog(spark)
    rows = flows.new_submissions(t, CFG, snapshot_frame(t.ledger)).collect()
    docs = {r.pub_id: json.loads(r.document) for r in rows}
    article = docs[1]
    assert article["product_type"] == "JA" and article["journal_name"] == "J"
    assert article["volume"] is None and "volume" in article and article["title"] is None
    assert article["doi"] == "10.1/A" and "description" not in article
    assert article["identifiers"][-1] == {"type": "RN", "value": "KXNL-KXL-7"}
    # one sponsor per link row, ordered by grant id; the repeated link repeats its sponsor
    assert [(o["type"], o["name"]) for o in article["organizations"]] == [
        ("AUTHOR", "ALPHA Collaboration"),
        ("SPONSOR", "USDOE Office"),
        ("SPONSOR", "USDOE Office"),
        ("SPONSOR", "usdoe lab"),
    ]
    assert article["persons"] == [{"last_name": "Smith", "email": ["s@x"], "type": "CONTRIBUTING", "contributor_type": "Editor"}]
    poster = docs[2]
    assert (poster["product_type"], poster["conference_type"]) == ("CO", "O")
    assert poster["conference_information"] == "Journal X"
    assert "doi" not in poster and poster["persons"] == []
    assert all(r.ordinal == i for i, r in enumerate(sorted(rows, key=lambda r: r.pub_id)))


def test_submitted_doi_in_other_case_is_not_new(spark):
    ledger = [dict(id=1, registry_id=3000000, pub_id=99, doi="10.1/a ", ark="ark:/99999/zz", date_stamp=D)]
    t = _catalog(spark, ledger=ledger)
    got = flows.new_submissions(t, CFG, snapshot_frame(t.ledger)).select("pub_id").collect()
    assert [r[0] for r in got] == [2]
