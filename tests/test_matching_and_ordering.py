"""OR-join rewrites equal the OR form; global ordinals equal a full sort; batch caps."""

from __future__ import annotations


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from regsync.config import SyncConfig
from regsync.operators.matching import drop_submitted, match_submissions
from regsync.operators.ordering import capped_batch, with_global_ordinal

KEYS = st.one_of(st.none(), st.sampled_from(["a", "A ", "b", "c", ""]))
ARK = st.one_of(st.none(), st.sampled_from(["ark:/99999/a", "ark:/99999/B", "ark:/99999/", "short"]))


def _norm(x):
    return None if x is None else x.rstrip(" ").lower()


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    recs=st.lists(st.tuples(KEYS, KEYS, st.integers(1, 3)), min_size=1, max_size=6),
    led=st.lists(st.tuples(KEYS, ARK, st.integers(1, 3), st.integers(1, 3)), max_size=6),
)
def test_rewrites_equal_or_join(spark, recs, led):
    records = spark.createDataFrame(
        [(i, p, d, r) for i, (d, r, p) in enumerate(recs)], "record_id long, pub_id long, doi string, repo_id string"
    )
    ledger = spark.createDataFrame(led, "doi string, ark string, pub_id long, registry_id long")

    def repo(ark):
        return None if ark is None else ark[11:]

    def match(rec, row, keys):
        i, p, d, r = rec
        ld, la, lp, _ = row
        hits = []
        if "doi" in keys:
            hits.append(_norm(d) is not None and _norm(d) == _norm(ld))
        if "repo_id" in keys:
            hits.append(_norm(r) is not None and _norm(repo(la)) is not None and _norm(r) == _norm(repo(la)))
        if "pub_id" in keys:
            hits.append(p == lp)
        return any(hits)

    rec_rows = [(i, p, d, r) for i, (d, r, p) in enumerate(recs)]
    expected_new = sorted(i for rec in rec_rows if not any(match(rec, row, ("doi", "repo_id")) for row in led) for i in [rec[0]])
    got_new = sorted(r.record_id for r in drop_submitted(records, ledger).collect())
    assert got_new == expected_new

    expected_pairs = sorted(
        {(rec[0], row[3]) for rec in rec_rows for row in led if match(rec, row, ("doi", "repo_id", "pub_id"))}
    )
    got_pairs = sorted((r.record_id, r.registry_id) for r in match_submissions(records, ledger).collect())
    assert got_pairs == expected_pairs


def test_global_ordinal_equals_sorted_position(spark):
    rows = [(i % 7, (i * 37) % 101, f"f{i % 3}") for i in range(500)]
    df = spark.createDataFrame(rows, "a long, b long, c string").distinct()
    got = with_global_ordinal(df, ["a", "b", "c"]).collect()
    expected = sorted(set(rows))
    assert [(r.a, r.b, r.c) for r in sorted(got, key=lambda r: r.ordinal)] == expected
    assert sorted(r.ordinal for r in got) == list(range(len(expected)))


def test_capped_batch_normal_and_compat(spark):
    df = spark.createDataFrame(
        [(i, i, None, 10 + i, "f", 1) for i in range(201)],
        "ordinal int, pub_id long, registry_id long, record_id long, filename string, file_size long",
    )
    assert capped_batch(df, "NEW", SyncConfig()).count() == 200
    compat = capped_batch(df, "NEW", SyncConfig(compat=True)).collect()
    assert [(r.position, r.pub_id) for r in compat] == [(0, 200)]
    small = df.where("ordinal < 150")
    assert capped_batch(small, "NEW", SyncConfig(compat=True)).count() == 150


