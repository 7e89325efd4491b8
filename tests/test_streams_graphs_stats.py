"""Streams equal their batch jobs; components equal union-find; estimates meet their bounds."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from regsync import jobs
from regsync.config import SyncConfig
from regsync.operators.estimates import distinct_doi_estimates, file_size_quantiles
from regsync.operators.selection import primary_files
from regsync.sources.tables import Tables
from tests.helpers import spark_rows


def test_reply_stream_equals_batch_fold(spark, sf0001):
    streamed = jobs.response_stream_ledger(spark, sf0001)
    batch = jobs.apply_responses(spark, sf0001)
    assert spark_rows(streamed) == spark_rows(batch)


def test_change_feed_equals_metadata_changes(spark, sf001):
    assert spark_rows(jobs.catalog_change_feed(spark, sf001)) == spark_rows(jobs.metadata_changes(spark, sf001))


def test_comment_monitor_against_python(spark, sf001):
    t = Tables.read(spark, sf001)
    best = {}
    for r in t.registry_comment.distinct().collect():
        key = (r.seq, r.date_added, "" if r.state is None else "\x01" + r.state)
        if r.registry_id not in best or key > best[r.registry_id][0]:
            best[r.registry_id] = (key, r)
    expected = sorted((rid, v[1].seq, v[1].state, v[1].state == "O") for rid, v in best.items())
    got = sorted((r.registry_id, r.last_seq, r.last_state, r.open) for r in jobs.comment_issue_monitor(spark, sf001).collect())
    assert got == expected


def test_identity_groups_equal_union_find(spark, sf001):
    t = Tables.read(spark, sf001)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        parent[find(a)] = find(b)

    ledger = t.ledger.collect()
    records = [r for r in t.pub_record.collect() if r.source.rstrip(" ").lower() == "campusrepo"]
    by_key = defaultdict(list)
    for r in ledger:
        node = ("L", r.id)
        find(node)
        if r.doi is not None:
            by_key[("doi", r.doi.rstrip(" ").lower())].append(node)
        if r.ark is not None:
            by_key[("repo", r.ark[11:].lower())].append(node)
        by_key[("pub", r.pub_id)].append(node)
        by_key[("reg", r.registry_id)].append(node)
    held = {("doi", None if r.doi is None else r.doi.rstrip(" ").lower()) for r in records}
    held |= {("repo", None if r.repo_id is None else r.repo_id.lower()) for r in records}
    held |= {("pub", r.pub_id) for r in records}
    for key, nodes in by_key.items():
        if key[0] == "reg" or key in held:
            for n in nodes[1:]:
                union(nodes[0], n)
    for r in records:
        node = ("R", r.record_id)
        for key in (
            ("doi", None if r.doi is None else r.doi.rstrip(" ").lower()),
            ("repo", None if r.repo_id is None else r.repo_id.lower()),
            ("pub", r.pub_id),
        ):
            if key[1] is not None and key in by_key:
                union(node, by_key[key][0])
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    expected = []
    for members in groups.values():
        ids = [n[1] for n in members if n[0] == "L"]
        recs = len({n[1] for n in members if n[0] == "R"})
        for i in ids:
            expected.append((i, min(ids), len(ids), recs))
    got = [tuple(r) for r in jobs.submission_identity_groups(spark, sf001).collect()]
    assert sorted(got) == sorted(expected)


def test_distinct_doi_estimates_within_bounds(spark, sf001):
    t = Tables.read(spark, sf001)
    exact = defaultdict(set)
    records = defaultdict(int)
    for r in t.pub_record.collect():
        src = r.source.strip().lower()
        records[src] += 1
        if r.doi is not None:
            exact[src].add(r.doi.strip().lower())
    for r in distinct_doi_estimates(t.pub_record).collect():
        n = len(exact[r.source])
        assert r.records == records[r.source]
        if n <= 1000:
            assert r.distinct_dois == n
        else:
            assert abs(r.distinct_dois - n) <= 0.05 * n


def test_file_size_quantiles_rank_bounds(spark, sf001):
    t = Tables.read(spark, sf001)
    sizes = defaultdict(list)
    for r in primary_files(t.record_file).collect():
        if r.size is not None:
            sizes[None if r.file_extension is None else r.file_extension.lower()].append(r.size)
    for r in file_size_quantiles(t.record_file).collect():
        values = sorted(sizes[r.file_extension])
        n = len(values)
        assert r.files == n
        tol = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, v in enumerate(values, start=1) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= tol + 1


def test_risk_model_scores_every_submission(spark, sf001):
    from regsync.operators.risk_model import finished_reviews, registry_states, release_risk, risk_features
    from regsync.sources.tables import read_table

    t = Tables.read(spark, sf001)
    ids = sorted(r.id for r in t.ledger.select("id").collect())
    reviews = finished_reviews(read_table(spark, sf001, "review_outcome"))
    least = {"states": 0.0, "reviews": 0.65}
    for name, outcomes in (("states", registry_states(t.registry_record)), ("reviews", reviews)):
        scored, auc = release_risk(
            risk_features(t.ledger, outcomes, t.publication, t.pub_record, t.record_file, t.record_person, SyncConfig())
        )
        rows = scored.collect()
        assert sorted(r.id for r in rows) == ids
        assert any(r.label is None for r in rows)
        assert all(0.0 <= r.risk <= 1.0 for r in rows)
        # The registry's states hardly depend on the features, the reviews do.
        assert least[name] <= auc <= 1.0


def test_risk_model_finds_a_known_signal(spark):
    from regsync.operators.risk_model import NUMERIC_FEATURES, release_risk

    # features made up for the test: a failed upload decides nine labels in ten
    rows = spark.range(2000).select(
        "id", F.col("id").alias("registry_id"), F.col("id").alias("pub_id"), F.lit("report").alias("pub_type"),
        ((F.col("id") % 2 == 0) == (F.pmod(F.hash("id"), F.lit(10)) > 0)).cast("double").alias("label"),
        *[(F.col("id") % 2 == 0).cast("double").alias(c) if c == "media_failed" else F.lit(1.0).alias(c)
          for c in NUMERIC_FEATURES],
    )
    scored, auc = release_risk(rows)
    again, _ = release_risk(rows.repartition(5))
    assert auc > 0.8
    held_out = {r.id for r in scored.where("is_test").collect()}
    assert held_out == {r.id for r in again.where("is_test").collect()}
    assert 400 < len(held_out) < 600
