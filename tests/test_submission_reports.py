"""Waiting times, level periods, comment context, event paths and file audit on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np

from regsync.functions.columns import utc_time
from regsync.operators import comment_context, file_audit, submissions
from regsync.operators.trouble_paths import trouble_paths
from regsync.sources.schemas import REVIEW_OUTCOME
from tests.builders import frame


def test_times_with_and_without_offsets(spark):
    texts = ["2026-05-01T10:00:00+00:00", "2026-05-01T10:00:00Z", "2026-05-01T03:00:00.25-07:00", "2026-05-01 10:00:00", "2026-05-01", "soon", None]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(utc_time("t").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    ten = "2026-05-01 10:00:00"
    assert got == [ten, ten, ten + ".25", ten, "2026-05-01 00:00:00", None, None]


def test_waiting_submissions_count_until_the_last_day(spark):
    day = dt.date(2027, 1, 1)
    ledger = [dict(id=i, registry_id=i % 6, pub_id=i % 6, date_stamp=day if i < 6 else dt.date(2020, 1, 1)) for i in range(9)]
    works = [dict(pub_id=i, pub_type=" Report") for i in range(5)]
    reviews = [(0, "released", day + dt.timedelta(3)), (1, "released", day + dt.timedelta(3)), (2, "hidden", day), (3, "released", None)]
    reviews += [(4, "released", day + dt.timedelta(400)), (5, "released", day - dt.timedelta(1))]
    got = submissions.release_waiting_times(
        frame(spark, "ledger", ledger), frame(spark, "publication", works),
        spark.createDataFrame(reviews, REVIEW_OUTCOME), dt.date(2027, 6, 30),
    )
    assert sorted(map(tuple, got.collect())) == [("report", 3, 4, 2, 0.5), ("unknown", 0, 1, 1, 0.0)]


def cut_cost(counts: list[int], cuts: tuple[int, ...]) -> float:
    noise = max(sum((a - b) ** 2 for a, b in zip(counts, counts[1:])) / max(len(counts) - 1, 1) / 2, 1)
    edges = [0, *cuts, len(counts)]
    parts = [counts[a:b] for a, b in zip(edges, edges[1:])]
    return sum(sum((x - sum(p) / len(p)) ** 2 for x in p) + 3 * math.log(len(counts)) * noise for p in parts)


def test_level_periods_equal_trying_all_cuts():
    rng = random.Random(2)
    for _ in range(60):
        n = rng.randrange(1, 11)
        counts = [rng.choice([0, 1]) if i < n // 2 else rng.choice([0, 1, 30]) for i in range(n)]
        cuts = [c for k in range(n) for c in itertools.combinations(range(1, n), k)]
        least = min(cut_cost(counts, c) for c in cuts)
        best = min((c for c in cuts if cut_cost(counts, c) <= least + 1e-9), key=lambda c: (len(c), c))
        assert tuple(a for a, _ in submissions.level_periods(np.array(counts))[1:]) == best


def test_a_planted_break_is_found(spark):
    first = dt.date(2024, 1, 1)
    days = [first + dt.timedelta(weeks=w) for w in range(40) for _ in range(9 if w < 25 else 2)]
    ledger = [dict(id=i, registry_id=i, pub_id=1, date_stamp=d + dt.timedelta(i % 7)) for i, d in enumerate(days)]
    got = submissions.submission_breaks(frame(spark, "ledger", ledger), frame(spark, "publication", [dict(pub_id=1, pub_type="Report")]))
    week = dt.timedelta(weeks=1)
    assert sorted(map(tuple, got.collect())) == [
        ("report", first, first + 24 * week, 9.0), ("report", first + 25 * week, first + 39 * week, 2.0)
    ]


def test_audit_entries_take_the_last_comment_before_them(spark):
    """One record has most of the comments; many times are equal, and some are missing."""
    rng = random.Random(4)

    def time(minute: int | None) -> str | None:
        return None if minute is None else (dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minute)).isoformat()

    comments = [(rng.choice([1, 1, 1, 2]), seq, rng.randrange(200)) for seq in range(300)]
    logs = {i: [rng.choice([None, *range(210)]) for _ in range(20)] for i in (1, 2, 3)}
    records = [dict(registry_id=i, audit_logs=[(time(m), "T", "S", None) for m in at]) for i, at in logs.items()]
    rows = [dict(registry_id=i, seq=s, state="O", date_added=time(m), comments=[(f"text {s}",)]) for i, s, m in comments]
    got = comment_context.audit_comment_context(
        frame(spark, "registry_record", records + records[:1]), frame(spark, "registry_comment", rows + rows[:50])
    )
    expected = {}
    for i, at in logs.items():
        for place, minute in enumerate(at):
            before = [(m, s) for r, s, m in comments if r == i and minute is not None and m <= minute]
            expected[i, place] = f"text {max(before)[1]}" if before else None
    found = got.collect()
    assert len(found) == 60 and {(r.registry_id, r.position): r.comment_text for r in found} == expected


def test_paths_equal_an_exhaustive_search(spark):
    rng = random.Random(6)
    lists = {i: [rng.choice("abcd") for _ in range(rng.randrange(6))] for i in range(80)}
    state = {i: rng.choice([("SV", False), ("R", True), ("R", False), (None, None)]) for i in lists}
    rows = [
        dict(registry_id=i, workflow_status=state[i][0], hidden_flag=state[i][1], audit_logs=[("x", e, None, None) for e in events])
        for i, events in lists.items()
    ]
    rows += [dict(registry_id=99, workflow_status="SV", audit_logs=None), rows[0]]
    lists[99], state[99] = [], ("SV", None)
    bad = {i for i, (status, hidden) in state.items() if status == "SV" or hidden}
    counts: dict[tuple, list[int]] = {}
    for i, events in lists.items():
        for path in {c for k in range(1, 6) for c in itertools.combinations(events, k)}:
            counts.setdefault(path, [0, 0])[i not in bad] += 1
    expected = {p: tuple(n) for p, n in counts.items() if n[0] >= 0.1 * len(bad)}
    got = trouble_paths(frame(spark, "registry_record", rows), 0.1).collect()
    assert {tuple(e.removesuffix(" None") for e in r.path): (r.troubled, r.others) for r in got} == expected
    for r in got:
        assert math.isclose(r.lift, r.troubled / (r.troubled + r.others) / (len(bad) / len(lists)))
    assert trouble_paths(frame(spark, "registry_record", rows[:0])).count() == 0


def test_files_that_differ_from_the_ledger(spark):
    sent = [dict(id=i, registry_id=i, ark="ark:/99999/qtAbc", media_response_code=200) for i in range(5)]
    ledger = [*sent, dict(id=5, registry_id=5, media_response_code=500), dict(id=6, registry_id=6, ark=None, media_response_code=201)]
    ledger += [dict(id=7, registry_id=7, media_response_code=200, media_deleted=True), dict(id=8, registry_id=8)]
    urls = {0: None, 1: ["", None], 2: ["https://x/QTABC.pdf"], 3: ["https://x/qtzzz.pdf", "a", "a"], 5: ["https://x/b"], 6: ["c"], 7: ["d"], 8: []}
    records = [dict(registry_id=i, media=None if u is None else [([(x,) for x in u],), (None,)]) for i, u in urls.items()]
    got = file_audit.registry_file_audit(frame(spark, "ledger", ledger + ledger[:3]), frame(spark, "registry_record", records * 2))
    assert {(r.registry_id, r.problem, tuple(r.file_urls)) for r in got.collect()} == {
        (0, "missing", ()), (1, "missing", ()), (3, "other item", ("a", "https://x/qtzzz.pdf")),
        (5, "unrecorded", ("https://x/b",)), (7, "unrecorded", ("d",)),
    }
