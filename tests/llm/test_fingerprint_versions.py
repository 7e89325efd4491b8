"""Fingerprints against a plain version of closed syncmers, on texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from regsync.llm import fingerprints
from regsync.llm.fingerprints import INNER, KEPT_BELOW, SAMPLE, K
from regsync.llm.words import mix


def order_of(run: bytes) -> int:
    return int(mix(np.array([int.from_bytes(run, "big")], np.uint64))[0])


def plain_places(data: bytes) -> list[int]:
    """Places whose smallest inner run is the first or the last one."""
    found = []
    for i in range(len(data) - K + 1):
        inner = [order_of(data[j : j + INNER]) for j in range(i, i + K - INNER + 1)]
        if min(inner) in (inner[0], inner[-1]):
            found.append(i)
    return found


def plain_likeness(left: str, right: str) -> float:
    """Longest common order of anchors, by comparing every pair."""
    one, other = ([h for h, _ in fingerprints.anchors(f)] for f in (left, right))
    if left == right:
        return 1.0
    if not one or not other:
        return 0.0
    reach = min(max(KEPT_BELOW - 1, *f) if len(f) >= SAMPLE else 1 << 48 for f in (one, other))
    one, other = ([h for h in f if h <= reach] for f in (one, other))
    best = [[0] * (len(other) + 1) for _ in range(len(one) + 1)]
    for i, a in enumerate(one):
        for j, b in enumerate(other):
            best[i + 1][j + 1] = best[i][j] + 1 if a == b else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1] / len({*one, *other})


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(5)
    made = [" ".join("".join(rng.choices("abcdé", k=5)) for _ in range(n)) for n in (1, 3, 40, 300, 900)]
    half = made[4][: len(made[4]) // 2]
    return ["", "a", "ab " * 40, *made, half + made[3], made[3] + half, made[4].replace("a", "b", 9)]


def test_anchors_equal_a_plain_search(texts):
    for text in texts:
        data = text.encode()
        if len(data) >= K:
            assert fingerprints.syncmers(np.frombuffer(data, np.uint8))[0].tolist() == plain_places(data)


def test_versions_are_compared_row_by_row(spark, texts):
    """Nulls, repeated rows, rows without an id, and columns named like those that are added."""
    rng = random.Random(8)
    pool = [None, *texts]
    rows = [(i if i % 9 else None, rng.choice(pool), "mine", rng.choice(pool), rng.choice(pool)) for i in range(60)]
    rows += rows[:5]
    schema = "doc_id long, text string, fingerprint string, edited string, next string"
    got = fingerprints.compare_versions(spark.createDataFrame(rows, schema), "text", ["edited", "next"])
    expected = Counter()
    for doc_id, text, _, *versions in rows:
        marks = [fingerprints.fingerprint(t) for t in (text, *versions)]
        expected[(doc_id, marks[0], *(x for m in marks[1:] for x in (m, round(plain_likeness(marks[0], m), 9))))] += 1
    found = Counter(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in got.collect())
    assert found == expected
    assert fingerprints.compare_versions(spark.createDataFrame([], schema), "text", ["edited"]).count() == 0
