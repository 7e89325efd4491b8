"""The best works of a tile, against scores summed word by word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from regsync.operators import related_works
from regsync.operators.related_works import best_works


def made_up_works(n: int) -> pa.Table:
    """Works made up for the test: some words are in most of them, others in few; many scores are equal."""
    draw = np.random.default_rng(5)
    words = [np.unique(np.concatenate([draw.integers(0, 12, 6), draw.integers(100, 400, 3)])) for _ in range(n)]
    lists = [[{"word": int(w), "weight": 1.0 + w % 3} for w in own] for own in words]
    kind = pa.list_(pa.struct([("word", pa.int64()), ("weight", pa.float64())]))
    return pa.table({"pub_id": pa.array(draw.permutation(n) * 3, pa.int64()), "words": pa.array(lists, kind)})


@pytest.mark.parametrize("chunk", [1 << 13, 300])
def test_best_works_equal_sums_word_by_word(monkeypatch, chunk):
    monkeypatch.setattr(related_works, "CHUNK_WORKS", chunk)
    works = made_up_works(1000)
    rows = {r["pub_id"]: {w["word"]: w["weight"] for w in r["words"]} for r in works.to_pylist()}
    asked = works.slice(0, 300)
    expected = []
    for query in sorted(asked.column("pub_id").to_pylist()):
        scores = {i: sum(v for w, v in own.items() if w in rows[query]) for i, own in rows.items() if i != query}
        best = sorted((-score, i) for i, score in scores.items() if score > 0)[:10]
        expected += [(query, i, -score) for score, i in best]
    got = best_works(works, asked, 10)
    assert list(zip(*(c.to_pylist() for c in got.columns), strict=True)) == expected
