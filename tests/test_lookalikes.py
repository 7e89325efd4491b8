"""Titles that resemble each other, against a plain comparison of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from regsync.operators.lookalikes import lookalike_works, part_keys

# Titles made up for the test, from few words that all are common.
WORDS = [f"w{i}" for i in range(40)]


def titles(n: int, longest: int) -> list[list[str]]:
    draw = random.Random(7)
    found = []
    for i in range(n):
        if i % 2 and found:
            # A title near the one before.
            changed = [w for w in found[-1] if draw.random() > 0.06]
            found.append(changed + draw.sample(WORDS, draw.choice((0, 0, 1, 2))))
        else:
            found.append(draw.sample(WORDS, draw.randint(1, longest)))
    return found


@pytest.mark.parametrize("longest", [12, 40])
def test_lookalikes_equal_a_comparison_of_all_pairs(spark, longest):
    made = titles(300, longest)
    submitted = [i for i in range(300) if i % 3 == 0]
    expected = {}
    for i, words in enumerate(made):
        if i % 3 and words:
            near = []
            for j in submitted:
                a, b = set(words), set(made[j])
                if b and 5 * len(a & b) >= 4 * len(a | b):
                    near.append((-len(a & b) / len(a | b), j))
            if near:
                best = min(near)
                expected[i] = (best[1], -best[0], len(near))
    publication = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(made)], "pub_id long, title string")
    ledger = spark.createDataFrame([(i,) for i in submitted], "pub_id long")
    got = {r.pub_id: tuple(r)[1:] for r in lookalike_works(publication, ledger).collect()}
    assert len(expected) > 20
    assert got == expected


def test_common_words_alone_bring_no_titles_together(spark):
    draw = random.Random(3)
    made = [(i, sorted(draw.sample(WORDS, 10))) for i in range(400)]
    keys = part_keys(spark.createDataFrame(made, "id long, words array<string>"))
    met = keys.alias("a").join(keys.alias("b"), "key").where(F.col("a.id") < F.col("b.id"))
    # Nearly all of the 79,800 pairs share a word.
    assert met.count() < 2000
