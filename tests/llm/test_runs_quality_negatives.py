"""Periodic runs, quality rules and hard negatives against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from regsync.llm import hard_negatives, periodic_runs, quality

SCHEMA = "doc_id long, text string, runs string, quality string"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs, by trying every period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            run = words[start : start + length]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            at += at == start
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and long texts, repeated rows and clashing column names, all made up."""
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "a " * 40, "ab  cd\n" * 9 + "ab", "x " * 5, "\x00 " * 7, "é ü " * 6]
    for i in range(150):
        n = rng.randrange(80)
        words = [rng.choice(["a", "A", "b", "c|", "éß", f"w{i}"][: rng.choice([1, 2, 3, 6])]) for _ in range(n)]
        start, period = rng.randrange(n + 1), rng.randrange(1, 9)
        tail = [words[start + (j - start) % period] if start + period <= n else words[j] for j in range(start, n)]
        texts.append(rng.choice(["", "\n"]) + rng.choice([" ", "\n", " \t"]).join(words[:start] + tail))
    long = " ".join(f"word{i % 4999}" for i in range(40_000))
    texts += [long, long, texts[5]]
    rows = [(i if i % 50 else None, t, "mine", "mine") for i, t in enumerate(texts)]
    rows += rows[4:6]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), rows


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_runs_equal_trying_every_period(odd):
    docs, rows = odd
    got = Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic_runs.periodic_runs(docs).collect())
    expected = Counter()
    for doc_id, text, *_ in rows:
        words = words_of(text)
        runs = plain_runs(words) if len(words) < 10_000 else [(0, 40_000, 4999)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected[doc_id, len(words), tuple(runs), " ".join(w for i, w in enumerate(words) if i not in dropped)] += 1
    assert got == expected
    assert sum(len(runs) for _, _, runs, _ in got) > 50


def test_traits_equal_a_plain_count(odd):
    docs, rows = odd
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_echoes")
    got = Counter(tuple(r) for r in quality.text_traits(docs).select("doc_id", *names).collect())
    expected = Counter()
    for doc_id, text, *_ in rows:
        words, lines = words_of(text), [line for line in (text or "").split("\n") if words_of(line)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        echoes = sum(a == b for a, b in zip(words, words[1:]))
        counts = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), len(set(words)), echoes)
        expected[(doc_id, *counts)] += 1
    assert got == expected


def test_votes_tell_faulty_texts_from_good_ones_without_labels(spark):
    """Made-up texts of three kinds: sentences, tables of symbols, and shouting."""
    rng = random.Random(7)

    def sentence() -> str:
        return " ".join("".join(rng.choices("etaoinshr", k=rng.randrange(3, 8))) for _ in range(12)).capitalize() + "."

    good = ["\n".join(sentence() for _ in range(12)) for _ in range(300)]
    faulty = [t.replace(" ", " | ") for t in good[:20]] + [t.upper().replace(" ", "!! ") for t in good[20:40]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(good + faulty)], "doc_id long, text string")
    scores = {r.doc_id: r.quality for r in quality.text_quality(docs).collect()}
    assert all((scores[i] >= 0.5) == (i < 300) for i in scores)


def test_a_rule_that_objects_to_good_texts_loses_its_say(spark):
    """Made-up votes: one rule objects at random to half of all texts, the others agree with each other."""
    rng = random.Random(1)
    rules = [quality.Rule(n, "true", "false") for n in ("noisy", "one", "two", "three")]
    rows = [(rng.choice([-1, 1]), *[-1 if i % 10 == 0 else 1] * 3) for i in range(2000)]
    votes = spark.createDataFrame(rows, ", ".join(f"{r.name} int" for r in rules))
    accuracies = quality.fit_votes(votes, rules).accuracies
    assert accuracies["noisy"] < min(accuracies[n] for n in ("one", "two", "three"))


def plain_negatives(rows: list[tuple], every: int) -> list[tuple]:
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows]

    def score(a, b):
        return sum(x * y for x, y in zip(a[2], b[2], strict=False))

    found = []
    for anchor in (r for r in rows if r[0] % every == 0):
        ranked = sorted((r for r in rows if r[0] != anchor[0]), key=lambda r: (-score(anchor, r), r[0]))
        for positive in [r for r in ranked if r[1] == anchor[1]][:5]:
            top = score(anchor, positive)
            below = [r for r in ranked if r[1] != anchor[1] and 80 * top <= 100 * score(anchor, r) <= 100 * top][:5]
            found += [(anchor[0], positive[0], k, r[0], top, score(anchor, r)) for k, r in enumerate(below, 1)]
    return sorted(found)


def test_hard_negatives_equal_scoring_everything(spark, monkeypatch):
    """Made-up vectors with many equal ones, ties, shorter ones, and rows that take no part."""
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", 10)
    rng = random.Random(11)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.3, 0.5]) for _ in range(4)], rng.randrange(3)) for i in range(400)]
    rows += [(i, [0.5, 0.5, 0.25, 0.25], i % 3) for i in range(400, 600)] + [(600, [0.5, 0.5], 1), (601, [], 2)]
    odd = [(None, [0.5] * 4, 1), (700, None, 1), (720, [0.5] * 4, None), (740, [0.5, None, 0.5, 0.5], 1)]
    odd += [(760, [0.5, math.nan, 0.5, 0.5], 1), (780, [math.inf] * 4, 1), rows[20], rows[33]]
    schema = "vec_id long, embedding array<float>, label int"
    table = spark.createDataFrame(rows + odd, schema).withColumns({"score": F.lit("x"), "rank": F.lit("y")})
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 20 == 0)
    expected = plain_negatives(rows, 20)
    assert len(expected) > 300
    assert sorted(map(tuple, got.collect())) == expected


def test_large_components_are_scored_exactly(spark):
    rows = [(0, [3000.0, 1.0], 0), (1, [3000.0, 1.0], 0), (2, [3000.0, 0.99], 1), (3, [2999.996, 1.0], 1), (4, [-3e5, 2e5], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, 20)


def test_empty_tables_give_empty_results(spark, empty):
    assert periodic_runs.periodic_runs(empty).count() == 0
    assert quality.text_quality(empty).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(vectors, F.lit(True)).count() == 0
    lonely = spark.createDataFrame([(0, [0.5], 1), (1, [0.5], 2)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(lonely, F.lit(True)).count() == 0
