"""Each stage of the corpus pipeline on documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, score string, text string, n_words string, matches string, n_lines int, n_dropped int, passages string, given string, n_chars long, `a.b` int"


def sentence(rng: random.Random, n: int = 12) -> str:
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randrange(3, 9))) for _ in range(n))


def table(spark, texts: list[tuple]):
    """Columns named like those that operators add, all made up."""
    rows = [(i, "s", t, "w", "m", 1, 2, "p", "g", len(t or ""), 7) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Labels for made-up texts, in which one made-up word stands for abuse, and one benchmark item."""
    rng, path = random.Random(2), str(tmp_path_factory.mktemp("tables"))
    labels = [(i, int(i % 4 == 0)) for i in range(1000, 1400)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    item = sentence(rng, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def rows_of(docs) -> list[tuple]:
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=repr)


def test_near_duplicates_keep_every_text_of_a_repeated_id(spark, folder):
    rng = random.Random(3)
    one, two, three = (" ".join(sentence(rng) for _ in range(8)) for _ in range(3))
    near = two + " " + sentence(rng, 3)
    docs = table(spark, [(1, one), (5, one), (5, two), (9, near), (3, three), (3, three), (4, None), (4, None), (6, ""), (None, three)])
    kept = corpus_pipeline.drop_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert texts.count(one) == 1 and texts.count(three) == 1 and texts.count(two) + texts.count(near) == 1
    assert texts.count(None) == 1 and texts.count("") == 1 and len(texts) == 5


def test_recurring_lines_go_and_other_columns_stay(spark, folder):
    rng = random.Random(4)
    line, own = sentence(rng, 20), [sentence(rng, 20) for _ in range(4)]
    docs = table(spark, [(1, line + "\n" + own[0]), (2, own[1] + "\n" + line), (3, line), (4, None), (5, ""), (2, own[2])])
    kept = corpus_pipeline.drop_lines(spark, docs, folder)
    assert rows_of(kept) == rows_of(table(spark, [(1, line + "\n" + own[0]), (2, own[1]), (4, None), (5, ""), (2, own[2])]))
    row = next(r for r in kept.collect() if r.text == own[1])
    assert row.n_chars == len(own[1])
    assert (row.score, row.n_words, row.matches, row.n_lines, row.n_dropped, row.passages, row.given, row["a.b"]) == ("s", "w", "m", 1, 2, "p", "g", 7)


def test_benchmark_passages_go(spark, folder):
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    clean = [(1, "some other text"), (2, None), (2, ""), (None, "more text")]
    docs = table(spark, [*clean, (1, "before " + item.upper() + " after"), (3, item)])
    kept = corpus_pipeline.drop_benchmarks(spark, docs, folder)
    assert kept.columns == docs.columns and rows_of(kept) == rows_of(table(spark, clean))


def test_toxic_texts_go(spark, folder):
    rng = random.Random(5)
    texts = [(i, sentence(rng, 40) + (" zzgrub zzvile zzfoul" * 3 if i % 4 == 0 else "")) for i in range(1000, 1400)]
    odd = [(1, None), (1, ""), (None, sentence(rng, 40))]
    docs = table(spark, texts + odd)
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert rows_of(kept) == rows_of(table(spark, [t for t in texts if t[0] % 4] + odd))


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES])
def test_an_empty_table_gives_an_empty_table(spark, folder, stage):
    assert stage(spark, table(spark, []), folder).count() == 0
