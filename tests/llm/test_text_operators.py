"""The text operators on small rows made up for the tests, odd ones included, against plain Python versions."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pytest
from pyspark.sql import functions as F

from regsync.llm import (
    decontamination,
    fingerprints,
    language,
    language_model,
    licenses,
    line_templates,
    near_duplicates,
    packing,
    toxicity,
    warc,
)
from regsync.llm.words import SPACED, WordHasher, text_blocks

SCHEMA = "doc_id long, text string, score string, n_words string"
LONG = " ".join(f"word{i % 977}x{i % 13}" for i in range(40_000))


def words(n: int, seed: int) -> list[str]:
    random = np.random.default_rng(seed)
    return ["".join(random.choice(list("abcdefghij"), 5)) for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and very long texts, repeated rows, and columns named like those that operators add."""
    base = " ".join(words(60, 1))
    rows = [(1, base), (1, base), (2, base), (3, None), (4, ""), (5, " \n"), (6, "a"), (None, base), (None, None)]
    rows += [(7, LONG), (8, "é " * 7), (9, "0 1 2 3")]
    return spark.createDataFrame([(i, t, "mine", None) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_match_a_regular_expression():
    texts = ["Ab c,É x", "", None, "\tzz\n\nq\x0b1", "x", "x"]
    hasher, seen = WordHasher(SPACED), {}
    for block in text_blocks(pa.array(texts), 8):
        found = hasher.words(block)
        for d in range(len(block)):
            own = found.hashes[found.bounds[d] : found.bounds[d + 1]]
            expected = re.findall(r"[^\x20\x09-\x0D]+", (texts[block.first + d] or ""))
            assert len(own) == len(expected)
            for word, value in zip(expected, own, strict=True):
                assert seen.setdefault(word.replace("A", "a"), value) == value
    assert len(set(seen.values())) == len(seen)


def test_near_duplicates_match_brute_force(spark):
    texts = {}
    for family in range(12):
        base = words(40 + 12 * family, family)
        for copy in range(8):
            own = list(base)
            for place in range(copy):
                own[(7 * place + copy) % len(own)] = f"edit{copy}{place}"
            texts[family * 8 + copy] = " ".join(own)
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(spark.createDataFrame(texts.items(), "doc_id long, text string")).collect()}
    sets = {i: {tuple(t.split()[j : j + 5]) for j in range(len(t.split()) - 4)} for i, t in texts.items()}
    root = {i: i for i in texts}
    for a, b in itertools.combinations(texts, 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in texts
    }


def test_links_within_blocks():
    sets = [np.arange(0, 100), np.arange(5, 105), np.arange(1000, 1010), np.arange(0, 99)]
    found = near_duplicates.links_within(np.array([0, 1, 2, 0]), sets, np.zeros(4), 75)
    assert found.tolist() == [[0, 1], [1, 3]]
    found = near_duplicates.links_within(np.array([0, 1, 2, 0]), sets, np.array([0, 0, 1, 1]), 75)
    assert found.tolist() == [[1, 3]]


def test_likelihood_estimate_is_near_the_truth():
    n, shared = 4000, 2400
    pool = np.random.default_rng(3).integers(0, 1 << 63, 2 * n - shared, np.int64).astype(np.uint64)
    rows = near_duplicates.registers(np.concatenate([pool[:n], pool[-n:]]), np.array([0, n, 2 * n]))
    estimate = near_duplicates.likeliest_similarity(rows[:1], rows[1:], np.array([n]), np.array([n]))[0]
    assert abs(estimate - shared / (2 * n - shared)) < 0.08


def test_near_duplicates_of_odd_rows(odd, empty):
    rows = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(odd).collect()}
    assert {(1, 56, 1, True), (2, 56, 1, False), (3, 0, 3, True), (4, 0, 4, True), (None, 56, None, True)} <= rows
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_decontamination_matches_brute_force(spark, odd, empty):
    item = words(25, 5)
    items = [(1, " ".join(item)), (2, "Short, ITEM"), (3, None), (None, " ".join(item[3:14]))]
    docs = [(1, "x " + ", ".join(item[2:16]).upper() + " y"), (2, "a short item. short item"), (3, "shortitem"), (4, " ".join(item[:9]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.contamination(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1][1:] == (16, 14, 1, digest("1"), True)
    assert got[2][1:] == (5, 4, 1, digest("2"), True)
    assert got[3][1:] == (1, 0, 0, digest(""), False)
    assert not got[4].contaminated
    matches = decontamination.benchmark_matches(odd, benchmark)
    assert matches.count() == odd.count() and matches.where("score = 'mine'").count() == odd.count()
    assert decontamination.contamination(odd, benchmark.limit(0)).where("contaminated").count() == 0
    assert decontamination.contamination(empty, benchmark).count() == 0


def test_match_offsets_point_into_the_original(spark):
    text = "é!! One  TWO three"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    match = decontamination.benchmark_matches(docs, spark.createDataFrame([(1, "one two")], "item_id long, text string")).first().matches[0]
    assert text.encode()[match.start : match.end].decode() == "One  TWO"


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_packing_round_trip(odd, empty, tokenizer_dir):
    from tokenizers import Tokenizer

    docs = odd.where("doc_id is not null").dropDuplicates(["doc_id"])
    full = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    rows = packing.pack(packing.token_pieces(docs, tokenizer_dir)).collect()
    assert all(r.score == "mine" for r in rows)
    for doc in docs.collect():
        own = sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*full.encode(doc.text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in group:
            assert r.offset == end
            end += r.length
        assert end <= 2048
    assert packing.pack(packing.token_pieces(empty, tokenizer_dir)).count() == 0


def test_window_plan_uses_up_the_histogram_with_little_room():
    histogram = {k: 900 // k + 3 for k in range(1, 257)}
    plan = packing.plan_windows(histogram)
    used = Counter()
    for way, times in plan:
        assert sum(way) <= 256
        used.update({k: n * times for k, n in Counter(way).items()})
    assert used == histogram
    assert sum(k * n for k, n in histogram.items()) > 0.97 * 256 * sum(times for _, times in plan)


def test_language_is_learned_and_odd_texts_are_undetermined(spark, odd):
    random = np.random.default_rng(1)
    kinds = {"aa": "abcde", "bb": "vwxyz"}
    rows = [(i, " ".join("".join(random.choice(list(kinds[k]), 4)) for _ in range(20)), k) for i in range(200) for k in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(docs.where("doc_id < 150"))
    got = language.predict_language(docs.where("doc_id >= 150"), model)
    assert got.where("lang_pred = lang").count() == 50
    strange = {r.doc_id: r for r in language.predict_language(odd, model).collect()}
    assert all((strange[i].lang_pred, strange[i].score) == ("und", 0.0) for i in (3, 4, 5, 9))
    nothing = language.train_language_model(docs.limit(0))
    assert language.predict_language(docs, nothing).where("lang_pred != 'und'").count() == 0


def test_segments_match_a_quadratic_search():
    random = np.random.default_rng(2)
    for _ in range(200):
        scores = random.normal(-0.3, 2, 30).round(2)
        sums = np.concatenate([[0], np.cumsum(scores)])
        best = max(sums[j] - sums[i] for i in range(30) for j in range(i + 1, 31))
        found = toxicity.best_segments(scores)
        if best >= toxicity.LEAST_SUM:
            assert max(s for _, _, s in found) == pytest.approx(best)
        assert all(sums[b] - sums[a] == pytest.approx(s) for a, b, s in found)
        assert all(b <= c for (_, b, _), (c, _, _) in itertools.pairwise(found))


def test_toxicity_is_learned(spark, odd):
    # Invented insults among invented words.
    rows, labels = [], []
    for i in range(300):
        own = words(40, i)
        if i % 5 == 0:
            own[10] = own[25] = ("zonk", "blurgh")[i % 2]
        rows.append((i, " ".join(own)))
        labels.append((i, int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame([*labels, (None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(docs.where("doc_id < 200"), marks)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs.where("doc_id >= 200"), model).collect()}
    assert all((r.score >= 0.3) == (i % 5 == 0) for i, r in got.items())
    assert any(p.first <= 10 < p.end for p in got[200].passages)
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd, model).collect())
    unlabelled = toxicity.train_toxicity_model(docs, marks.limit(0))
    assert toxicity.score_toxicity(docs, unlabelled).where("score >= 0.3").count() == 0


def test_separate_toxic_passages_are_all_found():
    # a model made up for the test: six words are toxic, all others clean
    hasher = toxicity.WordHasher(toxicity.ALNUM)
    bad = ["vile", "scum", "filth", "rot", "grim", "hex"]

    def block(texts):
        return next(iter(toxicity.text_blocks(pa.array(texts))))

    features, _, _ = toxicity._features(hasher, block([" ".join(bad)]))
    hashes = np.sort(features[-1])
    model = toxicity.ToxicityModel(hashes, np.full(len(hashes), 2.0))
    clean = " ".join(f"w{i}" for i in range(60))
    ((_, apart),) = toxicity._segments(hasher, model, block([" ".join([clean, " ".join(bad)] * 6)]))
    assert len(apart) == 6 and len({total for _, _, total in apart}) == 1
    ((_, junk),) = toxicity._segments(hasher, model, block(["scum " * 200]))
    assert sum(total for _, _, total in junk) < apart[0][2]


def test_recurring_templates_keep_their_first_line(spark, odd, empty):
    notice = "Accept all {} cookies to go on"
    long = words(60, 9)
    varied = [*long[:50], "other", *long[51:]]
    rows = [(1, f"own line here\n{notice.format(12)}"), (2, f"{notice.format(7)}\nnew words stand here\nok"), (3, " ".join(long)), (4, " ".join(varied) + "\nok")]
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[0][1] and got[3].text == rows[2][1]
    assert (got[2].text, got[2].n_lines, got[2].n_dropped) == ("new words stand here\nok", 3, 1)
    assert got[4].text == "ok"
    strange = line_templates.drop_recurring_lines(odd)
    assert strange.count() == odd.count() and strange.agg(F.sum("n_dropped")).first()[0] == 0
    assert line_templates.drop_recurring_lines(empty).count() == 0


def test_short_templates_go_where_several_documents_have_them(spark):
    names = ["Anna", "Tom", "Li", "Zoe"]
    rows = [(i, f"Posted by {name} in News\nRead more\n}}\n\n{' '.join(words(9, i))}") for i, name in enumerate(names)]
    # Two documents that agree by chance keep their lines.
    rows += [(10, "She went to town early\nGood night"), (11, "She went to bed early\nGood night")]
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].text for i in (0, 10, 11)] == [rows[i][1] for i in (0, 4, 5)]
    assert all(got[i].text == "}\n\n" + " ".join(words(9, i)) for i in (1, 2, 3))


def test_templates_may_have_several_fields(spark):
    # log lines made up for the test
    names, towns = ["Anna", "Tom", "Anna", "Kim", "Lee"], ["Paris", "Rome", "Oslo", "Oslo", "Bonn"]
    said = "The member {} logged in today from the town of {} using our site"
    other = "The member {} would rather not say which {} gave that old boat away"
    rows = [(i, said.format(n, t) + f"\n{' '.join(words(14, i))}") for i, (n, t) in enumerate(zip(names, towns, strict=True))]
    rows += [(9, said.format("Max", "Nice")), (9, said.format("Max", "Nice")), (10, other.format("Max", "aunt"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs).collect()}
    assert [got[i].n_dropped for i in (0, 1, 2, 3, 4, 9, 10)] == [0, 1, 1, 1, 1, 1, 0]
    assert all(got[i].text == " ".join(words(14, i)) for i in (1, 2, 3, 4))


def test_large_leaves_drop_the_same_lines_as_small_ones(spark, monkeypatch):
    # notices made up for the test
    notes = ["The member {} logged in today from the town of {} using our site", "Posted by {} in {}", "Read more"]
    rows = [(i % 37, "\n".join(n.format(*words(2, i * 3 + k)) for k, n in enumerate(notes)) + f"\n{' '.join(words(9, i))}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = []
    for most in (1 << 18, 20, 0):
        monkeypatch.setattr(line_templates, "LEAF_LINES", most)
        found.append(sorted(map(tuple, line_templates.drop_recurring_lines(docs).collect())))
    assert sum(row[-1] for row in found[0]) > 60
    assert found[0] == found[1] == found[2]


def test_lines_move_once_to_their_leaf(spark):
    rows = [(i, f"The member {i} of this old club lives in a town by the sea") for i in range(9)]
    lines = line_templates.split_lines(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id _id", "xxhash64(text) _text", "text"))
    dropped = line_templates.recurring_in_leaves(lines).distinct()
    assert dropped.count() == 8
    moved = line_templates.recurring_in_leaves(lines)._jdf.queryExecution().executedPlan().toString()
    assert moved.count("Exchange") == 1


def test_only_leaves_with_different_lines_are_taken_apart(spark):
    # Lines made up for the test: one that all texts have, one that varies, and one of each text's own.
    notice, said = "One notice for{}all of you", "The member {} of this old club lives in a town by the sea"
    rows = [(i, f"{notice.format(gap)}\n{said.format('abcd'[i])}\n{' '.join(words(9, i))}") for i, gap in enumerate([" ", "  ", "\t", " \r "])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    lines = line_templates.split_lines(docs.selectExpr("doc_id _id", "xxhash64(text) _text", "text"))
    assert line_templates.word_places(lines).count() == 4 + 4 * len(said.split())
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert got == {0: rows[0][1]} | {i: " ".join(words(9, i)) for i in (1, 2, 3)}


def test_licenses(spark, odd):
    texts = {
        1: "Licensed under CC BY-NC 4.0. All rights reserved, cc by",
        2: "Released under the Apache License, Version 2.0.",
        3: "SPDX-License-Identifier: MIT",
        4: "We admit nothing about licensed bars.",
    }
    got = {r.doc_id: r for r in licenses.license_summary(spark.createDataFrame(texts.items(), "doc_id long, text string")).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word) == (12, 3, 2, 10)
    assert got[1].base_labels == "cc-by,reserved" and "cc-by-nc-4.0" in got[1].labels.split(",")
    assert [got[i].labels for i in (2, 3, 4)] == ["apache-2.0", "mit", ""]
    assert (got[3].score, got[4].score, got[4].first_word) == (1.0, 0.0, None)
    assert licenses.license_statements(odd).where("n_words is not null").count() == odd.count()


def test_licenses_are_found_without_the_word_licence(spark):
    texts = {
        "Released under the MIT.": "mit",
        "Distributed under the terms of the BSD.": "bsd",
        "Available under the EUPL 1.2": "eupl-1.2",
        "Published under the ISC": "isc",
    }
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    got = licenses.license_summary(docs).orderBy("doc_id").collect()
    assert all(label in r.labels.split(",") and r.score == 0.9 for r, label in zip(got, texts.values(), strict=True))


def test_licence_texts_and_headers_are_found(spark, empty):
    texts = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
        "you may not use this file except in compliance with the License.": "apache-2.0",
        "it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either "
        "version 3 of the License": "gpl-3.0",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "See https://creativecommons.org/licenses/by-sa/4.0/ for more": "cc-by-sa",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International": "cc-by-nc-sa",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted": "isc",
    }
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    got = licenses.license_summary(docs).orderBy("doc_id").collect()
    for row, label in zip(got, texts.values(), strict=True):
        assert label in row.labels.split(",") and row.score >= 0.9
    assert licenses.license_summary(empty).count() == 0


def test_every_licence_statement_has_its_place(spark):
    text = "GPL 2.0 for the core and the rest GPL, x GPL"
    (row,) = licenses.license_statements(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(d.start, d.end, d.label) for d in row.detections] == [(0, 3, "gpl-2.0"), (9, 10, "gpl"), (11, 12, "gpl")]


def test_every_signature_holds_its_word_within_reach():
    # Optional parts are left out or kept, and of alternatives the longest is taken.
    for label, word, pattern in licenses.SIGNATURES:
        plain = re.sub(r"\(\?:([^()]*)\)\??", lambda m: max(m[1].split("|"), key=len), pattern)
        for way in re.sub(r"\[(.)[^]]*\]|(.)\?", r"\1\2", plain).split("|"):
            places = [i for i, w in enumerate(way.split()) if w == word]
            assert any(i <= licenses.REACH and len(way.split()) - i <= licenses.REACH + 1 for i in places), (label, way)


def test_archives_round_trip_in_small_ranges(spark, tmp_path):
    page = "<p>" + "same " * 50 + "</p>"
    rows = [(1, "http://a.example/é x", page), (2, None, page), (3, "u", "tiny"), (4, "u", "tiny"), (5, "u", None), (None, "u", page)]
    rows += [(10 + i, f"u{i}", " ".join(words(300, i)) + "\x1f\x08") for i in range(40)]
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path), "2027-01-01T00:00:00Z")
    got = warc.read_archives(spark, archives, range_bytes=700).collect()
    assert len(got) == len(rows)
    by_id = {r.record_id: r for r in got}
    assert by_id["urn:page:1"].record_type == "response" and bytes(by_id["urn:page:1"].payload).decode() == page
    for name in ("urn:page:2", "urn:page:"):
        revisit = by_id[name]
        assert (revisit.record_type, revisit.refers_to, revisit.payload_bytes) == ("revisit", "urn:page:1", len(page))
        assert revisit.payload_digest == "sha256:" + hashlib.sha256(page.encode()).hexdigest()
    assert by_id["urn:page:4"].record_type == "response" and by_id["urn:page:5"].payload_bytes == 0
    assert {bytes(by_id[f"urn:page:{i}"].payload).decode() for i, _, _ in rows[6:]} == {h for _, _, h in rows[6:]}


def test_damaged_records_are_passed_over(tmp_path):
    row = {"page_id": 1, "url": "u", "payload": b"x" * 50, "payload_bytes": 50, "payload_digest": "d", "refers_to": None}
    good = warc._record(row, "2027-01-01T00:00:00Z")
    (tmp_path / "a").write_bytes(good + good[:40] + b"\x1f\x8b\x08" + good)
    with pafs.LocalFileSystem().open_input_file(str(tmp_path / "a")) as file:
        assert len(list(warc.records_in_range(file, 0, 1 << 20))) == 2


def test_fingerprints():
    text = " ".join(words(400, 1))
    edited = text[: len(text) // 2] + " ".join(words(200, 2))
    marks = [fingerprints.fingerprint(t) for t in (text, edited, " ".join(words(400, 3)))]
    assert fingerprints.likeness(marks[0], marks[0]) == 1.0
    assert fingerprints.likeness(marks[0], marks[1]) > 0.15 > 0.05 > fingerprints.likeness(marks[0], marks[2])
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint("") == ""
    assert fingerprints.fingerprint("a") != fingerprints.fingerprint("b") != ""


def test_long_texts_show_a_passage_they_share():
    passage = " ".join(words(300, 5))
    one, other = (" ".join([*words(8000, a), passage, *words(8000, b)]) for a, b in ((6, 7), (8, 9)))
    found = [dict(fingerprints.anchors(fingerprints.fingerprint(t))) for t in (one, other)]
    shared = found[0].keys() & found[1].keys()
    inside = [h for h in shared if one.index(passage) <= found[0][h] < one.index(passage) + len(passage)]
    assert len(inside) >= 8
    assert {found[0][h] - found[1][h] for h in inside} == {one.index(passage) - other.index(passage)}
    changed = one.replace(passage, " ".join(words(300, 10)))
    assert 0.9 < fingerprints.likeness(*map(fingerprints.fingerprint, (one, changed))) < 1.0


def test_anchors_do_not_depend_on_their_surroundings():
    data = np.frombuffer(" ".join(words(300, 4)).encode(), np.uint8)
    places, hashes = fingerprints.syncmers(data)
    moved, same = fingerprints.syncmers(np.concatenate([data[500:], data[:500]]))
    inside = places[(places >= 500)]
    assert set(inside - 500) <= set(moved.tolist())
    assert set(hashes[places >= 500].tolist()) <= set(same.tolist())


def test_language_model_matches_plain_counts(spark, odd, empty):
    texts = {i: " ".join(words(30, i % 3)[i % 7 : 20 + i % 5]) for i in range(12)} | {99: "unseen pair", 100: ""}
    got = {r.doc_id: r for r in language_model.language_model_scores(spark.createDataFrame(texts.items(), "doc_id long, text string")).collect()}
    split = {i: t.split() for i, t in texts.items()}
    single = Counter(w for t in split.values() for w in t)
    pairs = Counter(p for t in split.values() for p in itertools.pairwise(t))
    for i, t in split.items():
        own, total = Counter(itertools.pairwise(t)), single.total()
        expected = math.log(single[t[0]] / total) if t else 0.0
        for a, b in itertools.pairwise(t):
            other = pairs[a, b] - own[a, b]
            expected += math.log(other / single[a] if other else 0.4 * single[b] / total)
        assert got[i].n_words == len(t) and got[i].log_score == pytest.approx(expected, abs=1e-3)
    assert language_model.language_model_scores(odd).count() == odd.count()
    assert language_model.language_model_scores(empty).count() == 0


def test_each_rare_word_has_its_own_count(spark):
    # So many invented words that a hashed table of a million slots would mix up hundreds of them.
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(500))) for i in range(60)] + [(60, "often " * 40)]
    total = 60 * 500 + 40
    got = {r.doc_id: r for r in language_model.language_model_scores(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    expected = math.log(1 / total) + 499 * math.log(0.4 / total)
    assert all(got[i].log_score == pytest.approx(expected, abs=1e-3) for i in range(60))
    assert got[60].log_score == pytest.approx(math.log(40 / total) + 39 * math.log(0.4 * 40 / total), abs=1e-3)


def plain_scores(texts):
    """Scores by plain counts of words and pairs."""
    split = {i: t.split() for i, t in texts.items()}
    single = Counter(w for t in split.values() for w in t)
    pairs, total = Counter(p for t in split.values() for p in itertools.pairwise(t)), single.total()
    scores = {}
    for i, t in split.items():
        own = Counter(itertools.pairwise(t))
        scores[i] = math.log(single[t[0]] / total) if t else 0.0
        for a, b in itertools.pairwise(t):
            other = pairs[a, b] - own[a, b]
            scores[i] += math.log(other / single[a] if other else 0.4 * single[b] / total)
    return scores


def test_frequent_pairs_count_in_full_but_never_for_their_own_document(spark):
    # Made-up texts: one pair that a single text repeats, and one spread thinly over half of the partitions.
    texts = {0: "lone pair " * 5000} | {i: "thin spread " * (600 if i % 2 else 7) + f"own{i} word thin own{i % 5}" for i in range(1, 17)}
    docs = spark.createDataFrame(spark.sparkContext.parallelize(texts.items(), len(texts)), "doc_id long, text string")
    got = {r.doc_id: r.log_score for r in language_model.language_model_scores(docs).collect()}
    assert got == pytest.approx(plain_scores(texts), abs=1e-2)
