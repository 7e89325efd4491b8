"""Stretches of words that repeat with a fixed period, such as "buy now buy now buy now".

A run is a stretch that equals itself shifted by its period and can't be made
longer on either side.  Two suffixes of a text that start a period apart share a
long prefix.  So suffixes are sorted, and suffixes with a common prefix are
united in order of decreasing length of that prefix, as in Kruskal's algorithm.
Each class keeps its places in text order.  Places that become neighbours and
lie closer together than their common prefix is long are the seed of a run, and
their distance is its smallest period.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsync.llm.words import CASED, TextBlock, WordHasher, Words, mix, runs_of, text_blocks

#: A run covers its period at least so often, and has at least so many words.
LEAST_REPEATS, LEAST_WORDS = 4, 6
#: The shortest common prefix that can seed such a run: one word, six times.
_LEAST_PREFIX = LEAST_WORDS - 1

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _repeating(words: Words) -> np.ndarray:
    """Documents in which some stretch of ``_LEAST_PREFIX`` words occurs twice; no other can hold a run."""
    grams, bounds = runs_of(words, _LEAST_PREFIX)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys = grams ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    twice = keys[order[1:]] == keys[order[:-1]]
    return np.unique(owner[order[1:][twice]])


def _suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in order of the text from there on, and the common prefix of each with the one before.

    Ranks by the first 1, 2, 4, ... words are refined until all differ, and kept
    to read the common prefixes from: about 4 bytes a word for each doubling.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    new = np.append(True, symbols[order[1:]] != symbols[order[:-1]])
    rank = np.full(n + 1, -1, np.int32)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, step = [rank], 1
    while True:
        # Only places that share their rank with a neighbour still have to be told apart.
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))
        if not len(tied):
            break
        places = order[tied]
        after = rank[np.minimum(places + step, n)]
        keys = rank[places].astype(np.int64) * (n + 1) + after + 1
        by = np.argsort(keys, kind="stable")
        order[tied], keys = places[by], keys[by]
        new[tied] = np.append(True, keys[1:] != keys[:-1])
        rank = rank.copy()
        rank[order[tied]] = np.maximum.accumulate(np.where(new[tied], tied, 0))
        levels.append(rank)
        step *= 2
    shared, before = np.zeros(n, np.int64), order[:-1]
    for level in range(len(levels) - 1, -1, -1):
        rank = levels[level]
        same = rank[np.minimum(before + shared[1:], n)] == rank[np.minimum(order[1:] + shared[1:], n)]
        shared[1:][same] += 1 << level
    return order, shared


def _seeds(order: np.ndarray, shared: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Place, distance to the next place of its class, and their common prefix, where that makes a run."""
    joins = np.flatnonzero(shared >= _LEAST_PREFIX)
    joins = joins[np.argsort(-shared[joins], kind="stable")]
    classes: dict[int, list[int]] = {}
    for one, other, prefix in zip(order[joins - 1].tolist(), order[joins].tolist(), shared[joins].tolist(), strict=True):
        large, small = classes.get(one) or [one], classes.get(other) or [other]
        if len(large) < len(small):
            large, small = small, large
        reach = prefix // (LEAST_REPEATS - 1)
        at = [bisect_left(large, place) for place in small]
        for i, place in enumerate(small):
            # Another place of the small class may stand between this one and its neighbour in the large class.
            if at[i] and (not i or at[i - 1] < at[i]) and place - large[at[i] - 1] <= reach:
                yield large[at[i] - 1], place - large[at[i] - 1], prefix
            if at[i] < len(large) and (i + 1 == len(small) or at[i + 1] > at[i]) and large[at[i]] - place <= reach:
                yield place, large[at[i]] - place, prefix
        if len(small) < 8:
            for i in range(len(small) - 1, -1, -1):
                large.insert(at[i], small[i])
        else:
            large += small
            large.sort()
        classes[one] = classes[other] = large
        for place in small:
            classes[place] = large


def find_runs(words: Words) -> np.ndarray:
    """Rows of document, start (word of the document, from 0), length and period, in that order."""
    own = _repeating(words)
    sizes = np.diff(words.bounds)[own]
    if not len(own):
        return np.zeros((0, 4), np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(own)), sizes)
    hashes = words.hashes[np.arange(bounds[-1]) + (words.bounds[own] - bounds[:-1])[owner]]
    # Words of different documents are different symbols, so that no common prefix leaves its document.
    symbols = hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))
    seeds = np.array(list(_seeds(*_suffixes(symbols))), np.int64).reshape(-1, 3)
    start, period, prefix = seeds.T
    # Only a seed that can't move left is the start of its run.
    first = start == bounds[owner[start]]
    kept = (first | (symbols[start - 1] != symbols[start + period - 1])) & (prefix + period >= LEAST_WORDS)
    start, period, length = start[kept], period[kept], (prefix + period)[kept]
    order = np.lexsort((period, start))
    document = owner[start]
    return np.stack([own[document], start - bounds[document], length, period], axis=1)[order]


def _collapsed(block: TextBlock, words: Words, runs: np.ndarray) -> pa.Array:
    """Texts without the words that a run repeats, joined by single spaces."""
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    begin = words.bounds[runs[:, 0]] + runs[:, 1]
    np.add.at(edges, begin + runs[:, 3], 1)
    np.add.at(edges, begin + runs[:, 2], -1)
    kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
    owner = np.searchsorted(words.bounds, kept, "right") - 1
    # Each word takes the white space behind it along, but for the last of its document.
    stops = words.ends[kept] + np.append(owner[1:] == owner[:-1], False)[: len(kept)]
    marks = np.zeros(len(block.data) + 2, np.int8)
    marks[words.starts[kept]] += 1
    marks[stops] -= 1
    inside = np.cumsum(marks[:-2], dtype=np.int8).astype(bool)
    spaced = np.where(CASED[block.data] == 0, np.uint8(32), block.data)[inside]
    offsets = np.concatenate([[0], np.cumsum(inside)])[block.bounds].astype(np.int32)
    return pa.StringArray.from_buffers(len(block), pa.py_buffer(offsets), pa.py_buffer(spaced))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` for each row of ``docs`` (``doc_id``, ``text``).

    Words are what stands between ASCII white space, and compare exactly.
    ``runs`` holds ``start``, ``length`` and ``period`` in words of every run
    with at least ``LEAST_WORDS`` words that covers its period ``LEAST_REPEATS``
    times, by start and period.  ``collapsed`` is the text without the words
    that a run repeats.  NULL and empty texts have no words, no runs and an
    empty ``collapsed``.  Repeated rows and rows without an id each give a row.
    Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(CASED)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words = hasher.words(block)
                found = find_runs(words)
                parts = pa.StructArray.from_arrays([pa.array(c) for c in found[:, 1:].T], fields=list(RUNS.value_type))
                offsets = np.searchsorted(found[:, 0], np.arange(len(block) + 1)).astype(np.int32)
                columns = [
                    batch.column("doc_id").slice(block.first, len(block)),
                    pa.array(np.diff(words.bounds)),
                    pa.ListArray.from_arrays(pa.array(offsets), parts),
                    _collapsed(block, words, found),
                ]
                yield pa.record_batch(columns, ["doc_id", "n_words", "runs", "collapsed"])

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
