"""Language-model scores by stupid backoff over the corpus's own word pairs.

A word scores log(c(previous, word) / c(previous)) if the pair occurs in another
document, else log(0.4 * c(word) / all words).  A document's score is the sum.

Words and pairs are as many as the corpus is large: they are dealt out by hash,
so that all places of one meet in the same part and are counted there.  A pair
that needs the count of a rare word goes where that word is counted.
Very frequent words and pairs would gather in one task; their counts are few
and go to every task instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsync.llm.words import ALNUM, WordHasher, Words, mix, text_blocks
from regsync.session import materialise

BACKOFF = 0.4
#: Words and pairs seen at least so often, and in this share of all places, are frequent.
FREQUENT_WORD, FREQUENT, FREQUENT_SHARE = 16, 4096, 2.0**-20
#: A task reports a pair as possibly frequent from so many places on.
REPORTED = 16
#: About so many pairs meet their counts at a time, in some 100 MB, and so many such parts make a task.
PART, TASK_PARTS = 1_000_000, 2
#: About so many counts of words, and of pairs, are held by a counting task.
HELD = 500_000


def _pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Index of each word that follows another in its document, and the pair's hash."""
    second = np.ones(len(words.hashes), bool)
    second[words.bounds[:-1][np.diff(words.bounds) > 0]] = False
    at = np.flatnonzero(second)
    return at, mix(words.hashes[at - 1] * np.uint64(3) + words.hashes[at])


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return place, table[place] == keys


def _merged(counts: pd.Series, waiting: list[np.ndarray]) -> pd.Series:
    """Counts by key, with those of the waiting keys added."""
    if not waiting:
        return counts
    keys, n = np.unique(np.concatenate(waiting), return_counts=True)
    waiting.clear()
    return pd.concat([counts, pd.Series(n, index=keys)]).groupby(level=0).sum()


def _sorted(found: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    keys = found.key.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], found.n.to_numpy(np.float64)[order]


def _counts(docs: DataFrame) -> tuple[int, tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Number of all words; the frequent words and the frequent pairs, each with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, none = WordHasher(ALNUM), pd.Series(dtype="int64", index=pd.Index([], dtype="uint64"))
        singles, pairs = none, none
        waiting: tuple[list[np.ndarray], list[np.ndarray]] = [], []

        def rows(pair: bool, counts: pd.Series) -> Iterator[pa.RecordBatch]:
            keys, n = counts.index.to_numpy(np.uint64).view(np.int64), counts.to_numpy()
            for i in range(0, len(keys), 1 << 16):
                part = slice(i, i + (1 << 16))
                yield pa.record_batch(
                    [pa.array(np.full(len(keys[part]), pair)), pa.array(keys[part]), pa.array(n[part])], ["pair", "key", "n"]
                )

        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words = hasher.words(block)
                waiting[0].append(words.hashes)
                waiting[1].append(_pairs(words)[1])
                if len(waiting[0]) >= 4:
                    singles, pairs = _merged(singles, waiting[0]), _merged(pairs, waiting[1])
                    if len(singles) > HELD:
                        yield from rows(False, singles)
                        singles = none
                    if len(pairs) > HELD:
                        pairs = pairs[pairs > 1]
        yield from rows(False, _merged(singles, waiting[0]))
        pairs = _merged(pairs, waiting[1])
        yield from rows(True, pairs[pairs >= REPORTED])

    sums = materialise(
        docs.select("text").mapInArrow(run, "pair boolean, key long, n long").groupBy("pair", "key").agg(F.sum("n").alias("n"))
    )
    total = sums.where(~F.col("pair")).agg(F.sum("n")).first()[0] or 0
    least = F.when(F.col("pair"), FREQUENT).otherwise(FREQUENT_WORD)
    found = sums.where((F.col("n") >= least) & (F.col("n") >= FREQUENT_SHARE * total)).toPandas()
    pair = found.pair.astype(bool)
    # Tasks leave out what they saw rarely, so their reports only tell which pairs to count.
    return total, _sorted(found[~pair]), _pair_counts(docs, _sorted(found[pair])[0])


def _pair_counts(docs: DataFrame, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given pairs, sorted, and how often each occurs in all documents."""
    counts = np.zeros(len(frequent), np.int64)
    if not len(frequent):
        return frequent, counts
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, n = WordHasher(ALNUM), np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                place, known = _find(shared.value, _pairs(hasher.words(block))[1])
                n += np.bincount(place[known], minlength=len(n))
        used = np.flatnonzero(n)
        yield pa.record_batch([pa.array(used), pa.array(n[used])], ["place", "n"])

    found = docs.select("text").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    counts[found.place.to_numpy(np.int64)] = found.n
    return frequent, counts


def _elsewhere(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """How often each key occurs with other owners."""
    order = np.lexsort((owner, keys))
    keys, owner = keys[order], owner[order]
    new_key = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    new_own = new_key | np.append(True, owner[1:] != owner[:-1])[: len(keys)]
    sizes = [np.diff(np.append(np.flatnonzero(new), len(keys)))[np.cumsum(new) - 1] for new in (new_key, new_own)]
    out = np.empty(len(keys), np.int64)
    out[order] = sizes[0] - sizes[1]
    return out


def language_model_scores(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` (natural, summed) and ``per_word`` for each row of ``docs``.

    Only pairs of other documents count, so a text cannot vouch for itself,
    but its copies do.  Texts that are NULL or without words have a sum of 0
    and no mean.  Repeated rows and rows without an id are scored each by
    itself.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    total, common, frequent = _counts(docs)
    total = max(total, 1)
    parts = total // PART + 1
    shared = spark.sparkContext.broadcast((common[0], np.log(common[1]), *frequent))

    def deal(row: int, by: np.ndarray, **columns: np.ndarray) -> Iterator[dict]:
        """Rows that take each place to the part of its hash in ``by``."""
        part = (by % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        edges = np.searchsorted(part[order], np.arange(parts + 1))
        for p in np.flatnonzero(np.diff(edges)):
            own = order[edges[p] : edges[p + 1]]
            yield {"part": int(p), "row": row, **{name: column[own].tobytes() for name, column in columns.items()}}

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, common_log, frequent, frequent_n = shared.value
        hasher, row = WordHasher(ALNUM), TaskContext.get().partitionId() << 40
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words = hasher.words(block)
                at, keys = _pairs(words)
                owner = words.owners()
                place, known = _find(common, words.hashes)
                rare, counts = ~known, np.zeros(len(owner))
                # The logarithm of a rare word's count is added where it is counted.
                counts[known] = common_log[place[known]]
                single = counts - np.log(total) + np.log(BACKOFF)
                first = words.bounds[:-1][np.diff(words.bounds) > 0]
                single[first] -= np.log(BACKOFF)
                base = np.bincount(owner, single, len(block))
                # A first word has no pair; a key of its own is never found elsewhere.
                paired = mix(words.hashes + mix(owner.astype(np.uint64) + np.uint64(row + 1)))
                paired[at] = keys
                owners = owner.astype("<u4")
                rows = list(deal(row, words.hashes[rare], keys=paired[rare], owners=owners[rare], words=words.hashes[rare]))
                # What a pair that occurs elsewhere adds to that, but for the logarithm of its count.
                gain = -counts[at - 1] - single[at]
                place, known = _find(frequent, keys)
                # A document is whole in its block, so its own places can be taken off here.
                _, same, own = np.unique(owner[at][known] * len(frequent) + place[known], return_inverse=True, return_counts=True)
                elsewhere = frequent_n[place[known]] - own[same]
                seen = elsewhere > 0
                base += np.bincount(owner[at][known][seen], gain[known][seen] + np.log(elsewhere[seen]), len(block))
                gain = gain.astype("<f4")
                for own, by in ((~known & ~rare[at - 1], keys), (~known & rare[at - 1], words.hashes[at - 1])):
                    after = {"words": by[own]} if by is not keys else {}
                    rows += deal(row, by[own], keys=keys[own], owners=owners[at[own]], gains=gain[own], **after)
                ids = batch.column("doc_id").slice(block.first, len(block)).to_pylist()
                own = {"doc_ids": ids, "n_words": np.diff(words.bounds).tolist(), "base": base.tolist()}
                rows.append({"part": (row >> 20) % parts, "row": row, **own})
                row += len(block)
                yield pa.RecordBatch.from_pylist(rows, exploded)

    exploded = pa.schema(
        [("part", pa.int64()), ("row", pa.int64()), ("keys", pa.binary()), ("owners", pa.binary()), ("gains", pa.binary()), ("words", pa.binary())]
        + [("doc_ids", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int64())), ("base", pa.list_(pa.float64()))]
    )

    def places(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """Owners, and how often each key occurs with other owners."""
        keys = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(r["keys"], np.uint64) for r in rows)])
        owner = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(r["owners"], "<u4").astype(np.int64) + r["row"] for r in rows)])
        return owner, _elsewhere(keys, owner)

    def score(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        """All rare words and pairs of one part: count them, then give what each place adds to its document.

        Spark sums that per document.  So the rows are as many as the places, whatever the number of parts.
        """
        if not rows:
            return
        kinds = [[], [], []]
        for r in rows:
            kinds[0 if r["gains"] is None else 1 if r["words"] is None else 2].append(r)
        rows.clear()
        hashes = [np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(r["words"], np.uint64) for r in kinds[k])]) for k in (0, 2)]
        rare, n = np.unique(hashes[0], return_counts=True)
        # A rare word's own count matters where its pair occurs nowhere else.
        owner, elsewhere = places(kinds[0])
        alone = elsewhere == 0
        owners, values = [owner[alone]], [np.log(n[np.searchsorted(rare, hashes[0][alone])])]
        for own in kinds[1:]:
            owner, elsewhere = places(own)
            gain = np.concatenate([np.zeros(0), *(np.frombuffer(r["gains"], "<f4") for r in own)])
            seen = elsewhere > 0
            value = gain[seen] + np.log(elsewhere[seen])
            if own is kinds[2]:
                value -= np.log(n[np.searchsorted(rare, hashes[1][seen])])
            owners.append(owner[seen])
            values.append(value)
        for owner, value in zip(owners, values, strict=True):
            nothing = pa.nulls(len(owner), pa.int64())
            yield pa.record_batch([pa.array(owner), nothing, nothing, pa.array(value, pa.float64())], names)

    names = ["row", "doc_id", "n_words", "log_score"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[dict] = []
        for batch in batches:
            for r in batch.to_pylist():
                if r["doc_ids"] is not None:
                    ids = np.arange(r["row"], r["row"] + len(r["doc_ids"]))
                    columns = ids, r["doc_ids"], r["n_words"], r["base"]
                    kinds = pa.int64(), pa.int64(), pa.int64(), pa.float64()
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
                    continue
                if waiting and waiting[0]["part"] != r["part"]:
                    yield from score(waiting)
                waiting.append(r)
        yield from score(waiting)

    kind = "part long, row long, keys binary, owners binary, gains binary, words binary, doc_ids array<long>, n_words array<long>, base array<double>"
    dealt = docs.mapInArrow(explode, kind).repartition(parts // TASK_PARTS + 1, "part").sortWithinPartitions("part")
    sums = dealt.mapInArrow(join, "row long, doc_id long, n_words long, log_score double").groupBy("row")
    return sums.agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score")
    ).select("doc_id", "n_words", "log_score", F.expr("log_score / nullif(n_words, 0)").alias("per_word"))
