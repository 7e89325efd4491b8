"""Toxic passages as maximum-scoring segments of token log-odds.

Each word has a log-odds score of standing in a toxic rather than a clean text.
A Dirichlet prior pulls it towards the score of the word's beginning, that
towards a shorter beginning, and so on; new words get what their beginning
has.  One linear scan finds all segments of a text whose sum cannot be raised
by growing or cutting them.  The best segment of a clean text follows an
extreme-value distribution, whose fit tells how far a segment stands out for a
text of that length.  A logistic curve turns that into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsync.llm.sampling import sample_per_label
from regsync.llm.words import ALNUM, TextBlock, WordHasher, mix, text_blocks
from regsync.session import materialise

#: Beginnings in bytes that words fall back on, shortest first; the whole word comes last.
BEGINNINGS = (3, 4, 5, 6)
#: Weight of the prior in texts, and how many texts must hold a feature for it to count.
PRIOR, LEAST_TEXTS = 4.0, 3
#: Taken off each word's score, so that chance segments of clean text stay short.
DRIFT = 0.5
#: A word that comes again within so many words says less than before.
NEAR = 30
#: Segments below this sum say nothing.
LEAST_SUM = 1.5


def _features(hasher: WordHasher, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each distinct word and its beginnings (0: too short), each word's index there, and word bounds."""
    data, starts, ends, bounds = hasher.spans(block)
    sums = hasher.sums(data)
    whole = hasher.span_hash(sums, starts, ends)
    _, first, index = np.unique(whole, return_index=True, return_inverse=True)
    starts, ends = starts[first], ends[first]
    levels = []
    for level, n in enumerate(BEGINNINGS, 1):
        stop = np.minimum(starts + n, ends)
        levels.append(np.where(ends - starts > n, mix(hasher.span_hash(sums, starts, stop) + np.uint64(level)), 0))
    return np.stack([*levels, whole[first]]), index, bounds


@dataclass
class ToxicityModel:
    """Known features with their scores, the clean texts' extreme-value fit and the logistic curve."""

    hashes: np.ndarray
    scores: np.ndarray
    scale: float = 1.0
    log_k: float = 0.0
    slope: float = 0.0
    intercept: float = -3.0

    def word_scores(self, features: np.ndarray) -> np.ndarray:
        """The score of each word's longest known part, less the drift."""
        out = np.zeros(features.shape[1])
        if len(self.hashes):
            for level in features:
                at = np.minimum(np.searchsorted(self.hashes, level), len(self.hashes) - 1)
                out = np.where(self.hashes[at] == level, self.scores[at], out)
        return out - DRIFT

    def excess(self, sums: np.ndarray, n_words: int) -> np.ndarray:
        """How far segments lie above what chance gives in a clean text of that many words."""
        return np.maximum(np.asarray(sums, float) / self.scale - np.log(max(n_words, 1)) - self.log_k, 0)

    def probability(self, excess: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-(self.slope * np.log1p(np.sum(excess)) + self.intercept))))


def best_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximum-scoring segments as (first, end, sum) in one pass; no two overlap.

    Neighbours of the same sign are taken together first, as no segment ends
    between them.
    """
    if not len(scores) or scores.max() <= 0:
        return []
    change = np.flatnonzero(np.diff(scores > 0)) + 1
    edges = np.concatenate([[0], change, [len(scores)]])
    totals = np.concatenate([[0.0], np.cumsum(scores)])[edges]
    begin = 0 if scores[0] > 0 else 1
    lows, highs, firsts, ends, links = [], [], [], [], []
    for i in range(begin, len(edges) - 1, 2):
        low, high, first = totals[i], totals[i + 1], edges[i]
        j = len(lows) - 1
        while True:
            while j >= 0 and lows[j] >= low:
                j = links[j]
            if j < 0 or highs[j] >= high:
                break
            low, first, link = lows[j], firsts[j], links[j]
            for kept in (lows, highs, firsts, ends, links):
                del kept[j:]
            j = link
        for kept, value in zip((lows, highs, firsts, ends, links), (low, high, first, edges[i + 1], j), strict=True):
            kept.append(value)
    return [(int(a), int(b), float(h - w)) for a, b, w, h in zip(firsts, ends, lows, highs, strict=True) if h - w >= LEAST_SUM]


def _feature_counts(sample: DataFrame) -> pd.DataFrame:
    """Texts of each class and half of the sample that hold each feature, with the feature it falls back on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ALNUM)
        for batch in batches:
            kinds = np.asarray(batch.column("toxic")) * 2 + np.asarray(batch.column("half"))
            for block in text_blocks(batch.column("text")):
                features, index, bounds = _features(hasher, block)
                docs = np.repeat(np.arange(len(block)), np.diff(bounds))
                known = np.unique(docs * features.shape[1] + index)
                doc, word = known // max(features.shape[1], 1), known % max(features.shape[1], 1)
                parent = np.zeros(features.shape[1], np.uint64)
                for number, level in enumerate(features):
                    rows = pd.DataFrame({"doc": doc, "feature": level[word].view(np.int64), "parent": parent[word].view(np.int64)})
                    rows = rows[rows.feature != 0].drop_duplicates(["doc", "feature"])
                    kind = kinds[block.first + rows.doc.to_numpy()]
                    for i in range(4):
                        rows[f"n{i}"] = (kind == i).astype("int64")
                    rows = rows.drop(columns="doc").groupby(["feature", "parent"], as_index=False).sum()
                    yield pa.RecordBatch.from_pandas(rows.assign(level=np.int32(number)), preserve_index=False)
                    parent = np.where(level != 0, level, parent)

    schema = "feature long, parent long, n0 long, n1 long, n2 long, n3 long, level int"
    counts = sample.mapInArrow(run, schema).groupBy("feature", "parent", "level")
    sums = counts.agg(*(F.sum(f"n{i}").alias(f"n{i}") for i in range(4)))
    return sums.where(F.expr("n0 + n1 + n2 + n3") >= LEAST_TEXTS).toPandas()


def _fit_scores(counts: pd.DataFrame, clean: list[str], toxic: list[str], base: float) -> ToxicityModel:
    """Scores from the given count columns; each feature's prior is what it falls back on.

    One standard error is taken off each score, so that rare words say little.
    """
    hashes, rates, errors = np.zeros(1, np.uint64), np.array([base]), np.zeros(1)
    for _, rows in counts.sort_values(["level", "feature", "parent"]).groupby("level"):
        rows = rows.drop_duplicates("feature")
        parents = rows.parent.to_numpy(np.int64).view(np.uint64)
        at = np.minimum(np.searchsorted(hashes, parents), len(hashes) - 1)
        prior = np.where(hashes[at] == parents, rates[at], base)
        bad, good = rows[toxic].sum(axis=1).to_numpy(), rows[clean].sum(axis=1).to_numpy()
        hashes = np.concatenate([hashes, rows.feature.to_numpy(np.int64).view(np.uint64)])
        rates = np.concatenate([rates, (bad + PRIOR * prior) / (bad + good + PRIOR)])
        order = np.argsort(hashes)
        hashes, rates = hashes[order], rates[order]
        errors = np.concatenate([errors, np.sqrt(1 / (bad + PRIOR * base) + 1 / (good + PRIOR * (1 - base)))])[order]
    odds = np.log(rates / (1 - rates)) - np.log(base / (1 - base))
    return ToxicityModel(hashes[1:], (np.sign(odds) * np.maximum(np.abs(odds) - errors, 0))[1:])


def _segments(hasher: WordHasher, model: ToxicityModel, block: TextBlock) -> Iterator[tuple[int, list]]:
    """Number of words and best segments of each document.

    A word that comes again within ``NEAR`` words says half as much as before,
    so repetitive junk stays low while separate passages each count in full.
    """
    features, index, bounds = _features(hasher, block)
    scores = model.word_scores(features)[index]
    raised = np.flatnonzero(scores > 0)
    same = np.searchsorted(bounds, raised, "right") * features.shape[1] + index[raised]
    order = np.argsort(same, kind="stable")
    raised, same = raised[order], same[order]
    fresh = np.ones(len(raised), bool)
    fresh[1:] = (np.diff(same) != 0) | (np.diff(raised) > NEAR)
    # How many places lie between each one and the last that counts in full.
    repeat = np.arange(len(raised)) - np.maximum.accumulate(np.where(fresh, np.arange(len(raised)), 0))
    scores[raised] *= 0.5 ** np.minimum(repeat, 60)
    for d in range(len(block)):
        own = scores[bounds[d] : bounds[d + 1]]
        yield len(own), best_segments(own)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = 20_000) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most about ``per_label`` documents of each label are used, whole; equal
    texts count once, and labels without a document don't count.  The two halves of the sample score each other for the
    calibration.  Unless both labels occur, every text gets the same low score.
    """
    marked = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    marked = marked.groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    marked = marked.join(docs.where(F.col("text").isNotNull()).select("doc_id"), "doc_id", "left_semi")
    # The sample's size is bounded by the parameter, so it can go to every task.
    marked = F.broadcast(sample_per_label(marked, "toxic", "doc_id", per_label))
    half = F.pmod(F.xxhash64("text"), F.lit(2)).alias("half")
    texts = docs.select("doc_id", "text").join(marked, "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))
    sample = materialise(texts.where(F.col("text").isNotNull()).select("text", "toxic", half))
    sizes = {(r.toxic, r.half): r["count"] for r in sample.groupBy("toxic", "half").count().collect()}
    if len({toxic for toxic, _ in sizes}) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    base = sum(n for (toxic, _), n in sizes.items() if toxic) / sum(sizes.values())
    counts = _feature_counts(sample)
    model = _fit_scores(counts, ["n0", "n1"], ["n2", "n3"], base)
    # A half is scored by what the other one has taught.
    halves = [_fit_scores(counts, [f"n{1 - h}"], [f"n{3 - h}"], base) for h in (0, 1)]
    shared = sample.sparkSession.sparkContext.broadcast(halves)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ALNUM)
        for batch in batches:
            own = np.asarray(batch.column("half"))
            for h in (0, 1):
                part = batch.filter(pa.array(own == h))
                for block in text_blocks(part.column("text")):
                    rows = list(_segments(hasher, shared.value[h], block))
                    yield pa.record_batch(
                        [
                            part.column("toxic").slice(block.first, len(block)),
                            pa.array([n for n, _ in rows], pa.int64()),
                            pa.array([[s[2] for s in found] for _, found in rows], pa.list_(pa.float64())),
                        ],
                        ["toxic", "n_words", "sums"],
                    )

    scored = sample.mapInArrow(run, "toxic long, n_words long, sums array<double>").toPandas()
    scored = scored[scored.n_words > 0]
    _calibrate(model, scored)
    return model


def _calibrate(model: ToxicityModel, scored: pd.DataFrame) -> None:
    """Fit the extreme-value distribution to the clean texts, then the logistic curve to all."""
    toxic, words = scored.toxic.to_numpy(), scored.n_words.to_numpy()
    best = np.array([max(s, default=0.0) if len(s) else 0.0 for s in scored.sums])
    clean, log_n = best[toxic == 0], np.log(words[toxic == 0])
    scale = 1.0
    if len(clean) > 1:
        # Quantiles, as a few repetitive texts reach sums far beyond the rest.
        for _ in range(20):
            middle, high = np.quantile(clean - scale * log_n, [0.5, 0.95])
            scale = max((high - middle) / (np.log(np.log(2)) - np.log(-np.log(0.95))), 0.3)
        model.scale, model.log_k = float(scale), float(middle / scale + np.log(np.log(2)))
    x = np.log1p([model.excess(s, n).sum() for s, n in zip(scored.sums, words, strict=True)])
    x = np.stack([x, np.ones(len(x))], 1)
    curve = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        push = x.T @ (toxic - p) - np.array([0.01, 0.001]) * curve
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag([0.01, 0.001])
        curve = curve + np.clip(np.linalg.solve(bend, push), -2, 2)
    model.slope, model.intercept = float(max(curve[0], 0)), float(curve[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability of being toxic, and ``passages`` to each document.

    Passages are the segments that stand out from clean text, as first word
    (from 0), end and how far each stands out.  NULL and empty texts get the
    score of a text without any.  Other columns pass through; those named like
    the new ones are replaced.
    """
    new = {"score": "double", "passages": "array<struct<first: long, end: long, excess: double>>"}
    docs = docs.drop(*new)
    schema = docs.withColumns({c: F.lit(None).cast(t) for c, t in new.items()}).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("first", pa.int64()), ("end", pa.int64()), ("excess", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, hasher = shared.value, WordHasher(ALNUM)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                scores, passages = [], []
                for n, found in _segments(hasher, model, block):
                    excess = model.excess(np.array([s[2] for s in found]), n)
                    scores.append(model.probability(excess))
                    passages.append([(a, b, float(e)) for (a, b, _), e in zip(found, excess, strict=True) if e > 0])
                part = batch.slice(block.first, len(block))
                added = [pa.array(scores, pa.float64()), pa.array(passages, pa.list_(passage))]
                yield pa.record_batch([*part.columns, *added], schema.names)

    return docs.mapInArrow(run, schema)
