"""Language identification: averaged embeddings of hashed subwords and a linear softmax.

A text is the mean of learned vectors of its letter sequences of one to four
bytes, hashed into a fixed table.  The vectors and a softmax layer are trained
by stochastic gradient descent on a bounded sample.  As both are linear, a
trained model shrinks to one number per subword and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsync.llm.sampling import sample_per_label
from regsync.llm.words import TextBlock, text_blocks

BUCKETS = 1 << 14
LONGEST = 4
UNDETERMINED = "und"

#: Letters, A-Z as a-z, and all bytes beyond ASCII; whatever else separates words.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)


def subwords(block: TextBlock) -> tuple[list[np.ndarray], np.ndarray]:
    """Buckets of all letter sequences by length, and each document's bounds.

    ``BUCKETS`` stands where a sequence would run on into the next document.
    """
    data = _LETTERS[block.data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 0) | (data[:-1] != 0)
    bounds = np.concatenate([[0], np.cumsum(keep)])[block.bounds]
    data = data[keep].astype(np.uint32) + 1
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
    codes, out = np.zeros(len(data), np.uint32), []
    for n in range(1, LONGEST + 1):
        codes = codes * np.uint32(0x01000193) + np.append(data[n - 1 :], np.zeros(min(n - 1, len(data)), np.uint32))
        mixed = (codes ^ (codes >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        out.append(np.where(room >= n, (mixed >> np.uint32(18)).astype(np.int64), BUCKETS))
    return out, bounds


@dataclass
class LanguageModel:
    """Subword weights per language, with what calibration found on rows kept from training."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float
    least_score: float

    def probabilities(self, block: TextBlock) -> np.ndarray:
        """One row of probabilities per document, all zero without subwords."""
        codes, bounds = subwords(block)
        full = np.flatnonzero(np.diff(bounds))
        out = np.zeros((len(block), len(self.languages)))
        if len(full) and self.languages:
            table = np.vstack([self.weights, np.zeros(len(self.languages), np.float32)])
            total = np.zeros((len(full), len(self.languages)))
            for c in codes:
                total += np.add.reduceat(table[c], bounds[full], axis=0, dtype=np.float64)
            sizes = np.diff(bounds)[full]
            counts = sum(np.maximum(sizes - n, 0) for n in range(LONGEST))
            out[full] = _softmax((total / counts[:, None] + self.bias) * self.sharpness)
        return out


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _examples(rows: DataFrame) -> list:
    """Label and subword counts of each text, and of a few short excerpts so that short texts work too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, texts = [], []
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = (text or "").split()
                starts = [len(words) * i // 4 for i in range(4)] if len(words) > 12 else []
                cuts = [" ".join(words[s : s + 2 + 3 * i]) for i, s in enumerate(starts)]
                labels += [label] * (1 + len(cuts))
                texts += [text, *cuts]
            for block in text_blocks(pa.array(texts, pa.string())):
                codes, bounds = subwords(block)
                found = []
                for d in range(len(block)):
                    own = np.concatenate([c[bounds[d] : bounds[d + 1]] for c in codes])
                    found.append(np.bincount(own[own < BUCKETS], minlength=BUCKETS).astype("<u4"))
                at = [np.flatnonzero(f).astype("<u2") for f in found]
                yield pa.record_batch(
                    [
                        pa.array(labels[block.first : block.first + len(block)], pa.string()),
                        pa.array([a.tobytes() for a in at], pa.binary()),
                        pa.array([f[a].tobytes() for f, a in zip(found, at, strict=True)], pa.binary()),
                    ],
                    ["label", "buckets", "counts"],
                )

    return rows.select("label", "text").mapInArrow(run, "label string, buckets binary, counts binary").collect()


def train_language_model(
    docs: DataFrame, label: str = "lang", per_language: int = 800, size: int = 16, epochs: int = 6, seed: int = 1
) -> LanguageModel:
    """Learn from the non-NULL labels of ``docs`` (``doc_id``, ``text`` and the label).

    At most about ``per_language`` texts of each language are used, whole;
    each reaches the driver as subword counts of bounded size.  A fifth of
    them is kept from training, to set the sharpness of the probabilities and
    the score under which a prediction is doubtful.  Without labelled rows the
    model knows no language.
    """
    rows = sample_per_label(docs.select("doc_id", "text", F.col(label).alias("label")), "label", "doc_id", per_language)
    examples = [r for r in _examples(rows) if r.buckets]
    languages = sorted({r.label for r in examples})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0, 0.0)
    examples.sort(key=lambda r: (r.label, bytes(r.buckets), bytes(r.counts)))
    random = np.random.default_rng(seed)
    order = random.permutation(len(examples))
    truth = np.array([languages.index(r.label) for r in examples])

    def dense(picked: np.ndarray) -> np.ndarray:
        x = np.zeros((len(picked), BUCKETS), np.float32)
        for row, i in zip(x, picked, strict=True):
            counts = np.frombuffer(examples[i].counts, "<u4")
            row[np.frombuffer(examples[i].buckets, "<u2")] = counts / counts.sum()
        return x

    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    vectors = random.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    layer = random.normal(0, 0.1, (size, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    steps, step = epochs * -(-len(used) // 32), 0
    for _ in range(epochs):
        random.shuffle(used)
        for first in range(0, len(used), 32):
            picked = used[first : first + 32]
            x, rate = dense(picked), 1.0 - step / steps
            mean = x @ vectors
            error = _softmax(mean @ layer + bias)
            error[np.arange(len(picked)), truth[picked]] -= 1
            pull = error @ layer.T
            layer -= rate * 0.5 * mean.T @ error / len(picked)
            bias -= rate * 0.1 * error.mean(0)
            # Subwords are many and each is rare, so their vectors take longer steps.
            vectors -= rate * 20.0 * (x.T @ pull) / len(picked)
            step += 1
    weights = vectors @ layer
    held = held if len(held) else used
    logits = np.concatenate([dense(held[i : i + 256]) @ weights + bias for i in range(0, len(held), 256)])
    own = np.arange(len(held)), truth[held]
    sharpness = min(2.0 ** np.arange(-3, 4.5, 0.5), key=lambda s: -np.log(_softmax(logits * s)[own] + 1e-12).mean())
    scores = _softmax(logits * sharpness)
    right = scores.max(1)[scores.argmax(1) == own[1]]
    return LanguageModel(languages, weights, bias, float(sharpness), float(np.quantile(right, 0.01)) if len(right) else 1.0)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its probability) and ``doubtful`` to each document.

    NULL texts and those without a letter get ``und`` with score 0.  A
    prediction is doubtful if its score is lower than nearly all right ones had
    in calibration.  Other columns pass through; those named like the new ones
    are replaced.
    """
    new = {"lang_pred": "string", "score": "double", "doubtful": "boolean"}
    docs = docs.drop(*new)
    schema = docs.withColumns({c: F.lit(None).cast(t) for c, t in new.items()}).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                chances = np.column_stack([model.probabilities(block), np.zeros(len(block))])
                score = chances.max(1)
                best = np.where(score > 0, chances.argmax(1), len(model.languages))
                part = batch.slice(block.first, len(block))
                added = [pa.array(names[best], pa.string()), pa.array(score), pa.array(score < model.least_score)]
                yield pa.record_batch([*part.columns, *added], schema.names)

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.mapInArrow(run, schema).withColumns(
        {
            "lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNDETERMINED),
            "score": F.when(lettered, F.col("score")).otherwise(0.0),
            "doubtful": F.col("doubtful") | ~lettered,
        }
    )
