"""Document fingerprints of closed syncmers.

A run of ``K`` bytes is an anchor if the smallest of the short runs inside it
is the first or the last one.  That depends on nothing outside the run, so an
unchanged passage keeps its anchors wherever it moves.  A fingerprint holds all
anchors with small hashes and their places, in text order, so it grows with the
text; two fingerprints are compared on the anchors they share in the same order.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from regsync.llm.words import mix

#: Length of an anchor and of the runs inside it, in bytes.  About two in 11 places are anchors.
K, INNER = 15, 5
#: Anchors whose 48-bit hash is below this are kept: one in 16, or about one in 90 bytes of text.
KEPT_BELOW = 1 << 44
#: Of each text at least so many anchors are kept, those with the smallest hashes.
SAMPLE = 64
#: Hexadecimal digits of an anchor's hash and of its place.
_HASH, _PLACE = 12, 10
#: Places handled at once, to bound memory on very long texts.
_SPAN = 1 << 20


def syncmers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of all anchors of a text; a text shorter than ``K`` is one anchor itself."""
    if len(data) < K:
        whole = int.from_bytes(bytes([*data, len(data)]), "big")
        code = mix(mix(np.array([whole >> 64], np.uint64)) + np.array([whole & (1 << 64) - 1], np.uint64))
        return np.zeros(min(len(data), 1), np.int64), code[: len(data)]
    places, hashes = [], []
    for first in range(0, len(data) - K + 1, _SPAN):
        part = data[first : first + _SPAN + K - 1].astype(np.uint64)
        inner = np.zeros(len(part) - INNER + 1, np.uint64)
        for i in range(INNER):
            inner = (inner << np.uint64(8)) | part[i : len(inner) + i]
        order = mix(inner)
        # The smallest of K - INNER + 1 neighbours, by doubling.
        low, reach, window = order, 1, K - INNER + 1
        while reach < window:
            step = min(reach, window - reach)
            low = np.minimum(low[:-step], low[step:])
            reach += step
        n = len(low)
        at = np.flatnonzero((order[:n] == low) | (order[window - 1 :][:n] == low))
        places.append(at + first)
        # Three inner runs cover the whole anchor.
        hashes.append(mix(inner[at] + mix(inner[at + INNER] + mix(inner[at + 2 * INNER]))))
    return np.concatenate(places), np.concatenate(hashes)


def fingerprint(text: str | None) -> str:
    """The kept anchors in text order; empty for NULL and empty texts.

    Each is 12 hexadecimal digits of hash and 10 of place, in bytes of UTF-8.
    """
    places, hashes = syncmers(np.frombuffer((text or "").encode(), np.uint8))
    hashes = hashes >> np.uint64(16)
    smallest, first = np.unique(hashes, return_index=True)
    kept = np.sort(first[: max(SAMPLE, int(np.searchsorted(smallest, np.uint64(KEPT_BELOW))))])
    return "".join(f"{h:012x}{p:010x}" for h, p in zip(hashes[kept].tolist(), places[kept].tolist(), strict=True))


def anchors(mark: str) -> list[tuple[int, int]]:
    """Hash and place of each anchor of a fingerprint, in text order."""
    size = _HASH + _PLACE
    return [(int(mark[i : i + _HASH], 16), int(mark[i + _HASH : i + size], 16)) for i in range(0, len(mark), size)]


def _reach(hashes: list[int]) -> int:
    """The largest hash up to which a fingerprint holds all anchors of its text."""
    return max(KEPT_BELOW - 1, *hashes) if len(hashes) >= SAMPLE else (1 << 48) - 1


def likeness(left: str, right: str) -> float:
    """Share of the anchors of both texts that both have in the same order, from 0 to 1.

    Each fingerprint holds the smallest hashes, so only hashes within the reach
    of both are compared.  Two empty texts are alike.
    """
    if left == right:
        return 1.0
    one, other = ([h for h, _ in anchors(f)] for f in (left, right))
    if not one or not other:
        return 0.0
    reach = min(_reach(one), _reach(other))
    union = {h for h in (*one, *other) if h <= reach}
    place = {h: i for i, h in enumerate(other) if h in union}
    # The longest rising run of places is the largest set in the same order.
    rising: list[int] = []
    for h in one:
        if h in place:
            i = bisect_left(rising, place[h])
            rising[i : i + 1] = [place[h]]
    return len(rising) / len(union)


def compare_versions(docs: DataFrame, text: str, versions: Sequence[str]) -> DataFrame:
    """Fingerprints of the column ``text`` and of each column in ``versions``, and how alike each is to the first.

    Gives ``fingerprint``, and ``<version>_fingerprint`` and
    ``<version>_likeness`` for each version, beside all columns of ``docs`` but
    the texts.  Columns of ``docs`` with one of these names are left out.  A NULL
    text counts as empty; two empty texts are alike.  Every row is compared by
    itself, so repeated rows and rows without an id are kept.

    A row's texts go to Python one after the other, so only a few are there at
    once.  A text that comes again within the next few rows, as a version of
    another one, is fingerprinted once.
    """
    texts = [text, *versions]
    added = ["fingerprint", *(f"{v}_{kind}" for v in versions for kind in ("fingerprint", "likeness"))]
    kept = [c for c in docs.columns if c not in texts and c not in added]
    fields = [docs.schema[c] for c in kept] + [
        StructField(name, DoubleType() if name.endswith("_likeness") else StringType()) for name in added
    ]
    # The other columns come with the last text of their row only.
    last = F.col("at") == len(versions)
    rows = docs.select(F.struct(*kept).alias("row"), F.posexplode(F.array(*texts)).alias("at", "text"))
    rows = rows.select("at", "text", F.when(last, F.col("row")).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, marks = lru_cache(maxsize=2 * len(texts))(fingerprint), []
        for batch in batches:
            places, column, found = batch.column("at").to_pylist(), batch.column("text"), []
            for i, place in enumerate(places):
                marks = [*marks[:place], known(column[i].as_py())]
                if place == len(versions):
                    row = {"fingerprint": marks[0]}
                    for version, mark in zip(versions, marks[1:], strict=True):
                        row[f"{version}_fingerprint"], row[f"{version}_likeness"] = mark, likeness(marks[0], mark)
                    found.append(row)
            whole = batch.column("row").filter(pa.array([place == len(versions) for place in places], pa.bool_()))
            kinds = pa.schema([(n, pa.float64() if n.endswith("_likeness") else pa.string()) for n in added])
            columns = [*(whole.field(i) for i in range(len(kept))), *pa.RecordBatch.from_pylist(found, kinds).columns]
            yield pa.record_batch(columns, [*kept, *added])

    return rows.mapInArrow(run, StructType(fields))
