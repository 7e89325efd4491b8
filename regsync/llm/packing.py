"""Pack token sequences of documents into windows with little padding.

Documents are cut at multiples of the window; what remains of each is shorter
than a window.  Lengths are counted in a histogram of fixed size, whatever the
number of documents.  Combinations of at most three lengths that fill a window
are enumerated, and non-negative least squares finds how often to repeat each
so that together they use up the histogram.  The rounded-down counts become
windows; what the rounding leaves over is packed greedily, longest first.

The plan says only how many pieces of which length go where.  Spark gives each
piece its rank among those of its length, and with it its place in the plan.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regsync.session import materialise

#: The split rule of the byte-level BPE vocabulary, needed with its rank file.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Lengths are planned in steps of a window's 256th part.
CELLS = 256


def _encoder(tokenizer_dir: str):
    """Token ids of ``byte_bpe_50k.json`` as little-endian 32-bit bytes.

    The rank file holds the same vocabulary and is several times faster; texts
    that name a special token take the other way, as only the JSON file has those.
    """
    import base64

    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    full = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    special = [t.content for t in full.get_added_tokens_decoder().values()]

    def encode(text: str) -> np.ndarray:
        if any(s in text for s in special):
            return np.array(full.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(fast.encode_ordinary(text), "<u4")

    return encode


def token_pieces(docs: DataFrame, tokenizer_dir: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenise each text, append ``end_id`` and cut the ids at multiples of ``window``.

    One row per piece: all columns but ``text``, then ``start`` (ids before
    it), ``length``, ``doc_tokens`` (ids of the whole document) and ``ids``
    (little-endian 32-bit).  A NULL text is an empty one: it has the end id only.
    """
    made = {"start": "long", "length": "long", "doc_tokens": "long", "ids": "binary"}
    kept = docs.drop("text", *made)
    schema = kept.withColumns({c: F.lit(None).cast(t) for c, t in made.items()}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_dir)
        for batch in batches:
            texts, others = batch.column("_text"), batch.drop_columns(["_text"])
            for first in range(0, len(texts), 256):
                rows, starts, lengths, totals, pieces = [], [], [], [], []
                for i in range(first, min(first + 256, len(texts))):
                    ids = np.append(encode(texts[i].as_py() or ""), np.array([end_id], "<u4"))
                    for start in range(0, len(ids), window):
                        piece = ids[start : start + window]
                        rows.append(i)
                        starts.append(start)
                        lengths.append(len(piece))
                        totals.append(len(ids))
                        pieces.append(piece.tobytes())
                out = others.take(pa.array(rows, pa.int64()))
                new = [pa.array(x, pa.int64()) for x in (starts, lengths, totals)] + [pa.array(pieces, pa.binary())]
                yield pa.record_batch([*out.columns, *new], [*out.schema.names, *made])

    return docs.select(*kept.columns, F.col("text").alias("_text")).mapInArrow(run, schema)


def non_negative_fit(matrix: np.ndarray, target: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Non-negative ``x`` that brings ``matrix @ x`` closest to ``target``: the active-set method."""
    a, b = matrix * weights[:, None], target * weights
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[free] = -np.inf
        best = int(gain.argmax())
        if gain[best] <= 1e-7 * max(1.0, np.abs(b).max()):
            break
        free[best] = True
        while True:
            own = np.flatnonzero(free)
            fit = np.linalg.lstsq(a[:, own], b, rcond=None)[0]
            if fit.min() > 1e-9:
                x[:] = 0
                x[own] = fit
                break
            falling = fit <= 1e-9
            step = np.min(x[own][falling] / np.maximum(x[own][falling] - fit[falling], 1e-12))
            x[own] += step * (fit - x[own])
            free[own[falling & (x[own] <= 1e-9)]] = False
            x[~free] = 0
            if not free.any():
                break
    return x


def combinations(cells: int, lengths: list[int]) -> list[tuple[int, ...]]:
    """All sets of at most three given lengths that fill ``cells`` exactly, longest first."""
    have = set(lengths)
    found = [(cells,)] if cells in have else []
    found += [(a, cells - a) for a in lengths if a >= cells - a and cells - a in have]
    found += [
        (a, b, cells - a - b)
        for a in lengths
        for b in lengths
        if a >= b >= cells - a - b and cells - a - b in have
    ]
    return found


def plan_windows(histogram: dict[int, int], cells: int = CELLS) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how many windows to fill with each; uses up the histogram exactly."""
    left = {k: v for k, v in histogram.items() if v > 0}
    plan: list[tuple[tuple[int, ...], int]] = []

    def use(combination: tuple[int, ...], times: int) -> None:
        parts = {k: combination.count(k) for k in combination}
        times = min(times, *(left.get(k, 0) // n for k, n in parts.items()))
        if times > 0:
            plan.append((combination, times))
            for k, n in parts.items():
                left[k] -= n * times
                if not left[k]:
                    del left[k]

    lengths = sorted(left, reverse=True)
    ways = combinations(cells, lengths)
    if ways:
        matrix = np.zeros((len(lengths), len(ways)))
        at = {k: i for i, k in enumerate(lengths)}
        for j, way in enumerate(ways):
            for k in way:
                matrix[at[k], j] += 1
        # Long pieces are the hardest to place, so their misfit weighs more.
        x = non_negative_fit(matrix, np.array([left[k] for k in lengths], float), np.sqrt(np.array(lengths)))
        for j in np.argsort(-x):
            if x[j] < 1:
                break
            use(ways[j], int(x[j]))
    while left:
        room, way = cells, []
        rest = dict(left)
        while fits := [k for k in rest if k <= room]:
            best = max(fits)
            way.append(best)
            room -= best
            rest[best] -= 1
            if not rest[best]:
                del rest[best]
        use(tuple(way), max(left.values()))
    return plan


def pack(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there; other columns pass through.

    ``pieces`` needs ``length`` between 1 and ``window``.  In a sequence,
    pieces follow each other without gaps from 0, and at most ``window`` ids
    lie in it.  The pieces are written once, so that ranks stay what they are,
    and places are worked out without their other columns, such as the ids.
    """
    spark = pieces.sparkSession
    cell = -(-window // CELLS)
    pieces = materialise(
        pieces.drop("sequence_id", "offset")
        .withColumn("_cells", F.ceil(F.col("length") / cell).cast("int"))
        .withColumn("_row", F.monotonically_increasing_id())
    )
    # A row's number holds its task in the upper bits: ranks are counted within tasks, then across them.
    task = F.shiftright("_row", 33)
    ranked = pieces.select("_row", "_cells", "length", task.alias("_task"))
    own = Window.partitionBy("_task", "_cells").orderBy("_row")
    sums = Window.partitionBy("_cells").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = ranked.groupBy("_task", "_cells").count()
    before = per_task.withColumn("_before", F.coalesce(F.sum("count").over(sums), F.lit(0))).drop("count")
    histogram = {r["_cells"]: r["n"] for r in per_task.groupBy("_cells").agg(F.sum("count").alias("n")).collect()}

    # Each part of a plan takes a run of ranks of one length: ``every`` pieces to each of its windows.
    runs, used, sequence = [], dict.fromkeys(histogram, 0), 0
    for way, times in plan_windows(histogram, window // cell):
        for cells in dict.fromkeys(way):
            every = way.count(cells)
            runs.append((cells, used[cells], used[cells] + every * times, sequence, every))
            used[cells] += every * times
        sequence += times
    places = spark.createDataFrame(runs, "_cells int, low long, high long, first long, every int").groupBy("_cells").agg(
        F.array_sort(F.collect_list(F.struct("low", "high", "first", "every"))).alias("_runs")
    )
    rank = F.col("_before") + F.row_number().over(own) - 1
    run = F.filter("_runs", lambda r: (r["low"] <= F.col("_rank")) & (F.col("_rank") < r["high"]))[0]
    placed = (
        ranked.join(before, ["_task", "_cells"])
        .withColumn("_rank", rank)
        .join(F.broadcast(places), "_cells")
        .withColumn("_run", run)
        .withColumn("sequence_id", F.expr("_run.first + (_rank - _run.low) div _run.every"))
    )
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "_row").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(inside), F.lit(0)).cast("long").alias("offset")
    return pieces.join(placed.select("_row", "sequence_id", offset), "_row").drop("_row", "_cells")
