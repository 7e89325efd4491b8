"""Hard negatives: for each anchor and positive, the closest rows of other labels that aren't closer than the positive.

The positives' scores are the upper limits of their windows.  They split an
anchor's scores into slots that don't overlap, so each row falls into one slot
however many windows it is in.  Every task keeps only the best few of each slot.
A window is answered from its own slot and the ones below it, in descending order.

All rows meet all anchors in tiles: a group of rows and a block of anchors, both
of bounded size.  Whatever the number of rows with one label or one vector, no
task gets more than its tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regsync.session import materialise

#: Rows and anchors of a tile.
TILE_ROWS, TILE_ANCHORS = 1 << 13, 1 << 12
#: Scores held at once.
_SCORES = 1 << 22


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``embedding`` of the rows that have all three, with finite components only."""
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding"
    )


def _matrix(table: pa.Table, scale: int) -> tuple[pa.Table, np.ndarray]:
    """One row per id, by id, and its vector in whole steps of ``1 / scale``; short vectors end in zeros."""
    table = table.sort_by("vec_id")
    column = table.column("embedding").combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(float))
    ids = table.column("vec_id").to_numpy()
    if (ids[1:] == ids[:-1]).any():
        order = np.lexsort((*out.T[::-1], table.column("label").to_numpy(), ids))
        order = order[np.append(True, ids[1:] != ids[:-1])]
        return table.take(order), out[order]
    return table, out


def _scores(anchors: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Exact inner products of each anchor with all rows."""
    size = min(anchors.shape[1], rows.shape[1])
    anchors, rows = anchors[:, :size], rows[:, :size]
    # No sum of some of the products is larger than the product of the lengths.
    reach = np.sqrt((anchors**2).sum(1).max(initial=0) * (rows**2).sum(1).max(initial=0))
    kind = np.float32 if reach < 1 << 23 else np.float64 if reach < 1 << 52 else np.int64
    rows = rows.astype(kind).T
    step = max(_SCORES // max(rows.shape[1], 1), 1)
    for i in range(0, len(anchors), step):
        yield from anchors[i : i + step].astype(kind) @ rows


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores in descending order; of equal ones the first."""
    kept = np.arange(len(scores))
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[-k]
        above = np.flatnonzero(scores > least)
        kept = np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])
    return kept[np.argsort(-scores[kept], kind="stable")]


def _in_tiles(rows: DataFrame, anchors: DataFrame, tiles: tuple[int, int], run: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``run`` for each group of rows with each block of anchors."""
    groups, blocks = tiles
    group = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")
    block = F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)).cast("int")
    left = rows.select("*", group.alias("group"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    right = anchors.select("*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), block.alias("block"))
    return left.groupBy("group", "block").cogroup(right.groupBy("group", "block")).applyInArrow(run, schema)


def _first(found: DataFrame, k: int, *keys: str) -> DataFrame:
    """The ``k`` best rows of each key; Spark keeps only those of each task before it moves them."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a
    condition on ``vec_id``.  Components become whole steps of ``1 / scale``, so
    scores are exact inner products; they must fit 64 bits.  Higher scores come
    first, then smaller ids.  An anchor's positives are its first ``positives``
    other rows of its label.  Each gets the first ``negatives`` rows of other
    labels that score at most as high, and at least ``least_percent`` of that.
    A positive without such rows has none in the result.

    Rows without an id, a label or a vector, or with a component that is NULL or
    not finite, take no part.  Of rows with equal ids the first by label and
    vector counts.  Shorter vectors count as if they ended in zeros.  Other
    columns are ignored.
    """
    rows = usable(vectors)
    anchors = rows.where(is_anchor)
    n_rows, n_anchors = rows.select(F.count(F.lit(1)), F.count_if(is_anchor)).first()
    tiles = n_rows // TILE_ROWS + 1, n_anchors // TILE_ANCHORS + 1
    names = ["anchor_id", "slot", "other_id", "score"]

    def table(found: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.Table:
        sizes = [len(ids) for _, _, ids, _ in found]
        heads = [np.repeat(np.array([f[i] for f in found], np.int64), sizes) for i in (0, 1)]
        tails = [np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]).astype(np.int64) for i in (2, 3)]
        return pa.table(dict(zip(names, heads + tails, strict=True)))

    def closest(left: pa.Table, right: pa.Table) -> pa.Table:
        (left, vecs), (right, own) = _matrix(left, scale), _matrix(right, scale)
        ids, labels, found = left.column("vec_id").to_numpy(), left.column("label").to_numpy(), []
        places = {label: np.flatnonzero(labels == label) for label in np.unique(labels).tolist()}
        for anchor, label, scores in zip(right.column("vec_id").to_pylist(), right.column("label").to_pylist(), _scores(own, vecs), strict=True):
            same = places.get(label, np.zeros(0, np.int64))
            same = same[ids[same] != anchor]
            best = same[_best(scores[same], positives)]
            found.append((anchor, 0, ids[best], scores[best]))
        return table(found)

    def below(left: pa.Table, right: pa.Table) -> pa.Table:
        (left, vecs), (right, own) = _matrix(left, scale), _matrix(right, scale)
        ids, labels, found = left.column("vec_id").to_numpy(), left.column("label").to_numpy(), []
        each = zip(*(right.column(c).to_pylist() for c in ("vec_id", "label", "limits")), _scores(own, vecs), strict=True)
        for anchor, label, limits, scores in each:
            # From the highest limit down; each slot ends above the next limit, the last one where its window does.
            least = -(-least_percent * limits[-1] // 100)
            inside = np.flatnonzero((scores >= least) & (scores <= limits[0]) & (labels != label))
            own_scores = scores[inside]
            for slot, (high, low) in enumerate(zip(limits, [*limits[1:], least - 1], strict=True)):
                members = inside[(own_scores <= high) & (own_scores > low)]
                best = members[_best(scores[members], negatives)]
                found.append((anchor, slot, ids[best], scores[best]))
        return table(found)

    schema = ", ".join(f"{c} long" for c in names)
    near = materialise(_first(_in_tiles(rows, anchors, tiles, closest, schema), positives, "anchor_id"))
    # Below zero a share of a score is more than the score, so such windows are empty.
    limits = near.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_set("score"), asc=False).alias("limits")
    )
    limited = materialise(anchors.join(limits, "vec_id"))
    slots = _first(_in_tiles(rows, limited, tiles, below, schema), negatives, "anchor_id", "slot")
    merged = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("slot", "place", "other_id", "score"))).alias("found"))
    answers = near.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")).join(merged, "anchor_id")
    top = F.slice(F.filter("found", lambda r: r["score"] <= F.col("positive_score")), 1, negatives)
    return (
        answers.select("*", F.posexplode(top))
        .where(100 * F.col("col.score") >= least_percent * F.col("positive_score"))
        .select(
            "anchor_id",
            "positive_id",
            (F.col("pos") + 1).alias("rank"),
            F.col("col.other_id").alias("negative_id"),
            "positive_score",
            F.col("col.score").alias("negative_score"),
        )
    )
