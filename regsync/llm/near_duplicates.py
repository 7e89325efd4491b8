"""Near-duplicate documents by SetSketch registers, checked on full shingle sets.

A document's set holds its distinct runs of five words.  Registers keep, on an
exponential scale, truncated minima of as many hash functions over the set.  Registers of a union are the maxima of the registers, so sketches merge.

1. Documents with equal sets form one class; all further work is on classes.
2. Classes that agree on all registers of any band are candidates.
   Each band's bucket compares its members with one leader, another one in
   each band, and not with each other.  Classes still apart afterwards are compared across components, so
   that no link is lost.
3. The similarity of candidates is estimated from many registers together by
   maximum likelihood; pairs far below the threshold go no further.
4. The rest is decided on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsync.llm.words import SPACED, WordHasher, mix, runs_of, text_blocks
from regsync.operators.components import connected_components
from regsync.session import materialise

#: At a similarity of 0.75, 80 bands of 8 miss about one pair in 5,000; at 0.4, 1 in 20 gets through.
BANDS, ROWS = 80, 8
REGISTERS = BANDS * ROWS
#: So many registers are kept for the estimate.
ESTIMATE_FROM = 128
#: Size of the table of hashed ids that picks texts; other texts that share a slot do no harm.
ID_SLOTS = 1 << 22
#: Bounds of the blocks in which members of one band are compared.
BLOCK_SHINGLES, BLOCK_MEMBERS = 1_000_000, 1_500
#: Scale of the registers: neighbouring values stand for minima that differ by 0.1 %.
SCALE = 1.001
RATE = 20.0


def shingle_sets(hasher: WordHasher, block, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a block's documents and their bounds; short texts have one shingle."""
    words = hasher.words(block)
    runs, bounds = runs_of(words, length)
    sets = []
    for d in range(len(block)):
        own = runs[bounds[d] : bounds[d + 1]]
        few = words.hashes[words.bounds[d] : words.bounds[d + 1]]
        if len(own):
            sets.append(np.unique(own))
        elif len(few):
            weights = np.arange(3, 3 + 2 * len(few), 2, dtype=np.uint64)
            sets.append(mix(np.array([(few * weights).sum()], np.uint64)))
        else:
            sets.append(few)
    sizes = np.array([len(s) for s in sets])
    return np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)])


def set_keys(hashes: np.ndarray, bounds: np.ndarray) -> list[bytes | None]:
    """A 128-bit key per set, the same for equal sets; None for empty ones."""
    sums = np.zeros((len(hashes) + 1, 2), np.uint64)
    np.cumsum(np.stack([hashes, mix(hashes)], 1), axis=0, out=sums[1:])
    keys = sums[bounds[1:]] - sums[bounds[:-1]]
    return [keys[d].tobytes() if bounds[d] < bounds[d + 1] else None for d in range(len(keys))]


def registers(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SetSketch registers of non-empty sets, one row each."""
    odd = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
    low = np.empty((len(bounds) - 1, REGISTERS), np.uint64)
    for i in range(REGISTERS):
        low[:, i] = np.minimum.reduceat(hashes * odd[i], bounds[:-1])
    smallest = -np.log1p(-(low.astype(np.float64) + 1.0) / 2.0**64 * (1 - 1e-15)) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / math.log(SCALE)), 0, 65535).astype("<u2")


def likeliest_similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity from how many registers are above, below and equal."""
    above, below = (left > right).sum(1)[:, None], (left < right).sum(1)[:, None]
    u = (n_left / (n_left + n_right))[:, None]
    grid = np.linspace(0, 1, 201)[None, :]
    grid = grid * np.minimum(u / (1 - u), (1 - u) / u)

    def share(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-x * (SCALE - 1) / SCALE) / math.log(SCALE), 1e-9, 1 - 1e-9)

    more, less = share(u - (1 - u) * grid), share(1 - u - u * grid)
    equal = np.clip(1 - more - less, 1e-9, 1)
    fit = above * np.log(more) + below * np.log(less) + (left.shape[1] - above - below) * np.log(equal)
    return np.take_along_axis(grid, fit.argmax(1)[:, None], 1)[:, 0]


def band_keys(rows: np.ndarray) -> np.ndarray:
    """One 64-bit key per band and set, made of the band's number and its registers."""
    total = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(rows), BANDS))
    for part in np.moveaxis(np.ascontiguousarray(rows).view("<u8").reshape(len(rows), BANDS, -1), 2, 0):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + part)
    return total.view(np.int64)


def sketch(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Set size, key of the set, kept registers and band keys; the last three NULL for empty sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SPACED)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                hashes, bounds = shingle_sets(hasher, block, shingle_words)
                sizes = np.diff(bounds)
                kept, bands = [None] * len(block), [None] * len(block)
                full = np.flatnonzero(sizes)
                if len(full):
                    rows = registers(hashes, np.append(bounds[full], len(hashes)))
                    for d, row, keys in zip(full, rows, band_keys(rows), strict=True):
                        kept[d], bands[d] = row[:ESTIMATE_FROM].tobytes(), keys
                yield pa.record_batch(
                    [
                        batch.column("doc_id").slice(block.first, len(block)),
                        pa.array(sizes, pa.int64()),
                        pa.array(set_keys(hashes, bounds), pa.binary()),
                        pa.array(kept, pa.binary()),
                        pa.array(bands, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "set_key", "registers", "bands"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, registers binary, bands array<long>"
    )


def _full_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """``id`` and all shingle hashes of the documents whose ``id`` is in ``wanted``, and of a few others.

    Texts are picked where they are read, by a table of hashed ids of fixed
    size, so they are never shuffled.
    """
    slot = F.pmod(F.xxhash64(F.col("id").cast("long")), F.lit(ID_SLOTS)).alias("slot")
    table = np.zeros(ID_SLOTS, bool)
    table[wanted.select(slot).distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, table = WordHasher(SPACED), np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(table[np.asarray(batch.column("slot"))]))
            for block in text_blocks(batch.column("text")):
                hashes, bounds = shingle_sets(hasher, block, shingle_words)
                sets = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.record_batch([batch.column("id").slice(block.first, len(block)), sets], ["id", "hashes"])

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    return texts.select("id", "text", slot).mapInArrow(run, "id long, hashes array<long>")


def _likely(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Drop pairs whose estimated similarity lies over five standard errors below the threshold."""
    least = threshold - 5 * math.sqrt(threshold * (1 - threshold) / ESTIMATE_FROM)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, ESTIMATE_FROM)
                for c in ("registers_a", "registers_b")
            )
            sizes = (np.asarray(batch.column(c), np.float64) for c in ("n_a", "n_b"))
            keep = likeliest_similarity(left, right, *sizes) >= least
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    sides = [classes.select("id", "n_shingles", "registers").toDF(s, f"n_{s}", f"registers_{s}") for s in "ab"]
    # Sets whose sizes differ too much cannot reach the threshold.
    fits = F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * (threshold - 1e-9)
    return pairs.join(sides[0], "a").join(sides[1], "b").where(fits).mapInArrow(run, "a long, b long")


def _confirmed(pairs: DataFrame, docs: DataFrame, classes: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """The pairs whose full sets have at least ``percent`` per cent of their union in common."""
    pairs = materialise(_likely(pairs, classes, percent / 100).distinct())
    sets = materialise(_full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")), shingle_words))
    shared = F.size(F.array_intersect("left", "right"))
    return (
        pairs.join(sets.toDF("a", "left"), "a")
        .join(sets.toDF("b", "right"), "b")
        .where(100 * shared >= percent * (F.size("left") + F.size("right") - shared))
        .select("a", "b")
    )


def links_within(roots: np.ndarray, sets: list[np.ndarray], other: np.ndarray, percent: int) -> np.ndarray:
    """Index pairs of sets with different roots, and different ``other`` if that differs at all, that are similar enough."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only shingles that several sets hold can be shared.
    number = np.cumsum(count > 1) - 1
    owner, column = owner[count[column] > 1], number[column[count[column] > 1]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int((count > 1).sum()), 2048):
        own = slice(*np.searchsorted(column, [first, first + 2048]))
        part = np.zeros((len(sets), 2048), np.float32)
        part[owner[own], column[own] - first] = 1
        shared += part @ part.T
    union = sizes[:, None] + sizes[None, :] - shared
    fits = (100 * shared >= percent * union) & (roots[:, None] != roots[None, :])
    if other.min() != other.max():
        fits &= other[:, None] != other[None, :]
    return np.argwhere(np.triu(fits, 1))


def _links_across(rooted: DataFrame, docs: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """All links between different components within a band.

    ``rooted`` has ``band``, ``id``, ``root`` and ``n_shingles``.  Members of a
    band are compared in blocks of bounded size, each block with itself and
    each other one, on their full sets.  Only links leave a task, not pairs.
    """
    sizes = rooted.groupBy("band").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_MEMBERS)).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    meets = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (
        rooted.join(sizes, "band")
        .select("band", "id", "root", block.alias("block"), meets.alias("with"))
        .select("band", "id", "root", "block", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
    )
    sets = materialise(_full_sets(docs, rooted.select("id"), shingle_words))

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        hashes = group.column("hashes").combine_chunks()
        values, bounds = np.asarray(hashes.flatten()), np.concatenate([[0], np.cumsum(hashes.value_lengths())])
        found = links_within(
            np.asarray(group.column("root")),
            [values[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)],
            np.asarray(group.column("block")),
            percent,
        )
        ids = np.asarray(group.column("id"))
        return pa.table({"a": ids[found].min(1, initial=1 << 62), "b": ids[found].max(1, initial=-(1 << 62))})

    return dealt.join(sets, "id").groupBy("band", "low", "high").applyInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, percent: int = 75, shingle_words: int = 5) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` per cent.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links, its own included) and ``kept`` (whether it is that
    one).  Texts that are NULL or without words are linked with nothing.  Rows
    without an id aren't compared; their component is NULL and they are kept.
    Of rows that share an id, each is grouped by its own text.  Other columns
    are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketched = materialise(sketch(docs, shingle_words))
    classes = materialise(
        sketched.where(F.col("doc_id").isNotNull() & F.col("set_key").isNotNull())
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("id"), *(F.first(c).alias(c) for c in ("n_shingles", "registers", "bands")))
    )
    # Both the leaders and the join with them read this one exchange.
    members = classes.select("id", "n_shingles", F.explode("bands").alias("band")).repartition("band")
    leaders = (
        members.groupBy("band")
        .agg(F.min(F.struct(F.xxhash64("id", "band"), "id")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("band", F.col("first.id").alias("leader"))
    )
    candidates = materialise(members.join(leaders, "band"))
    pair = (F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b"))
    led = candidates.where("id != leader").select(*pair).distinct()
    links = materialise(_confirmed(led, docs, classes, percent, shingle_words))
    roots = connected_components(links)

    # Bands whose members are still in several components: compare those across components.
    rooted = candidates.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "root", F.coalesce("root", "id")
    )
    mixed = rooted.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
    rooted = materialise(rooted.join(mixed.where("low != high and n > 2").select("band"), "band"))
    more = _links_across(rooted, docs, percent, shingle_words)
    roots = connected_components(links.union(more))

    component = classes.join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        "set_key", F.coalesce("root", "id").alias("component_id")
    )
    return (
        sketched.select("doc_id", "n_shingles", "set_key")
        .join(component, "set_key", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
