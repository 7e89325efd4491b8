"""The works whose abstracts are most relevant to each work about to be submitted.

Relevance is BM25: rare words that both abstracts have count most, and long
abstracts less.  Works and queries meet in tiles, a group of works with a block
of queries, both of bounded size.  Each tile scores every work that shares a word,
and passes only the best on: words that many works have are columns of a matrix,
the others have lists of their works.  So no pair of works is ever moved, and no
word has to be left out for being common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regsync.session import materialise

#: How fast repeats of a word lose weight, and how much long abstracts do.
SATURATION, LENGTH_SHARE = 1.2, 0.75
#: Works and queries of a tile.
TILE_WORKS, TILE_QUERIES = 1 << 15, 1 << 14
#: Works and queries scored at once.
CHUNK_WORKS, CHUNK_QUERIES = 1 << 13, 1 << 8
#: A word is a column if one in so many works has it; the most common ones, up to a number.
COLUMN_FROM, COLUMNS = 16, 1 << 10


def all_words(text: Column) -> Column:
    """Runs of letters and digits in lower case, repeats included."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1)), F.lower)


def word_weights(pub_record: DataFrame) -> DataFrame:
    """``pub_id`` with the hashes of its abstract's different words and what each adds to a score.

    A work's abstract is that of its record with the highest id among those with
    one.  Works without words in it are left out.
    """
    abstracts = pub_record.where("abstract is not null").groupBy("pub_id").agg(F.max_by("abstract", "record_id").alias("a"))
    texts = materialise(abstracts.select("pub_id", all_words(F.col("a")).alias("words")).where(F.size("words") > 0))
    number, mean = texts.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    length = F.size("words").alias("length")
    times = texts.select("pub_id", length, F.explode("words").alias("w")).groupBy("pub_id", "length", F.xxhash64("w").alias("word")).count()
    works = times.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (F.lit(number) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    longer = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean or 1.0)
    weight = rarity * (SATURATION + 1) * F.col("count") / (F.col("count") + SATURATION * longer)
    pairs = F.sort_array(F.collect_list(F.struct("word", weight.alias("weight"))))
    return times.join(works, "word").groupBy("pub_id").agg(pairs.alias("words"))


def _lists(works: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position of the work, word and weight of each word of each work."""
    lists = works.column("words").combine_chunks()
    words, weights = (lists.flatten().field(i).to_numpy() for i in (0, 1))
    return np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), words, weights


def _scores(works: pa.Table, queries: pa.Table) -> Iterator[np.ndarray]:
    """The scores of all works, by rows of queries, a few queries at a time."""
    owner, words, weights = _lists(works)
    order = np.argsort(words, kind="stable")
    owner, weights = owner[order], weights[order]
    known, first, times = np.unique(words[order], return_index=True, return_counts=True)
    common = np.argsort(-times, kind="stable")[:COLUMNS]
    common = common[times[common] * COLUMN_FROM >= len(works)]
    column = np.full(len(known), -1)
    column[common] = np.arange(len(common))
    at = np.repeat(column, times)
    matrix = np.zeros((len(common), len(works)))
    matrix[at[at >= 0], owner[at >= 0]] = weights[at >= 0]
    for start in range(0, len(queries), CHUNK_QUERIES):
        some = queries.slice(start, CHUNK_QUERIES)
        row, wanted, _ = _lists(some)
        place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        row, place = row[known[place] == wanted], place[known[place] == wanted]
        asked = np.zeros((len(some), len(common)))
        listed = column[place] < 0
        asked[row[~listed], column[place[~listed]]] = 1
        scores = asked @ matrix
        for i, a, n in zip(row[listed].tolist(), first[place[listed]].tolist(), times[place[listed]].tolist(), strict=True):
            scores[i, owner[a : a + n]] += weights[a : a + n]
        yield scores


def _at_least(scores: np.ndarray, best: int) -> np.ndarray:
    """For each row, a value that ``best`` scores reach: as many stretches of the row have one."""
    stretches = np.maximum.reduceat(scores, np.arange(0, scores.shape[1], 64), axis=1)
    if stretches.shape[1] < best:
        return np.zeros(len(scores))
    return np.partition(stretches, -best, axis=1)[:, -best]


def best_works(works: pa.Table, queries: pa.Table, best: int) -> pa.Table:
    """The ``best`` works for each query, by score to six decimals, then id."""
    works = works.sort_by("pub_id")
    found = []
    for i in range(0, len(works), CHUNK_WORKS):
        some = works.slice(i, CHUNK_WORKS)
        ids, start = some.column("pub_id").to_numpy(), 0
        for scores in _scores(some, queries):
            asked = queries.column("pub_id").slice(start, len(scores)).to_numpy()
            start += len(scores)
            own = np.minimum(np.searchsorted(ids, asked), len(ids) - 1)
            itself = ids[own] == asked
            scores[itself, own[itself]] = 0
            # Scores that differ by less than the last decimal may be equal in it.
            row, at = np.nonzero((scores >= _at_least(scores, best)[:, None] - 2e-6) & (scores > 0))
            found.append((asked[row], ids[at], scores[row, at]))
    query, related, score = (np.concatenate([f[i] for f in found]) if found else np.zeros(0) for i in range(3))
    order = np.lexsort((related, -score.round(6), query))
    query, related, score = query[order], related[order], score[order]
    top = np.arange(len(query)) - np.searchsorted(query, query) < best
    columns = zip((query, related, score), (pa.int64(), pa.int64(), pa.float64()), strict=True)
    return pa.table([pa.array(c[top], kind) for c, kind in columns], names=["pub_id", "related_pub_id", "score"])


def related_works(pub_record: DataFrame, queries: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` most relevant other works for each ``pub_id`` in ``queries``, by score to six decimals, then id.

    Works that share no word aren't related.  Queries without an abstract have no rows.
    """
    works = materialise(word_weights(pub_record))
    asked = materialise(works.join(queries.select("pub_id").distinct(), "pub_id", "left_semi"))
    groups, blocks = works.count() // TILE_WORKS + 1, asked.count() // TILE_QUERIES + 1

    group, block = (F.pmod(F.xxhash64("pub_id", F.lit(n)), F.lit(n)).cast("int") for n in (groups, blocks))
    left = works.select("*", group.alias("group"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    right = asked.select("*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), block.alias("block"))
    # Tiles are small but take long, so they get partitions of their own.
    left, right = (side.repartition(3 * groups * blocks, "group", "block") for side in (left, right))
    tiles = left.groupBy("group", "block").cogroup(right.groupBy("group", "block"))
    scored = tiles.applyInArrow(lambda works, asked: best_works(works, asked, best), "pub_id long, related_pub_id long, score double")
    order = Window.partitionBy("pub_id").orderBy(F.desc(F.round("score", 6)), "related_pub_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("pub_id", "rank", "related_pub_id", "score")
