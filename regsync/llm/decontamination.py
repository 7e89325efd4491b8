"""Find passages of benchmark items in documents with an Aho-Corasick automaton.

Benchmark texts are cut into windows of consecutive words.  All windows of all
items go into one automaton, which then reads each document once and reports
every window that occurs.  Normalising keeps the length of a text in bytes, so
each find maps straight back to a place in the original.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsync.llm.words import ALNUM, TextBlock, WordHasher, text_blocks

#: An automaton holds windows of about so many bytes of benchmark text; more text makes more of them.
AUTOMATON_BYTES = 4_000_000

MATCHES = "array<struct<item_id: string, word: int, n_words: int, start: int, end: int>>"


def _normalised(words: list[bytes]) -> str:
    """Words between single spaces, one character per byte."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def item_windows(text: str | None, window: int) -> set[str]:
    """The runs of ``window`` words of a benchmark text, or all its words if they are fewer."""
    words = bytes(ALNUM[np.frombuffer((text or "").encode(), np.uint8)]).replace(b"\0", b" ").split()
    if not words:
        return set()
    return {_normalised(words[i : i + window]) for i in range(max(1, len(words) - window + 1))}


def _automata(benchmark: DataFrame, window: int) -> list[dict[str, tuple[int, list[str]]]]:
    """Windows with their length in words and their items, in groups of bounded size."""
    groups, size = [defaultdict(set)], 0
    for item in benchmark.select(F.col("item_id").cast("string"), "text").orderBy("item_id", "text").toLocalIterator():
        if size > AUTOMATON_BYTES:
            groups.append(defaultdict(set))
            size = 0
        for key in item_windows(item.text, window):
            groups[-1][key].add(item.item_id)
            size += len(key)
    return [{k: (k.count(" ") - 1, sorted(v, key=str)) for k, v in g.items()} for g in groups if g]


def _find(block: TextBlock, hasher: WordHasher, automaton) -> list[list[dict]]:
    """All windows that occur in each document of a block."""
    data, starts, ends, bounds = hasher.spans(block)
    found = []
    for d in range(len(block)):
        low, high = block.bounds[d], block.bounds[d + 1]
        own = slice(bounds[d], bounds[d + 1])
        words = bytes(data[low:high]).replace(b"\0", b" ").split()
        text, rows = _normalised(words), []
        for at, (n, items) in automaton.iter(text) if words else ():
            last = text.count(" ", 0, at) - 1
            first = last - n + 1
            span = int(starts[own][first] - low), int(ends[own][last] - low)
            rows += [{"item_id": i, "word": first, "n_words": n, "start": span[0], "end": span[1]} for i in items]
        found.append(rows)
    return found


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Add ``n_words`` and ``matches`` to each document.

    Words are runs of ASCII letters and digits and of anything beyond ASCII;
    A-Z equals a-z.  A match is one place where a run of ``window`` words of an
    item occurs, or the whole item if it is shorter: the item, the first word
    (from 0), the number of words, and the byte range in the UTF-8 text.  NULL
    texts have no words; items without words never match.  All other columns
    pass through, but columns named like the two new ones are replaced.

    A benchmark of more than ``AUTOMATON_BYTES`` is read by several automata,
    one after the other in the same stream of documents.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "matches").withColumns(
        {"n_words": F.lit(0).cast("long"), "matches": F.array().cast(MATCHES)}
    )
    schema = docs.schema
    for windows in _automata(benchmark, window) or [{}]:
        shared = spark.sparkContext.broadcast(windows)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            automaton = ahocorasick.Automaton()
            for key, value in shared.value.items():
                automaton.add_word(key, value)
            if not shared.value:
                automaton.add_word("\0", (0, []))
            automaton.make_automaton()
            hasher = WordHasher(ALNUM)
            for batch in batches:
                for block in text_blocks(batch.column("text")):
                    part = batch.slice(block.first, len(block))
                    counts = pa.array(np.diff(hasher.spans(block)[3]), pa.int64())
                    kind = part.schema.field("matches").type
                    found, earlier = _find(block, hasher, automaton), part.column("matches").to_pylist()
                    both = pa.array([a + b for a, b in zip(earlier, found, strict=True)], kind)
                    part = part.set_column(part.schema.get_field_index("n_words"), "n_words", counts)
                    yield part.set_column(part.schema.get_field_index("matches"), "matches", both)

        docs = docs.mapInArrow(run, schema)
    return docs


def hit_words(matches: str = "matches") -> F.Column:
    """How many words of a document lie inside any match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["word"].alias("a"), (m["word"] + m["n_words"]).alias("b"))))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("hit"))
    return F.aggregate(
        spans,
        start,
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["b"]).alias("end"),
            (acc["hit"] + F.greatest(F.lit(0), s["b"] - F.greatest(acc["end"], s["a"]))).alias("hit"),
        ),
        lambda acc: acc["hit"],
    )


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: words, words inside benchmark windows, and the items found.

    ``items_sha256`` is the SHA-256 of the distinct item ids, sorted as
    strings and joined by commas; items without an id count for the hit words
    but aren't listed.
    """
    items = F.array_sort(F.array_distinct(F.array_compact(F.col("matches.item_id"))))
    return (
        benchmark_matches(docs.select("doc_id", "text"), benchmark, window)
        .select("doc_id", "n_words", hit_words().alias("n_hit"), items.alias("items"))
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
        )
    )
