"""Drop lines whose template already occurred in another document.

Lines are sorted into a tree of fixed depth: by their number of words, then by
their first words.  Numbers count as one variable field.  Most leaves hold one
line only, or equal ones.  In the others, lines become templates in two ways:

- The words that are rarest at their place in the leaf are fields, up to a
  quarter of the line.  So several fields may vary: a name here, a town there.
- Any one quarter of the line may vary, so that a line with a changed stretch
  meets the others even where many of them have changes of their own.

Short lines agree by chance more easily, so a varied one must recur in several
documents, as must a line of one or two words.
Each template is a hashed key.  All lines of a template are in one leaf, so the
lines move once, to the others of their leaf.  Leaves too large for one task are
compared by joins.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regsync.session import materialise

#: First words that lines of one template share in any case.
LEADING = 2
#: Equal lines of so many words, and lines of ``VARIED`` words with fields, are no chance.
SHORTEST, VARIED = 3, 12
#: Other templates count if so many different documents have them.
SEVERAL = 3
QUARTERS = 4
#: Lines of the largest leaf that one task takes.
LEAF_LINES = 1 << 18

LINE = ("_id", "_text", "_line")


def split_lines(docs: DataFrame) -> DataFrame:
    """The lines of each text, numbers masked: the leaf, the key of the whole line and whether that is ``weak``.

    Blank lines are left out, and so are lines of one or two words without a
    letter, such as brackets and rules, which are part of a text's form.
    """
    lines = docs.select("_id", "_text", F.posexplode(F.split("text", "\n")).alias("_line", "line"))
    numbered = F.regexp_replace(F.lower("line"), r"[0-9]+", "0")
    # Most lines have single spaces only, which is quicker to see than to replace.
    uneven = reduce(or_, (F.col("line").contains(c) for c in ("  ", "\t", "\v", "\f", "\r")))
    masked = F.trim(F.when(uneven, F.regexp_replace(numbered, r"\s+", " ")).otherwise(numbered))
    lines = lines.select(*LINE, masked.alias("line")).withColumn("size", F.size(F.split("line", " ")))
    found = F.struct(
        F.xxhash64("line").alias("key"),
        (F.col("size") < SHORTEST).alias("weak"),
        F.xxhash64("size", F.substring_index("line", " ", LEADING)).alias("leaf"),
        "line",
    )
    # A filter would be moved before the masking, which would then be done twice.
    kept = F.when((F.col("size") >= SHORTEST) | F.col("line").rlike(r"\p{L}"), found)
    return lines.select(*LINE, F.inline(F.array_compact(F.array(kept))))


def word_hashes(line: str) -> Column:
    """A hash of each word of a masked line."""
    return F.transform(F.split(line, " "), lambda w: F.hash(w))


def _quarter() -> Column:
    return F.ceil(F.size("words") / QUARTERS).cast("int")


def quarter_keys() -> Column:
    """Keys of a line without one of its quarters."""
    words, quarter = F.col("words"), _quarter()

    def without(i: int) -> Column:
        rest = F.concat(F.slice(words, 1, quarter * i), F.slice(words, quarter * (i + 1) + 1, F.size(words)))
        # A quarter within the first words, or past the last one, has nothing that could vary.
        return F.when((quarter * (i + 1) > LEADING) & (quarter * i < F.size(words)), F.xxhash64("leaf", F.lit(i), rest))

    return F.array_compact(F.array(*(without(i) for i in range(QUARTERS))))


def field_key(counts: str) -> Column:
    """The key of a line without its fields, from how many lines of its leaf have each word at its place."""

    def template(fixed: Column) -> Column:
        # Fields stay as places without a word.
        return F.xxhash64("leaf", F.lit(-1), F.transform(counts, lambda w: F.when(w["n"] >= fixed, w["word"]).otherwise(0)))

    # Sorted once and named, instead of for every word.
    return F.transform(F.array(F.get(F.sort_array(f"{counts}.n"), F.ceil(F.size(counts) / QUARTERS).cast("int"))), template)[0]


def quarter_templates(lines: DataFrame) -> DataFrame:
    """Keys of each line without one of its quarters."""
    return lines.select(*LINE, F.explode(quarter_keys()).alias("key"), (F.size("words") < VARIED).alias("weak"))


def field_templates(lines: DataFrame) -> DataFrame:
    """The key of each line without its fields, the words that few lines of its leaf have at their place.

    Copies of a text count once.  All lines of a template have its fixed words,
    and fewer have any one field's word.  As at most a quarter of the words are
    fields, the first word beyond a quarter, from the rarest on, tells how many
    have the fixed ones.
    """
    once = lines.groupBy("_text", "_line").agg(F.min("_id").alias("_id"), F.any_value("leaf").alias("leaf"), F.any_value("words").alias("words"))
    # Written, so that joins can split the places of a very common template.
    places = materialise(once.select(*LINE, "leaf", F.posexplode("words").alias("place", "word")))
    common = materialise(places.groupBy("leaf", "place", "word").agg(F.count(F.lit(1)).alias("n")))
    found = places.join(common, ["leaf", "place", "word"]).groupBy(*LINE, "leaf")
    found = found.agg(F.sort_array(F.collect_list(F.struct("place", "word", "n"))).alias("words"))
    return found.select(*LINE, field_key("words").alias("key"), (F.size("words") < VARIED).alias("weak"))


def recurring_templates(keyed: DataFrame) -> DataFrame:
    """The lines that an earlier document has, by any of their keys; weak keys count in ``SEVERAL`` documents."""
    first = (
        keyed.groupBy("key")
        .agg(F.min("_id").alias("first"), F.min_by("_text", "_id").alias("text"), F.max("_id").alias("last"))
        .where("first < last")
        .drop("last")
    )
    met = materialise(keyed.join(first, "key").where("first < _id and text != _text").select("key", "weak", *LINE))
    # The first document isn't among those met.  Written, as a join can split a very common key only if both sides are read anew.
    counted = met.where("weak").groupBy("key").agg(F.count_distinct("_text").alias("n"))
    several = materialise(counted.where(F.col("n") >= SEVERAL - 1).select("key"))
    return met.where("not weak").unionByName(met.where("weak").join(several, "key", "left_semi")).select(*LINE)


def recurring_by_joins(lines: DataFrame) -> DataFrame:
    """``_text`` and ``_line`` of the lines that an earlier document has, for leaves of any size."""
    # Only leaves where different texts have different lines can hold a template with fields.
    varied = (
        lines.where("not weak")
        .groupBy("leaf")
        .agg(*(f(c).alias(f"{f.__name__}_{c}") for c in ("_text", "key") for f in (F.min, F.max)))
        .where("min__text < max__text and min_key < max_key")
    )
    shared = lines.join(materialise(varied.select("leaf")), "leaf", "left_semi")
    shared = materialise(shared.select(*LINE, "leaf", word_hashes("line").alias("words")))
    templates = materialise(quarter_templates(shared).unionByName(field_templates(shared)))
    found = recurring_templates(lines.select("key", "weak", *LINE)).unionByName(recurring_templates(templates))
    return found.select("_text", "_line")


def word_places(lines: DataFrame) -> DataFrame:
    """A row for each word of the lines that may share a template with fields, and one for each other line.

    Only leaves where different texts have different lines can hold such a
    template.  Lines of leaves with a single text recur nowhere and are left out.
    """
    # Copies of a text count once.
    copies = Window.partitionBy("leaf", "_text", "_line").orderBy("_id")
    once = lines.repartition("leaf").withColumn("copy", F.row_number().over(copies)).where("copy = 1")
    leaf = Window.partitionBy("leaf")
    differ = {name: F.min(c).over(leaf) < F.max(c).over(leaf) for name, c in (("texts_differ", "_text"), ("lines_differ", "key"))}
    once = once.withColumns(differ).where("texts_differ")
    # Lines of one or two words recur as a whole only, and so do lines that are all alike.
    once = once.select(*LINE, "leaf", F.struct("key", "weak").alias("whole"), F.expr("lines_differ and not weak").alias("varied"), "line")
    words = F.when(F.col("varied"), word_hashes("line")).otherwise(F.array(F.lit(0)))
    return once.select(*LINE, "leaf", "whole", "varied", F.posexplode(words).alias("place", "word"))


def recurring_in_leaves(lines: DataFrame) -> DataFrame:
    """``_text`` and ``_line`` of the lines that an earlier document has.

    The lines move once, to their leaf; all counts are windows within leaves.
    """
    counted = word_places(lines).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("leaf", "place", "word")))
    counted = counted.groupBy("leaf", *LINE, "whole", "varied").agg(F.sort_array(F.collect_list(F.struct("place", "word", "n"))).alias("counts"))
    counted = counted.withColumn("words", F.col("counts.word"))
    varied = F.when(F.col("varied"), F.array_append(quarter_keys(), field_key("counts"))).otherwise(F.array().cast("array<long>"))
    keys = F.concat(F.array("whole"), F.transform(varied, lambda key: F.struct(key.alias("key"), (F.size("words") < VARIED).alias("weak"))))
    same = Window.partitionBy("leaf", "key")
    keyed = counted.select("leaf", *LINE, F.inline(keys)).withColumn("first", F.min(F.struct("_id", "_text")).over(same))
    met = keyed.where("first._id < _id and first._text != _text").drop("first")
    met = met.withColumn("nth", F.dense_rank().over(same.orderBy("_text"))).withColumn("texts", F.max("nth").over(same))
    # The first document isn't among those met.
    return met.where(~F.col("weak") | (F.col("texts") >= SEVERAL - 1)).select("_text", "_line")


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """Replace each ``text`` by its lines that no earlier document has; add ``n_lines`` and ``n_dropped``.

    Documents come in the order of ``doc_id``, those without an id last.  The
    first document with a template keeps its line, so nothing is lost
    altogether.  Exact copies of a document all keep the same lines: finding
    those is another task.  Lines end at line feeds.  A NULL text stays NULL
    and has no lines; other columns pass through, but ``n_lines`` and
    ``n_dropped`` are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped").withColumns(
        {"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)), "_text": F.xxhash64("text")}
    )
    # Taken apart anew for each use, as the lines take as much room as the texts.
    lines = split_lines(docs)
    large = materialise(lines.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LEAF_LINES).select("leaf"))
    if large.isEmpty():
        dropped = recurring_in_leaves(lines)
    else:
        dropped = recurring_in_leaves(lines.join(F.broadcast(large), "leaf", "left_anti"))
        dropped = dropped.unionByName(recurring_by_joins(materialise(lines.join(F.broadcast(large), "leaf", "left_semi"))))
    # Copies of a text share its lines' fate.
    recurring = dropped.groupBy("_text").agg(F.collect_set("_line").alias("_dropped"))
    parts = F.split("text", "\n")
    kept = F.filter(parts, lambda line, i: ~F.array_contains("_dropped", i))
    return (
        # The lines to drop grow with the documents, too many for each task to hold.
        docs.join(recurring.hint("merge"), "_text", "left")
        .withColumns(
            {
                "n_lines": F.coalesce(F.size(parts), F.lit(0)).cast("long"),
                "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"),
                "text": F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
            }
        )
        .withColumn("n_lines", F.greatest("n_lines", F.lit(0)))
        .withColumn("n_dropped", F.greatest("n_dropped", F.lit(0)))
        .drop("_id", "_text", "_dropped")
    )
