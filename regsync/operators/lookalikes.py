"""Works not yet submitted whose title resembles a submitted work's.

Two titles that share four fifths of their words differ in few: in at most a
ninth of both their lengths.  So the words are dealt into parts, two more than
may differ.  A word that only one title has spoils one part, and at least two
parts agree.  Titles are joined on pairs of parts, which hold several words
each: common words alone bring no titles together, and no pair is lost.  Equal
titles are compared once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsync.session import materialise

# Shared words are at least 4 of 5 different ones: a similarity of 0.8, in whole numbers.
SHARED, OF = 4, 5
#: Titles that may differ in more words are joined on single parts, as pairs would be too many.
PAIRED = 8


def title_words(title: Column) -> Column:
    """The distinct words of a title, as runs of letters and digits in lower case, sorted."""
    runs = F.regexp_extract_all(title, F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))
    return F.array_sort(F.array_distinct(F.transform(runs, F.lower)))


def _differing(both: Column) -> Column:
    """How many words at most only one of two similar titles has, by the sum of their lengths."""
    return F.floor(both * (OF - SHARED) / (OF + SHARED)).cast("int")


def _part(word: Column, parts: Column) -> Column:
    return F.pmod(F.hash(word), parts)


def part_keys(titles: DataFrame) -> DataFrame:
    """A row per title and choice of parts: their numbers ``at``, of ``parts`` in all, and the ``key`` of their words.

    The number of parts depends on the other title's length, so each that may come up is there.
    """
    size = F.size("words")
    fewest, most = F.ceil(size * SHARED / OF).cast("int"), F.floor(size * OF / SHARED).cast("int")
    dealt = titles.withColumn("differ", F.explode(F.sequence(_differing(size + fewest), _differing(size + most))))
    dealt = dealt.withColumn("parts", F.col("differ") + F.when(F.col("differ") <= PAIRED, 2).otherwise(1))
    last = F.col("parts") - 1
    pairs = F.flatten(
        F.transform(F.sequence(F.lit(0), last - 1), lambda i: F.transform(F.sequence(i + 1, last), lambda j: F.array(i, j)))
    )
    single = F.transform(F.sequence(F.lit(0), last), lambda i: F.array(i))
    chosen = dealt.withColumn("at", F.explode(F.when(F.col("differ") <= PAIRED, pairs).otherwise(single)))
    words = F.filter("words", lambda w: F.array_contains("at", _part(w, F.col("parts"))))
    return chosen.withColumn("key", F.xxhash64("differ", "at", words))


def lookalike_works(publication: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per unsubmitted work with lookalikes: their number, and the most similar (lowest id in a tie)."""
    known = ledger.select("pub_id").distinct().withColumn("submitted", F.lit(True))
    works = materialise(
        publication.select("pub_id", title_words(F.col("title")).alias("words"))
        .where(F.size("words") > 0)
        .join(known, "pub_id", "left")
        .select("pub_id", "words", F.col("submitted").isNotNull().alias("submitted"))
    )
    titles = works.groupBy("words").agg(
        F.min(F.when(F.col("submitted"), F.col("pub_id"))).alias("submitted_pub_id"),
        F.count_if("submitted").alias("works"),
        F.count_if(~F.col("submitted")).alias("open_works"),
    )
    # Written, so that the join can split a very common key.
    keyed = materialise(part_keys(titles))
    left = keyed.where("open_works > 0").select("key", "differ", "parts", "at", "words")
    right = keyed.where("works > 0").select("key", "submitted_pub_id", "works", F.col("words").alias("other"))
    shared = F.size(F.array_intersect("words", "other"))
    union = F.size("words") + F.size("other") - shared
    only_one = F.concat(F.array_except("words", "other"), F.array_except("other", "words"))
    spoilt = F.transform(only_one, lambda w: _part(w, F.col("parts")))
    agreeing = F.array_except(F.sequence(F.lit(0), F.col("parts") - 1), spoilt)
    pairs = (
        left.join(right, "key")
        .where(F.col("differ") == _differing(F.size("words") + F.size("other")))
        .where(F.size("words") * OF >= F.size("other") * SHARED)
        .where(F.size("other") * OF >= F.size("words") * SHARED)
        .where(shared * OF >= union * SHARED)
        # Titles that agree in more parts count at the first ones.
        .where(F.slice(agreeing, F.lit(1), F.size("at")) == F.col("at"))
        .select("words", "submitted_pub_id", "works", (shared / union).alias("similarity"))
    )
    best = pairs.groupBy("words").agg(
        F.max(F.struct("similarity", (-F.col("submitted_pub_id")).alias("_id"))).alias("_b"),
        F.sum("works").alias("lookalikes"),
    )
    return works.where(~F.col("submitted")).join(best, "words").select(
        "pub_id", (-F.col("_b._id")).alias("submitted_pub_id"), F.col("_b.similarity").alias("similarity"), "lookalikes"
    )
