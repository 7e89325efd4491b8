"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before kept, and writes its own as
Parquet.  ``run(spark, table_dir)`` starts from the table ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsync.llm import decontamination, line_templates, near_duplicates, packing, toxicity
from regsync.llm.jobs import TOXIC_FROM, read
from regsync.session import materialise


def apart(docs: DataFrame) -> DataFrame:
    """The documents with all columns but id and text in ``given``, where no operator takes them for its own."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("_"), *others).alias("given"))


def together(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns in their old order."""
    return docs.select(*(F.col(c if c in ("doc_id", "text") else f"given.`{c}`").alias(c) for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents that a model learned from ``labels`` doesn't find toxic.

    NULL and empty texts aren't toxic.  Rows with repeated ids are judged each by its own text.
    """
    model = toxicity.train_toxicity_model(docs, read(spark, table_dir, "labels"))
    return together(toxicity.score_toxicity(apart(docs), model).where(F.col("score") < TOXIC_FROM), docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents without lines that earlier ones have; those with no other lines go.

    NULL, empty and blank texts stay as they are.  ``n_chars``, where there is such a column, is counted anew.
    """
    cleaned = line_templates.drop_recurring_lines(apart(docs))
    emptied = (F.col("n_dropped") > 0) & ~F.col("text").rlike(r"\S")
    kept = together(cleaned.where(~F.coalesce(emptied, F.lit(False))), docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """One document of each group of near-duplicates.

    Documents are told apart by id and text, so a text stays even if its id
    stands for others too.  Of rows equal in both, one stays.  NULL and empty
    texts have no duplicates.
    """
    key = F.xxhash64("doc_id", "text")
    found = near_duplicates.near_duplicates(docs.select(key.alias("doc_id"), "text")).groupBy("doc_id")
    found = found.agg(F.first("kept").alias("kept"), F.count(F.lit(1)).alias("n")).where("not kept or n > 1")
    found = materialise(found.select(F.col("doc_id").alias("_key"), F.col("kept").alias("_kept")))
    once = docs.join(found, key == F.col("_key"), "left_anti")
    repeated = docs.join(found.where("_kept"), key == F.col("_key"), "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(repeated)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item; NULL and empty texts repeat none."""
    matched = decontamination.benchmark_matches(apart(docs), read(spark, table_dir, "benchmark"))
    return together(matched.where(F.size("matches") == 0), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Token ids of all documents in pieces, each with its place in a training sequence.

    NULL and empty texts are one end token.  Rows with repeated ids are packed each by itself.
    """
    pieces = packing.token_pieces(docs.select("doc_id", "text"), os.environ["TOKENIZER_DIR"])
    return packing.pack(pieces)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near-duplicates", drop_duplicates),
    ("benchmark decontamination", drop_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read(spark, table_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, table_dir))
    return docs
