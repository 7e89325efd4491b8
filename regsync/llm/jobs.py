"""Jobs over a folder of text tables: each takes ``(spark, table_dir)`` and returns its whole result.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ...), ``labels``
(``doc_id``, ``toxic``), ``benchmark`` (``item_id``, ``text``) and ``pages``
(``page_id``, ``url``, ``html``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regsync.llm import (
    decontamination,
    language,
    language_model,
    licenses,
    line_templates,
    near_duplicates,
    packing,
    quality,
    toxicity,
    warc,
)
from regsync.session import new_run_dir

#: A text counts as toxic from this probability on.
TOXIC_FROM = 0.3


def read(spark: SparkSession, table_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{table}.parquet")


def held_out() -> Column:
    """Documents kept from training, so that results on them are honest."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The language of each document, learned from those that name theirs."""
    docs = read(spark, table_dir, "documents").select("doc_id", "text", "lang", held_out().alias("held_out"))
    model = language.train_language_model(docs.where(~F.col("held_out")))
    return language.predict_language(docs.drop("lang"), model).drop("text")


def toxic_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """How likely each document is toxic, and where, learned from labelled ones."""
    docs = read(spark, table_dir, "documents").select("doc_id", "text", held_out().alias("held_out"))
    model = toxicity.train_toxicity_model(docs.where(~F.col("held_out")), read(spark, table_dir, "labels"))
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select("doc_id", "held_out", "score", predicted, "passages")


def recurring_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each document without the lines that an earlier one has."""
    return line_templates.drop_recurring_lines(read(spark, table_dir, "documents").select("doc_id", "text"))


def page_archives(spark: SparkSession, table_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list what each record holds."""
    archives = warc.write_archives(read(spark, table_dir, "pages"), new_run_dir(spark, "archives"), "2027-01-01T00:00:00Z")
    page = F.expr("try_cast(substring_index(record_id, ':', -1) as bigint)")
    return warc.read_archives(spark, archives).select(
        page.alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        F.expr("cast(substring_index(refers_to, ':', -1) as bigint)").alias("refers_to"),
        "url",
    )


def benchmark_contamination(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which documents repeat passages of which benchmark items."""
    return decontamination.contamination(read(spark, table_dir, "documents"), read(spark, table_dir, "benchmark"))


def document_licenses(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which licences each document states."""
    return licenses.license_summary(read(spark, table_dir, "documents"))


def packed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2048 tokens."""
    docs = read(spark, table_dir, "documents").select("doc_id", "text")
    pieces = packing.token_pieces(docs, os.environ["TOKENIZER_DIR"])
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def corpus_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """How well each document is predicted by the word pairs of the others."""
    return language_model.language_model_scores(read(spark, table_dir, "documents"))


def duplicate_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one to keep of each."""
    return near_duplicates.near_duplicates(read(spark, table_dir, "documents"))


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which documents to keep: not too short or repetitive, and good by the votes of all rules."""
    found = quality.text_quality(read(spark, table_dir, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    kept = (~failed & (F.col("quality") >= 0.5)).alias("kept")
    return found.select("doc_id", *counts, failed.alias("base_failed"), kept, "quality")
