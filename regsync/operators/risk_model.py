"""Which submitted works are likely to end up unreleased or hidden in the registry.

A logistic regression (Spark MLlib) over catalog and ledger features of each
submission, learned from those whose outcome is known.  The
others are scored too: they are the ones whose outcome is still to come.  Features are built with joins
and grouped counts; training and scoring run on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsync.config import SyncConfig
from regsync.functions.columns import type_key
from regsync.operators.selection import primary_files, repository_records
from regsync.session import materialise

NUMERIC_FEATURES = (
    "has_doi",
    "has_report_number",
    "people",
    "log_file_size",
    "has_abstract",
    "title_length",
    "media_failed",
    "records",
)


def registry_states(registry_record: DataFrame) -> DataFrame:
    """``label`` 1 for each ``registry_id`` that the registry's export has as unreleased or hidden, else 0."""
    held_back = F.coalesce(F.col("workflow_status") == "SV", F.lit(False)) | F.coalesce("hidden_flag", F.lit(False))
    return registry_record.groupBy("registry_id").agg(F.max(held_back.cast("double")).alias("label"))


def finished_reviews(review_outcome: DataFrame) -> DataFrame:
    """``label`` 1 for each ``registry_id`` whose review ended without a release, else 0."""
    held_back = (F.col("outcome") != "released").cast("double")
    return review_outcome.groupBy("registry_id").agg(F.max(held_back).alias("label"))


def risk_features(
    ledger: DataFrame,
    outcomes: DataFrame,
    publication: DataFrame,
    pub_record: DataFrame,
    record_file: DataFrame,
    record_person: DataFrame,
    cfg: SyncConfig,
) -> DataFrame:
    """One row per ledger submission with its features; ``label`` is NULL where ``outcomes`` has none."""
    recs = repository_records(pub_record, cfg)
    latest = recs.groupBy("pub_id").agg(
        F.max(F.struct("record_id", "abstract")).alias("r"), F.count(F.lit(1)).alias("records")
    ).select("pub_id", "r.record_id", "r.abstract", "records")
    people = record_person.groupBy("record_id").agg(F.count(F.lit(1)).alias("people"))
    sizes = primary_files(record_file).groupBy("record_id").agg(F.max("size").alias("file_size"))
    works = publication.select("pub_id", type_key("pub_type").alias("pub_type"), "title", "number")
    rows = (
        ledger.select("id", "registry_id", "pub_id", "doi", "media_response_code")
        .join(outcomes, "registry_id", "left")
        .join(works, "pub_id", "left")
        .join(latest, "pub_id", "left")
        .join(people, "record_id", "left")
        .join(sizes, "record_id", "left")
    )
    return rows.select(
        "id",
        "registry_id",
        "pub_id",
        "label",
        F.coalesce("pub_type", F.lit("unknown")).alias("pub_type"),
        F.col("doi").isNotNull().cast("double").alias("has_doi"),
        F.col("number").isNotNull().cast("double").alias("has_report_number"),
        F.coalesce("people", F.lit(0)).cast("double").alias("people"),
        F.log1p(F.coalesce("file_size", F.lit(0))).alias("log_file_size"),
        F.col("abstract").isNotNull().cast("double").alias("has_abstract"),
        F.coalesce(F.length("title"), F.lit(0)).cast("double").alias("title_length"),
        F.coalesce(F.col("media_response_code") >= 300, F.lit(True)).cast("double").alias("media_failed"),
        F.coalesce("records", F.lit(0)).cast("double").alias("records"),
    )


def risk_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="pub_type", outputCol="pub_type_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["pub_type_idx"], outputCols=["pub_type_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=["pub_type_vec", *NUMERIC_FEATURES], outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def release_risk(features: DataFrame, test_fraction: float = 0.25, seed: int = 7) -> tuple[DataFrame, float]:
    """Train on one part of the labelled submissions, score all; returns scores and held-out AUC.

    The part follows from a hash of ``id``, so a submission is on the same side
    in every pass and every run.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(10_000))
    split = materialise(features.withColumn("is_test", bucket < int(test_fraction * 10_000)))
    model = risk_pipeline().fit(split.where(~F.col("is_test") & F.col("label").isNotNull()))
    scored = model.transform(split).select(
        "id",
        "registry_id",
        "pub_id",
        "label",
        vector_to_array("probability")[1].alias("risk"),
        "is_test",
    )
    held_out = scored.where("is_test and label is not null")
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(held_out)
    return scored, auc
