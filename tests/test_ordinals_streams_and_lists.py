"""Positions over many rows, streams over tables in several files, long chains, and id lists in the settings."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from regsync import jobs
from regsync.config import SyncConfig
from regsync.operators.components import connected_components
from regsync.operators.ordering import with_global_ordinal


def test_positions_are_gapless_over_many_wide_rows(spark):
    rows = spark.range(30_000).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("wide "), 50).alias("text"))
    got = with_global_ordinal(rows, ["key"]).orderBy("key").select("ordinal").toPandas()["ordinal"].tolist()
    assert got == list(range(30_000))


def test_a_chain_of_a_thousand_links_is_one_component(spark):
    links = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = connected_components(links.orderBy(F.rand(1)))
    assert got.count() == 1000 and got.where("root != 0").count() == 0


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    for table in ("registry_response", "ledger", "registry_record", "registry_comment", "pub_record"):
        whole = spark.read.parquet(f"{sf0001}/{table}.parquet")
        whole.repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    for table in ("publication", "record_file", "record_person", "funding_grant", "grant_link", "lab_user", "user_link"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (jobs.catalog_change_feed, jobs.comment_issue_monitor, jobs.response_stream_ledger):
        one, several = (job(spark, str(d)) for d in (sf0001, tmp_path))
        assert one.count() == several.count()
    assert jobs.comment_issue_monitor(spark, str(tmp_path)).count() > 0


@pytest.mark.parametrize("job", [jobs.metadata_updates, jobs.media_updates])
def test_id_list_in_the_settings_narrows_updates(spark, sf001, job):
    every = {r.pub_id for r in job(spark, sf001).select("pub_id").collect()}
    some = tuple(sorted(every)[:2])
    got = {r.pub_id for r in job(spark, sf001, cfg=replace(SyncConfig(), pub_ids=some)).select("pub_id").collect()}
    assert got == set(some)
