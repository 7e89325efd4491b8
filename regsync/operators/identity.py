"""Which submissions and repository records are the same work.

Nodes are ledger rows and repository records; they are linked by shared DOI,
repository id or work id, and ledger rows by a shared registry id.  Instead of
materialising node-to-node edges (a key shared by many rows would emit all
pairs), every node links to its key values: a bipartite graph with one edge
per (node, key).  Key values that no ledger row carries are dropped, since
records alone never link to each other, and so are those of ledger rows that
no record carries, but for registry ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsync.config import SyncConfig
from regsync.functions.columns import match_key, repo_id_from_ark
from regsync.operators.components import connected_components
from regsync.operators.selection import repository_records
from regsync.session import materialise


def _keys(kind: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(kind + ":"), value.cast("string")))


def identity_edges(ledger: DataFrame, pub_record: DataFrame, cfg: SyncConfig) -> tuple[DataFrame, DataFrame]:
    """(node, key) edges and the nodes with their starting labels."""
    led = ledger.select(
        F.concat(F.lit("L:"), F.col("id").cast("string")).alias("node"),
        F.col("id").alias("label"),
        F.array(
            _keys("doi", match_key("doi")),
            _keys("repo", F.lower(repo_id_from_ark("ark"))),
            _keys("pub", F.col("pub_id")),
            _keys("reg", F.col("registry_id")),
        ).alias("keys"),
    )
    recs = repository_records(pub_record, cfg).select(
        F.concat(F.lit("R:"), F.col("record_id").cast("string")).alias("node"),
        F.lit(None).cast("bigint").alias("label"),
        F.array(
            _keys("doi", match_key("doi")),
            _keys("repo", F.lower("repo_id")),
            _keys("pub", F.col("pub_id")),
        ).alias("keys"),
    )
    led_edges = led.select("node", F.explode("keys").alias("key")).where(F.col("key").isNotNull())
    rec_edges = recs.select("node", F.explode("keys").alias("key")).where(F.col("key").isNotNull())
    # Submissions are the same work through a record's key or one registry id, not through a value no record has.
    shared = F.col("key").startswith("reg:")
    led_edges = led_edges.where(shared).unionByName(
        led_edges.where(~shared).join(rec_edges.select("key").distinct(), "key", "left_semi")
    )
    rec_edges = rec_edges.join(led_edges.select("key").distinct(), "key", "left_semi")
    edges = led_edges.unionByName(rec_edges).distinct()
    nodes = led.select("node", "label").unionByName(recs.select("node", "label")).distinct()
    return edges, nodes


def connected_labels(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per node, the smallest starting label in its component (NULL where none)."""
    # Key values are nodes too; the mark keeps them apart from rows.
    roots = connected_components(edges.select(F.col("node").alias("a"), F.concat(F.lit("key "), "key").alias("b")))
    rooted = materialise(nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    lowest = rooted.groupBy("root").agg(F.min("label").alias("lowest"))
    return rooted.join(lowest, "root").select("node", F.col("lowest").alias("label"))


def submission_identity_groups(ledger: DataFrame, pub_record: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Per ledger id: its group (smallest ledger id), the group's ledger rows and records."""
    edges, nodes = identity_edges(ledger, pub_record, cfg)
    labels = connected_labels(edges, nodes)
    kinds = labels.select(
        "label", F.col("node").startswith("L:").alias("is_ledger"), "node"
    ).where(F.col("label").isNotNull())
    sizes = kinds.groupBy("label").agg(
        F.count_if("is_ledger").alias("ledger_rows"), F.count_if(~F.col("is_ledger")).alias("records")
    )
    led = kinds.where("is_ledger").select(
        F.substring("node", 3, 1 << 30).cast("bigint").alias("id"), F.col("label").alias("group_id")
    )
    return led.join(sizes.withColumnRenamed("label", "group_id"), "group_id").select(
        "id", "group_id", "ledger_rows", "records"
    )
