"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsync.session import materialise


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of links, whatever their order."""
    row = edges.agg(
        F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
    ).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node that it can reach.

    ``edges`` has columns ``a`` and ``b`` of one orderable type.  Returns
    ``node`` and ``root`` for every node but the roots themselves; links from
    a node to itself and NULL ends are ignored.

    Each round hangs all neighbours of a node under the smallest one, first
    for larger and then for smaller neighbours.  Paths halve, so the rounds
    grow with the logarithm of the longest chain, and the number of links
    never grows.  Minima are pre-aggregated and joined back, so a node with
    very many links is never gathered in one group.
    """
    current = materialise(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
    )
    before = _fingerprint(current)
    while before[0]:
        both = current.union(current.select("root", "node")).toDF("u", "v")
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (
            both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        ).distinct()
        large = materialise(large)
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(
            F.explode(
                F.array(
                    F.struct(F.col("u").alias("node"), F.col("m").alias("root")),
                    F.struct(F.col("v").alias("node"), F.col("m").alias("root")),
                )
            ).alias("e")
        )
        current = materialise(small.select("e.*").where(F.col("node") != F.col("root")).distinct())
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    return current
