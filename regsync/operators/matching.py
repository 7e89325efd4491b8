"""Matching catalog records against the ledger on any of several keys.

The natural statement is a join ``ON a = x OR b = y OR c = z``.  An OR condition
cannot be planned as a hash or sort-merge join, so Spark falls back to a
nested-loop join whose cost is the product of both sides.  Here every key is
matched by its own equi-join and the results are combined:

* "matches no ledger row on any key" is a chain of left-anti joins;
* "matches some ledger row on some key" is a union of equi-joins followed by a
  de-duplication of the (record, submission) pairs.

Both give exactly the rows of the OR form.  NULL keys never match, as in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsync.config import SyncConfig
from regsync.functions.columns import match_key, repo_id_from_ark

# Keys on which a record can match a ledger submission.
KEY_DOI = "doi"
KEY_REPO_ID = "repo_id"
KEY_PUB_ID = "pub_id"


def record_key(name: str) -> Column:
    """A record's match key of the given kind."""
    if name == KEY_PUB_ID:
        return F.col("pub_id")
    return match_key(name)


def ledger_key(name: str) -> Column:
    """A ledger row's match key of the given kind; the repository id comes from the ark."""
    if name == KEY_PUB_ID:
        return F.col("pub_id")
    if name == KEY_REPO_ID:
        return match_key(repo_id_from_ark("ark"))
    return match_key("doi")


def drop_submitted(rows: DataFrame, ledger: DataFrame, keys: Sequence[str] = (KEY_DOI, KEY_REPO_ID)) -> DataFrame:
    """Rows whose record matches no ledger row on any of ``keys``.

    Records without a key can't match on it; a second join column spreads them
    over all tasks.
    """
    out = rows
    for name in keys:
        known = ledger.select(ledger_key(name).alias("_match_key"), F.lit(0).cast("bigint").alias("_spread")).where(
            F.col("_match_key").isNotNull()
        )
        key = record_key(name)
        out = (
            out.withColumn("_match_key", key)
            .withColumn("_spread", F.when(key.isNull(), F.xxhash64("pub_id")).otherwise(F.lit(0)))
            .join(known.distinct(), ["_match_key", "_spread"], "left_anti")
            .drop("_match_key", "_spread")
        )
    return out


def match_submissions(
    records: DataFrame,
    ledger: DataFrame,
    keys: Sequence[str] = (KEY_DOI, KEY_REPO_ID, KEY_PUB_ID),
) -> DataFrame:
    """Pairs (record_id, registry_id) that match on some key, with a flag per key.

    ``records`` needs record_id, pub_id, doi and repo_id; ``ledger`` needs
    registry_id, pub_id, doi and ark.  Ledger rows stored twice under two ids
    give one pair.  Many-to-many pairs are all kept.
    """
    flags = [f"by_{name}" for name in (KEY_DOI, KEY_REPO_ID, KEY_PUB_ID)]
    branches = []
    for name in keys:
        left = records.select("record_id", F.col("pub_id").alias("_pub_id"), record_key(name).alias("_k")).where(
            F.col("_k").isNotNull()
        )
        right = (
            ledger.select("registry_id", ledger_key(name).alias("_k"))
            .where(F.col("_k").isNotNull())
            .distinct()
        )
        pairs = left.join(right, "_k").select(
            "record_id",
            "_pub_id",
            "registry_id",
            *[F.lit(flag == f"by_{name}").alias(flag) for flag in flags],
        )
        branches.append(pairs)
    union = branches[0]
    for b in branches[1:]:
        union = union.unionByName(b)
    return union.groupBy("record_id", "registry_id").agg(
        F.first("_pub_id").alias("pub_id"), *[F.max(flag).alias(flag) for flag in flags]
    ).select("pub_id", "record_id", "registry_id", *flags)


def updatable(ledger: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Ledger rows the registry's current API can update."""
    return ledger.where(F.col("registry_id") >= F.lit(cfg.registry_floor))
