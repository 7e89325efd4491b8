"""Orders of audit events that often occur in registry records which end up unreleased or hidden."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsync.session import materialise


def trouble_paths(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Paths that at least ``min_share`` of the troubled records contain, and how much they raise the risk.

    A path is a list of events that occur in that order, with or without others
    between them.  Records with equal event lists are counted as one weighted
    list.  Paths grow by one event at a time.  Each list that contains a path
    keeps what comes after its first occurrence, as only that can extend it, and
    paths that are too rare are dropped before the next step.
    """
    events = F.transform("audit_logs", lambda e: F.concat_ws(
        " ", F.coalesce(e["type"], F.lit("None")), F.coalesce(e["status"], F.lit("None"))
    ))
    troubled = F.coalesce(F.col("workflow_status") == "SV", F.lit(False)) | F.coalesce("hidden_flag", F.lit(False))
    lists = materialise(
        records.select("registry_id", F.coalesce(events, F.array().cast("array<string>")).alias("rest"), troubled.alias("t"))
        .groupBy("registry_id")
        .agg(F.first("rest").alias("rest"), F.max("t").alias("t"))
        .groupBy("rest")
        .agg(F.count_if("t").alias("troubled"), F.count_if(~F.col("t")).alias("others"))
    )
    n_troubled, n_others = lists.agg(F.coalesce(F.sum("troubled"), F.lit(0)), F.coalesce(F.sum("others"), F.lit(0))).first()
    least = max(min_share * n_troubled - 1e-9, 1)
    found, open_lists = [], lists.withColumn("path", F.array().cast("array<string>"))
    while True:
        after = F.expr("slice(rest, array_position(rest, event) + 1, size(rest))")
        longer = open_lists.withColumn("event", F.explode(F.array_distinct("rest"))).select(
            F.concat("path", F.array("event")).alias("path"), after.alias("rest"), "troubled", "others"
        )
        longer = materialise(longer.groupBy("path", "rest").agg(F.sum("troubled").alias("troubled"), F.sum("others").alias("others")))
        frequent = materialise(
            longer.groupBy("path")
            .agg(F.sum("troubled").alias("troubled"), F.sum("others").alias("others"))
            .where(F.col("troubled") >= least)
        )
        found.append(frequent)
        if frequent.isEmpty():
            break
        open_lists = longer.where(F.size("rest") > 0).join(frequent.select("path"), "path", "left_semi")
    share = n_troubled / max(n_troubled + n_others, 1)
    lift = F.col("troubled") / (F.col("troubled") + F.col("others")) / F.lit(share or 1.0)
    return reduce(DataFrame.unionByName, found).select("path", "troubled", "others", lift.alias("lift"))
