"""Submissions over time: how long each type waits for its release, and when its weekly number changed level."""

from __future__ import annotations

import datetime as dt
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_submissions(ledger: DataFrame, publication: DataFrame) -> DataFrame:
    """``registry_id``, ``date_stamp`` and ``pub_type`` of each submission, by its ledger row with the lowest id."""
    first = ledger.groupBy("registry_id").agg(F.min(F.struct("id", "pub_id", "date_stamp")).alias("f"))
    types = publication.groupBy("pub_id").agg(F.min(F.lower(F.trim("pub_type"))).alias("pub_type"))
    return (
        first.select("registry_id", "f.pub_id", "f.date_stamp")
        .join(types, "pub_id", "left")
        .select("registry_id", "date_stamp", F.coalesce("pub_type", F.lit("unknown")).alias("pub_type"))
    )


def release_waiting_times(
    ledger: DataFrame, publication: DataFrame, review_outcome: DataFrame, observed_until: dt.date
) -> DataFrame:
    """Per type and day, the estimated share of submissions that wait longer (the Kaplan-Meier estimate).

    Submissions still waiting on ``observed_until`` count as waiting until
    then.  Numbers per type and day are summed first, so the running sums and
    products cover days, not submissions.
    """
    until = F.lit(observed_until)
    reviews = review_outcome.where("outcome = 'released'").groupBy("registry_id").agg(
        F.min("reviewed_on").alias("reviewed_on"), F.lit(True).alias("has_release")
    )
    waits = (
        first_submissions(ledger, publication)
        .join(reviews, "registry_id", "left")
        .where("has_release is null or reviewed_on is not null")
        .withColumn("released", F.coalesce(F.col("reviewed_on") <= until, F.lit(False)))
        .withColumn("end", F.when(F.col("released"), F.col("reviewed_on")).otherwise(until))
        .withColumn("day", F.greatest(F.datediff("end", "date_stamp"), F.lit(0)))
    )
    days = waits.groupBy("pub_type", "day").agg(F.count(F.lit(1)).alias("n"), F.count_if("released").alias("released"))
    later = Window.partitionBy("pub_type").orderBy(F.desc("day"))
    so_far = Window.partitionBy("pub_type").orderBy("day")
    return (
        days.withColumn("at_risk", F.sum("n").over(later))
        .where("released > 0")
        .withColumn("still_waiting", F.product(1 - F.col("released") / F.col("at_risk")).over(so_far))
        .select("pub_type", "day", "at_risk", "released", "still_waiting")
    )


def level_periods(counts: np.ndarray) -> list[tuple[int, int]]:
    """First and last place of each period of the best cut into periods with a steady level.

    The cost is the squared distance of each count from its period's mean, plus
    a penalty for each period.  All cuts are covered, from the last week back.
    Of equally good cuts the one with the fewest periods counts, then the one
    with the earliest breaks.
    """
    n = len(counts)
    noise = max(float((np.diff(counts) ** 2).mean() / 2), 1.0) if n > 1 else 1.0
    penalty = 3 * log(n) * noise
    sums, squares = (np.concatenate([[0.0], np.cumsum(counts.astype(float) ** p)]) for p in (1, 2))
    cost, periods, nexts = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n, int)
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        spread = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = spread + penalty + cost[ends]
        equal = ends[total <= total.min() + 1e-9 * (1 + total.min())]
        end = equal[np.argmin(periods[equal])]
        cost[i], periods[i], nexts[i] = total[end - i - 1], periods[end] + 1, end
    found, at = [], 0
    while at < n:
        found.append((at, int(nexts[at]) - 1))
        at = int(nexts[at])
    return found


def submission_breaks(ledger: DataFrame, publication: DataFrame) -> DataFrame:
    """Per type, the periods in which its weekly number of submissions kept its level.

    Weeks begin on Monday and run from the ledger's first to its last; weeks
    without submissions count 0.  Only counts per type and week reach a task, so
    its size grows with the years covered, not with the submissions.
    """
    weeks = (
        first_submissions(ledger, publication)
        .groupBy("pub_type", F.date_trunc("week", "date_stamp").cast("date").alias("week"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    span = ledger.select(F.date_trunc("week", "date_stamp").cast("date").alias("week")).agg(
        F.min("week").alias("first"), F.max("week").alias("last")
    )

    def periods(key: tuple[str], rows: pd.DataFrame) -> pd.DataFrame:
        first, last = pd.Timestamp(rows["first"].iloc[0]), pd.Timestamp(rows["last"].iloc[0])
        counts = np.zeros((last - first).days // 7 + 1, np.int64)
        counts[(pd.to_datetime(rows["week"]) - first).dt.days // 7] = rows["n"]
        return pd.DataFrame(
            [
                (key[0], (first + pd.Timedelta(weeks=a)).date(), (first + pd.Timedelta(weeks=b)).date(), counts[a : b + 1].mean())
                for a, b in level_periods(counts)
            ]
        )

    return (
        weeks.crossJoin(F.broadcast(span))
        .groupBy("pub_type")
        .applyInPandas(periods, "pub_type string, first_week date, last_week date, weekly_mean double")
    )
