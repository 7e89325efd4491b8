"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 30


def sample_per_label(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, or all if there are no more; NULL labels are left out.

    Rows are chosen by a hash of ``key``, so the same tables give the same
    sample.  Only the count of each label reaches the driver.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    chance = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(STEPS))
    picks = [
        (F.col(label) == value) & (chance < int(STEPS * min(1.0, per_label / n)))
        for value, n in counts.items()
    ]
    return rows.where(reduce(lambda a, b: a | b, picks)) if picks else rows.where("false")
