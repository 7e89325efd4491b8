"""Build small typed tables from Python rows for hand-worked cases."""

from __future__ import annotations

from regsync.sources.schemas import ALL_SCHEMAS, column_names
from regsync.sources.tables import Tables


def frame(spark, name: str, rows: list[dict]):
    ddl = ALL_SCHEMAS[name]
    cols = column_names(ddl)
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], ddl)


def tables(spark, **rows) -> Tables:
    return Tables(**{name: frame(spark, name, rows.get(name, [])) for name in ALL_SCHEMAS})
