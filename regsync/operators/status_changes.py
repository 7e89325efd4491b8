"""Which works stand elsewhere on their way to the registry since new rows came in.

Only works that the new rows can affect are looked at.  Their rows are taken out
of every table first, and both the old and the present state are worked out from
those small copies.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsync.config import SyncConfig
from regsync.operators.matching import KEY_DOI, KEY_REPO_ID, ledger_key, record_key
from regsync.operators.work_status import work_status
from regsync.session import materialise
from regsync.sources.tables import Tables

#: The column that tells when a row of each growing table came in.
ARRIVED = {"pub_record": "created_when", "ledger": "date_stamp", "registry_record": "date_first_submitted"}


def affected_works(t: Tables, since: dt.date) -> DataFrame:
    """``pub_id`` of every work whose state may depend on a row that came in on or after ``since``.

    A new record affects its own work.  A new submission affects its own work
    and those with a record of the same DOI or repository id.  A new registry
    record affects the works submitted under its id.
    """
    new = {name: getattr(t, name).where(F.col(column) >= F.lit(since)) for name, column in ARRIVED.items()}
    works = [
        new["pub_record"].select("pub_id"),
        new["ledger"].select("pub_id"),
        t.ledger.join(new["registry_record"].select("registry_id"), "registry_id", "left_semi").select("pub_id"),
    ]
    for key in (KEY_DOI, KEY_REPO_ID):
        known = new["ledger"].select(ledger_key(key).alias("key")).where("key is not null").distinct()
        works.append(t.pub_record.select("pub_id", record_key(key).alias("key")).join(known, "key", "left_semi").select("pub_id"))
    return reduce(DataFrame.unionByName, works).distinct()


def rows_about(t: Tables, works: DataFrame) -> Tables:
    """All rows that the state of the given works depends on, written once."""
    own = {
        name: materialise(getattr(t, name).join(works, "pub_id", "left_semi"))
        for name in ("publication", "pub_record", "grant_link", "user_link")
    }
    records = own["pub_record"]
    files = materialise(t.record_file.join(records.select("record_id"), "record_id", "left_semi"))
    # Submissions of these works, and of others that share a key with one of their records.
    ids = [t.ledger.join(works, "pub_id", "left_semi").select("id")]
    for key in (KEY_DOI, KEY_REPO_ID):
        keys = records.select(record_key(key).alias("key")).where("key is not null").distinct()
        ids.append(t.ledger.select("id", ledger_key(key).alias("key")).join(keys, "key", "left_semi").select("id"))
    ledger = materialise(t.ledger.join(reduce(DataFrame.unionByName, ids).distinct(), "id", "left_semi"))
    registry = materialise(t.registry_record.join(ledger.select("registry_id"), "registry_id", "left_semi"))
    return t.with_(**own, record_file=files, ledger=ledger, registry_record=registry)


def status_changes(t: Tables, cfg: SyncConfig, since: dt.date) -> DataFrame:
    """Works whose status or registry id differs from what it was without the rows from ``since`` on."""
    now = rows_about(t, materialise(affected_works(t, since)))
    old = {name: getattr(now, name).where(F.col(column) < F.lit(since)) for name, column in ARRIVED.items()}
    before = work_status(now.with_(**old), cfg, old["ledger"]).select(
        "pub_id", F.col("status").alias("status_before"), F.col("registry_id").alias("registry_id_before")
    )
    both = before.join(work_status(now, cfg, now.ledger), "pub_id")
    same = F.col("status").eqNullSafe(F.col("status_before")) & F.col("registry_id").eqNullSafe(F.col("registry_id_before"))
    return both.where(~same).select("pub_id", "status_before", "status", "registry_id_before", "registry_id")
