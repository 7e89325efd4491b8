"""One run: a pinned ledger snapshot and the flows computed against it.

Flows are computed lazily and at most once per run; the ones reused by
several outputs are written once to the run folder.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from regsync.config import SyncConfig
from regsync.operators import ledger_changes, replies
from regsync.operators.outbox import OUTBOX_COLUMNS, outbox_requests_full
from regsync.plans import flows
from regsync.session import materialise, new_run_dir
from regsync.sources.ledger import pin_snapshot, snapshot_frame
from regsync.sources.tables import Tables


@dataclass
class RunContext:
    spark: SparkSession
    tables: Tables
    cfg: SyncConfig
    run_dir: str
    snapshot: DataFrame
    documents: bool = True
    _written: dict = field(default_factory=dict)

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        tables: Tables,
        cfg: SyncConfig,
        label: str,
        pin: bool = True,
        lists: bool = True,
    ) -> "RunContext":
        """Begin a run; with ``pin`` the ledger snapshot is written before any flow reads it."""
        run_dir = new_run_dir(spark, label)
        snap = pin_snapshot(spark, tables.ledger, run_dir) if pin else snapshot_frame(tables.ledger)
        return cls(spark, tables, cfg, run_dir, snap, documents=lists)

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write a flow once to the run folder; later steps read the written copy."""
        return materialise(df, f"{self.run_dir}/{name}")

    @cached_property
    def new_rows(self) -> DataFrame:
        """New submissions with candidate columns, lists, document (when on) and ordinal."""
        if self.documents:
            rows = flows.new_submissions_full(self.tables, self.cfg, self.snapshot)
        else:
            cands = flows.new_submission_candidates(self.tables, self.cfg, self.snapshot)
            rows = flows.with_ordinal(cands, flows.NEW_ORDER, self.cfg)
        return self._keep(rows, "new_rows")

    @cached_property
    def update_rows(self) -> DataFrame:
        if self.documents:
            rows = flows.metadata_updates_full(self.tables, self.cfg, self.snapshot)
        else:
            cands = flows.metadata_update_candidates(self.tables, self.cfg, self.snapshot)
            rows = flows.with_ordinal(cands, flows.UPDATE_ORDER, self.cfg)
        return self._keep(rows, "update_rows")

    @cached_property
    def media_rows(self) -> DataFrame:
        return self._keep(flows.media_updates(self.tables, self.cfg, self.snapshot), "media_rows")

    @cached_property
    def latest(self) -> DataFrame:
        return replies.latest_replies(self.tables.registry_response)

    def outbox(self) -> DataFrame:
        """Every request of the run, with the file URL media requests upload from."""
        return outbox_requests_full(self.new_rows, self.update_rows, self.media_rows, self.latest)

    def write_outbox(self) -> DataFrame:
        """Write the outbox once; later steps read the written copy."""
        path = f"{self.run_dir}/outbox"
        self.outbox().write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    @staticmethod
    def published(outbox: DataFrame) -> DataFrame:
        return outbox.select(*OUTBOX_COLUMNS)

    def next_ledger(self, ledger: DataFrame) -> DataFrame:
        return ledger_changes.apply_responses(
            ledger, self.latest, self.new_rows, self.update_rows, self.media_rows, self.cfg
        )

    def write_next_ledger(self, next_ledger: DataFrame) -> DataFrame:
        """Write a new ledger version (never over the one read) and return it read back."""
        path = f"{self.run_dir}/ledger_next"
        next_ledger.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)


