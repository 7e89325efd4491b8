"""Job entry points: one function per query, each taking (spark, table_dir).

``table_dir`` holds the input tables as ``<name>.parquet``.  Jobs use the
default ``SyncConfig``; call the operator functions directly to change
parameters.  Jobs that must leave artefacts (snapshots, payload files, CSV
exports, new ledger versions) write them below the session's shared
checkpoint folder, one fresh folder per run, and return the DataFrame the
query describes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsync.config import DEFAULT, SyncConfig
from regsync.operators import (
    audits,
    comment_context,
    file_audit,
    ledger_changes,
    nesting,
    payload,
    registry_reports,
    replies,
    selection,
    submissions,
)
from regsync.operators.ledger_rebuild import rebuild_ledger
from regsync.operators.lookalikes import lookalike_works as find_lookalikes
from regsync.operators.matching import drop_submitted
from regsync.operators.outbox import pending_requests
from regsync.operators.related_works import related_works as find_related_works
from regsync.operators.status_changes import status_changes as changed_status
from regsync.operators.trouble_paths import trouble_paths as find_trouble_paths
from regsync.operators.work_status import work_status as status_of_works
from regsync.plans import flows
from regsync.plans.next_run import media_uploads
from regsync.plans.next_run import next_run_requests as requests_of_next_run
from regsync.plans.run import RunContext
from regsync.session import materialise, new_run_dir
from regsync.sources import sinks
from regsync.sources.ledger import ledger_load as load_ledger
from regsync.sources.ledger import null_cleanup, pin_snapshot, snapshot_frame, snapshot_view
from regsync.sources.tables import Tables, read_table
from regsync.streaming import streams


def _tables(spark: SparkSession, table_dir: str) -> Tables:
    return Tables.read(spark, table_dir)


# ---------------------------------------------------------------- selection


def eligible_works(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    return selection.eligible_works(_tables(spark, table_dir), cfg).select("pub_id", "pub_type")


def funded_works(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    return selection.funded_works(_tables(spark, table_dir), cfg)


def affiliated_works(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    return selection.affiliated_works(_tables(spark, table_dir), cfg)


def latest_records(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    return selection.latest_records(t.pub_record, cfg).select(
        "pub_id", "record_id", "repo_id", "doi", "created_when", "modified_when"
    )


def primary_files(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    return selection.primary_files(_tables(spark, table_dir).record_file)


def eligible_candidates(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    return selection.eligible_candidates(_tables(spark, table_dir), cfg)


def unsubmitted_works(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    cands = selection.eligible_candidates(t, cfg).select("pub_id", "record_id", "repo_id", "doi").distinct()
    return drop_submitted(cands, load_ledger(t.ledger))


def conference_names(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    return selection.conference_names(t.publication, t.pub_record)


def author_lists(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    return nesting.author_lists(_tables(spark, table_dir).record_person, cfg)


def sponsor_lists(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    return nesting.sponsor_lists(t.grant_link, t.funding_grant, cfg)


def supplemental_file_lists(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    return nesting.supplemental_file_lists(t.pub_record, t.record_file, cfg)


def person_org_split(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    return nesting.person_org_split(_tables(spark, table_dir).record_person, cfg)


# ---------------------------------------------------------------- payload


def candidate_rows(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    return flows.new_submission_candidates(t, cfg, snapshot_frame(t.ledger)).select(
        *payload.CANDIDATE_ROW_COLUMNS
    )


def submission_identifiers(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    return payload.submission_identifiers(flows.new_submission_candidates(t, cfg, snapshot_frame(t.ledger)), cfg)


def product_type_fields(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    return payload.product_type_fields(flows.new_submission_candidates(t, cfg, snapshot_frame(t.ledger)))


def submission_documents(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    full = flows.new_submissions_full(t, cfg, snapshot_frame(t.ledger))
    return full.select("pub_id", "record_id", "filename", "file_size", "document")


def capped_batches(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    led = snapshot_frame(t.ledger)
    from regsync.operators.ordering import capped_batch

    new = flows.new_submissions(t, cfg, led).withColumn("registry_id", F.lit(None).cast("bigint"))
    upd = flows.metadata_updates(t, cfg, led)
    return capped_batch(new, "NEW", cfg).unionByName(capped_batch(upd, "UPDATE", cfg))


# ---------------------------------------------------------------- flows


def new_submissions(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    """New works: pins the ledger snapshot, writes NEW payload lines and the candidate CSV."""
    t = _tables(spark, table_dir)
    run = RunContext.start(spark, t, cfg, "new_submissions")
    sinks.write_payloads(run.new_rows, "NEW", run.run_dir)
    sinks.write_candidates_csv(run.new_rows, f"{run.run_dir}/candidates_csv")
    return run.new_rows.select(
        "pub_id", "record_id", "repo_id", "doi", "filename", "file_size", "document", "ordinal", "in_batch"
    )


def metadata_updates(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    """Metadata updates against the pinned snapshot; writes UPDATE payload lines."""
    t = _tables(spark, table_dir)
    run = RunContext.start(spark, t, cfg, "metadata_updates")
    sinks.write_payloads(run.update_rows, "UPDATE", run.run_dir)
    return run.update_rows.select(
        "registry_id", "pub_id", "record_id", "repo_id", "doi", "filename", "file_size",
        "record_modified_when", "document", "ordinal", "in_batch",
    )


def media_updates(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    run = RunContext.start(spark, t, cfg, "media_updates")
    return run.media_rows


def ledger_matches(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    return flows.ledger_matches(t, cfg, load_ledger(t.ledger))


def metadata_changes(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    return flows.metadata_changes(t, cfg, snapshot_frame(t.ledger))


def payload_files(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    """Dry run: write every in-batch document, send nothing, write no ledger."""
    t = _tables(spark, table_dir)
    run = RunContext.start(spark, t, cfg, "dry_run")
    docs = sinks.payload_rows(run.new_rows, "NEW").unionByName(sinks.payload_rows(run.update_rows, "UPDATE"))
    return sinks.write_payload_rows(docs, run.run_dir)


def candidates_csv_export(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    """Write the new-submission candidates as CSV and read the file back."""
    t = _tables(spark, table_dir)
    run = RunContext.start(spark, t, cfg, "candidates_csv")
    path = f"{run.run_dir}/candidates_csv"
    sinks.write_candidates_csv(run.new_rows, path)
    return sinks.read_csv_text(spark, path)


# ---------------------------------------------------------------- ledger


def ledger_load(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    return load_ledger(_tables(spark, table_dir).ledger)


def ledger_snapshot(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    return snapshot_view(pin_snapshot(spark, t.ledger, new_run_dir(spark, "ledger_snapshot")))


def ledger_null_cleanup(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    return null_cleanup(_tables(spark, table_dir).ledger).select(
        "id", "registry_id", "pub_id", "doi", "ark", "repo_id", "md5", "filename", "report_number", "registry_doi"
    )


# ---------------------------------------------------------------- replies


def _latest(spark: SparkSession, table_dir: str) -> DataFrame:
    return replies.latest_replies(_tables(spark, table_dir).registry_response)


def latest_replies(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    return _latest(spark, table_dir)


def metadata_response_parse(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    return replies.parse_metadata_replies(_latest(spark, table_dir))


def media_response_parse(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    return replies.parse_media_replies(_latest(spark, table_dir))


def media_outcome_routing(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    return replies.route_media_outcomes(replies.parse_media_replies(_latest(spark, table_dir)))


def run_summary(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    return replies.run_summary(_latest(spark, table_dir))


def batch_success_counts(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    return replies.batch_success_counts(_latest(spark, table_dir))


def run_log(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    """The run log of counted replies, written as JSON lines below a run folder."""
    return sinks.write_run_log(sinks.run_log_rows(_latest(spark, table_dir)), new_run_dir(spark, "run_log"))


# ---------------------------------------------------------------- requests and ledger writes


def outbox_requests(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    """The run's requests, written once to the run folder before any is sent."""
    t = _tables(spark, table_dir)
    run = RunContext.start(spark, t, cfg, "outbox", lists=False)
    return RunContext.published(run.write_outbox())


def resume_delivery(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    run = RunContext.start(spark, t, cfg, "resume", lists=False)
    return RunContext.published(pending_requests(run.write_outbox(), t.registry_response))


def ledger_inserts(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    run = RunContext.start(spark, t, cfg, "ledger_inserts", lists=False)
    return ledger_changes.ledger_inserts(run.latest, run.new_rows, t.ledger, cfg)


def ledger_metadata_refresh(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    run = RunContext.start(spark, t, cfg, "ledger_metadata_refresh", lists=False)
    return ledger_changes.ledger_metadata_refresh(run.latest, run.update_rows, t.ledger, cfg)


def ledger_media_refresh(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    run = RunContext.start(spark, t, cfg, "ledger_media_refresh", lists=False)
    return ledger_changes.ledger_media_refresh(run.latest, run.media_rows, t.ledger)


def ledger_deletion_marks(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    return ledger_changes.ledger_deletion_marks(replies.latest_replies(t.registry_response), t.ledger)


def apply_responses(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    """Fold the stored replies into the ledger and write the result as a new version."""
    t = _tables(spark, table_dir)
    run = RunContext.start(spark, t, cfg, "apply_responses", lists=False)
    return run.write_next_ledger(run.next_ledger(t.ledger))


def stuck_media_updates(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    run = RunContext.start(spark, t, cfg, "stuck_media", pin=False, lists=False)
    routed = replies.route_media_outcomes(replies.parse_media_replies(run.latest))
    return audits.stuck_media_updates(run.media_rows, routed)


def dual_flow_works(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    run = RunContext.start(spark, t, cfg, "dual_flow", pin=False, lists=False)
    return audits.dual_flow_works(run.new_rows, run.update_rows)


def next_run_requests(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    """What the run after the last one must send, failed requests included."""
    return requests_of_next_run(spark, _tables(spark, table_dir), cfg)


def media_upload_requests(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    """The next run's file uploads with the bytes to send; those marked ``missing`` can't be sent."""
    return media_uploads(spark, _tables(spark, table_dir), read_table(spark, table_dir, "file_download"), cfg)


def ledger_rebuild(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    """Rebuild a lost ledger from the registry's export and write it as a new version."""
    t = _tables(spark, table_dir)
    return materialise(
        rebuild_ledger(t.registry_record, t.pub_record, cfg), f"{new_run_dir(spark, 'ledger_rebuild')}/ledger"
    )


def targeted_updates(spark: SparkSession, table_dir: str, pub_ids: DataFrame, cfg: SyncConfig = DEFAULT) -> DataFrame:
    """Both update flows narrowed to the works listed in ``pub_ids`` (a one-column table)."""
    t = _tables(spark, table_dir)
    return flows.targeted_updates(t, cfg, snapshot_frame(t.ledger), pub_ids)


# ---------------------------------------------------------------- registry reports


def issue_union(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    return registry_reports.issue_union(_tables(spark, table_dir).registry_record, cfg)


def registry_issue_counts(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    return registry_reports.registry_issue_counts(_tables(spark, table_dir).registry_record, cfg)


def registry_comment_threads(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    return registry_reports.registry_comment_threads(t.registry_record, t.registry_comment, cfg)


def record_url_sets(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    return registry_reports.record_url_sets(_tables(spark, table_dir).registry_record, cfg)


def comment_lines(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    return registry_reports.comment_lines(_tables(spark, table_dir).registry_comment)


def audit_lines(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    return registry_reports.audit_lines(_tables(spark, table_dir).registry_record)


def registry_links(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    return registry_reports.registry_links(_tables(spark, table_dir).registry_record, cfg)


def issue_report(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    return registry_reports.issue_report(t.registry_record, t.registry_comment, cfg)


def registry_submission_count(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    return registry_reports.registry_submission_count(_tables(spark, table_dir).registry_record, cfg)


def missing_doi_gaps(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    return registry_reports.missing_doi_gaps(_tables(spark, table_dir).ledger, cfg)


def registry_doi_lookup(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    return registry_reports.registry_doi_lookup(t.ledger, t.registry_record, cfg)


def doi_backfill(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    """Fill DOI gaps from the registry and write the next ledger version."""
    t = _tables(spark, table_dir)
    filled = registry_reports.doi_backfill(t.ledger, t.registry_record, cfg)
    run_dir = new_run_dir(spark, "doi_backfill")
    filled.write.parquet(f"{run_dir}/filled")
    filled = spark.read.parquet(f"{run_dir}/filled")
    registry_reports.next_ledger_with_dois(t.ledger, filled).write.parquet(f"{run_dir}/ledger")
    return filled


def ledger_verification(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    """Ledger rows unknown to the registry; also written as CSV with a header."""
    t = _tables(spark, table_dir)
    problems = materialise(registry_reports.ledger_verification(t.ledger, t.registry_record))
    sinks.write_csv(problems, f"{new_run_dir(spark, 'ledger_verification')}/problems_csv")
    return problems


# ---------------------------------------------------------------- audits


def orphan_submissions(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    return audits.orphan_submissions(t.ledger, t.publication, t.pub_record, cfg)


def ledger_catalog_drift(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    return audits.ledger_catalog_drift(t.ledger, t.pub_record, cfg)


def duplicate_submissions(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    return audits.duplicate_submissions(_tables(spark, table_dir).ledger)


def registry_ledger_reconciliation(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    return audits.registry_ledger_reconciliation(t.ledger, t.registry_record)


def work_status(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    return status_of_works(t, cfg, load_ledger(t.ledger))


def status_changes(
    spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT, since: dt.date = dt.date(2026, 12, 1)
) -> DataFrame:
    """Works that the rows which came in since a date moved on, or back, on their way to the registry."""
    return changed_status(_tables(spark, table_dir), cfg, since)


def lookalike_works(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    return find_lookalikes(t.publication, t.ledger)


def related_works(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    """For each work about to be submitted, the ten other works with the most relevant abstracts."""
    return find_related_works(_tables(spark, table_dir).pub_record, unsubmitted_works(spark, table_dir, cfg))


def audit_comment_context(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    """For each audit entry of a registry record, the last comment made before it."""
    t = _tables(spark, table_dir)
    return comment_context.audit_comment_context(t.registry_record, t.registry_comment)


def trouble_paths(spark: SparkSession, table_dir: str, min_share: float = 0.01) -> DataFrame:
    """Orders of audit events that often precede an unreleased or hidden record."""
    return find_trouble_paths(_tables(spark, table_dir).registry_record, min_share)


def registry_file_audit(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    """Submissions whose file at the registry isn't what the ledger says."""
    t = _tables(spark, table_dir)
    return file_audit.registry_file_audit(t.ledger, t.registry_record)


def release_waiting_times(
    spark: SparkSession, table_dir: str, observed_until: dt.date = dt.date(2027, 6, 30)
) -> DataFrame:
    """How long submissions of each type wait for their release, those still waiting included."""
    t = _tables(spark, table_dir)
    reviews = read_table(spark, table_dir, "review_outcome")
    return submissions.release_waiting_times(t.ledger, t.publication, reviews, observed_until)


def submission_breaks(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    """Periods in which the weekly number of submissions of a type kept its level."""
    t = _tables(spark, table_dir)
    return submissions.submission_breaks(t.ledger, t.publication)


def submission_coverage(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    return audits.submission_coverage(t, cfg, load_ledger(t.ledger))


def upcoming_embargo_releases(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    t = _tables(spark, table_dir)
    return audits.upcoming_embargo_releases(t, cfg, load_ledger(t.ledger))




# ---------------------------------------------------------------- landing


def catalog_load(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    """Land the catalog with declared schemas into a fresh folder; bad rows to quarantine."""
    from regsync.sources.loaders import catalog_load as land

    return land(spark, table_dir, new_run_dir(spark, "catalog_load"))


# ---------------------------------------------------------------- statistics and models


def submission_identity_groups(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    from regsync.operators.identity import submission_identity_groups as groups

    t = _tables(spark, table_dir)
    return groups(t.ledger, t.pub_record, cfg)


def distinct_doi_estimates(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    from regsync.operators.estimates import distinct_doi_estimates as estimate

    return estimate(_tables(spark, table_dir).pub_record)


def file_size_quantiles(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    from regsync.operators.estimates import file_size_quantiles as quantiles

    return quantiles(_tables(spark, table_dir).record_file)


def _risk(t: Tables, outcomes: DataFrame, cfg: SyncConfig) -> DataFrame:
    from regsync.operators.risk_model import release_risk, risk_features

    feats = risk_features(t.ledger, outcomes, t.publication, t.pub_record, t.record_file, t.record_person, cfg)
    return release_risk(feats)[0]


def release_risk_model(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    """A score for every submission from a model trained on the registry's current states."""
    from regsync.operators.risk_model import registry_states

    t = _tables(spark, table_dir)
    return _risk(t, registry_states(t.registry_record), cfg)


def review_outlook(spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT) -> DataFrame:
    """How likely each submission's review ends without a release, learned from finished reviews."""
    from regsync.operators.risk_model import finished_reviews

    return _risk(_tables(spark, table_dir), finished_reviews(read_table(spark, table_dir, "review_outcome")), cfg)


# ---------------------------------------------------------------- streams

# Each stream keeps its place and its state in ``state_dir``.  Give the same folder again
# to go on after a stop; without one, a call starts from the beginning in a fresh folder.


def response_stream_ledger(
    spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT, state_dir: str | None = None
) -> DataFrame:
    """Fold replies read as a stream into the ledger; the catalog and ledger stay fixed."""
    t = _tables(spark, table_dir)
    run = RunContext.start(spark, t, cfg, "response_stream", lists=False)
    latest = streams.stream_latest_replies(spark, table_dir, state_dir or f"{run.run_dir}/stream")
    return ledger_changes.apply_responses(t.ledger, latest, run.new_rows, run.update_rows, run.media_rows, cfg)


def catalog_change_feed(
    spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT, state_dir: str | None = None
) -> DataFrame:
    """Record changes after the ledger's time, from records read as a stream."""
    ledger = snapshot_frame(_tables(spark, table_dir).ledger)
    return streams.stream_catalog_changes(spark, table_dir, ledger, cfg, state_dir or new_run_dir(spark, "change_feed"))


def comment_issue_monitor(
    spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT, state_dir: str | None = None
) -> DataFrame:
    """Latest comment state per registry record, from comments read as a stream."""
    return streams.stream_comment_issues(spark, table_dir, state_dir or new_run_dir(spark, "comment_monitor"))


def overdue_issues(
    spark: SparkSession, table_dir: str, cfg: SyncConfig = DEFAULT, days: int = 14, state_dir: str | None = None
) -> DataFrame:
    """Issues that weren't closed in time, from comments read as a stream."""
    folder = state_dir or new_run_dir(spark, "overdue_issues")
    return streams.stream_overdue_issues(spark, table_dir, folder, cfg.as_of, days)
