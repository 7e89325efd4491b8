"""The three submission flows: new works, metadata updates and media updates.

All three take the run's pinned ledger snapshot, so they agree on what was
submitted.  Nested lists are aggregated only for the candidate records: the
candidate frame is written once to the shared checkpoint folder and its
keys narrow the person, grant and file tables before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsync.config import SyncConfig
from regsync.functions.columns import match_key, repo_id_from_ark, truncate_to_millis, concat_text
from regsync.operators.matching import drop_submitted, match_submissions, updatable
from regsync.operators.nesting import (
    author_lists,
    organizations_of,
    persons_of,
    sponsor_lists,
    supplemental_file_lists,
)
from regsync.operators.ordering import with_global_ordinal
from regsync.operators.payload import candidate_rows, document
from regsync.operators.selection import (
    conference_names,
    eligible_candidate_rows,
    latest_records,
    primary_files,
)
from regsync.session import materialise
from regsync.sources.tables import Tables

NEW_KEY = ("pub_id", "record_id", "filename", "file_size")
UPDATE_KEY = ("registry_id", "record_id", "filename", "file_size")
NEW_ORDER = ["pub_id", "record_id", "filename", "file_size"]
UPDATE_ORDER = ["pub_id", "registry_id", "record_id", "filename", "file_size"]


def with_ordinal(rows: DataFrame, order: list[str], cfg: SyncConfig) -> DataFrame:
    """Add the batch position (``ordinal``) and the in-batch flag."""
    out = with_global_ordinal(rows, order)
    within = F.lit(True) if cfg.batch_size is None else F.col("ordinal") < cfg.batch_size
    return out.withColumn("in_batch", within)


def _materialise(df: DataFrame) -> DataFrame:
    """Write the candidates once to the shared folder; they feed several aggregations."""
    return materialise(df)


def _restrict(df: DataFrame, pub_ids: DataFrame | None, cfg: SyncConfig) -> DataFrame:
    """Keep the listed works only; a list in the settings and one given as a table both narrow."""
    if cfg.pub_ids is not None:
        df = df.where(F.col("pub_id").isin(list(cfg.pub_ids)))
    if pub_ids is None:
        return df
    return df.join(pub_ids.select("pub_id").distinct(), "pub_id", "left_semi")


def attach_lists(t: Tables, cfg: SyncConfig, cands: DataFrame) -> DataFrame:
    """Add authors, persons, organizations, sponsors and supplemental files to candidates."""
    authors = author_lists(t.record_person, cfg, only=cands)
    sponsors = sponsor_lists(t.grant_link, t.funding_grant, cfg, only=cands)
    supp = supplemental_file_lists(t.pub_record, t.record_file, cfg, only=cands).withColumnRenamed(
        "files", "supplemental_files"
    )
    return (
        cands.join(authors, "record_id", "left")
        .join(sponsors, "pub_id", "left")
        .join(supp, "record_id", "left")
        .withColumn("persons", persons_of(F.col("authors")))
        .withColumn("organizations", organizations_of(F.col("authors")))
    )


def new_submission_candidates(t: Tables, cfg: SyncConfig, ledger: DataFrame) -> DataFrame:
    """Flat candidate rows of works not yet submitted (matching no ledger doi or repo id)."""
    rows = drop_submitted(eligible_candidate_rows(t, cfg), ledger)
    conference = conference_names(t.publication, t.pub_record)
    return candidate_rows(rows, cfg, conference).distinct()


def new_submissions_full(
    t: Tables, cfg: SyncConfig, ledger: DataFrame, materialise: bool = True
) -> DataFrame:
    """New submissions with every candidate column, nested lists, document and batch position."""
    cands = new_submission_candidates(t, cfg, ledger)
    if materialise:
        cands = _materialise(cands)
    return attach_lists(t, cfg, with_ordinal(cands, NEW_ORDER, cfg)).withColumn("document", document(cfg))


def new_submissions(t: Tables, cfg: SyncConfig, ledger: DataFrame) -> DataFrame:
    """Eligible works whose repository file is not in the ledger, with document and position."""
    return new_submissions_full(t, cfg, ledger).select(
        "pub_id", "record_id", "repo_id", "doi", "filename", "file_size", "document", "ordinal", "in_batch"
    )


def ledger_matches(t: Tables, cfg: SyncConfig, ledger: DataFrame) -> DataFrame:
    """Latest repository records paired with updatable submissions on doi, repo id or pub id."""
    latest = latest_records(t.pub_record, cfg).select("record_id", "pub_id", "doi", "repo_id")
    return match_submissions(latest, updatable(ledger, cfg))


def metadata_changes(t: Tables, cfg: SyncConfig, ledger: DataFrame) -> DataFrame:
    """Matched submissions whose record time, cut to milliseconds, is later than the ledger's."""
    pairs = ledger_matches(t, cfg, ledger).select("record_id", "registry_id")
    latest = latest_records(t.pub_record, cfg).select(
        "record_id", truncate_to_millis("modified_when").alias("record_modified_when")
    )
    led = updatable(ledger, cfg).select(
        "registry_id", F.col("modified_when").alias("ledger_modified_when")
    )
    return (
        pairs.join(latest, "record_id")
        .join(led, "registry_id")
        .where(F.col("record_modified_when") > F.col("ledger_modified_when"))
        .select("registry_id", "record_id", "record_modified_when", "ledger_modified_when")
        .distinct()
    )


def metadata_update_candidates(
    t: Tables, cfg: SyncConfig, ledger: DataFrame, pub_ids: DataFrame | None = None
) -> DataFrame:
    """Flat candidate rows, with registry_id, of submitted works whose record changed."""
    rows = eligible_candidate_rows(t, cfg)
    keys = rows.select("record_id", "pub_id", "doi", "repo_id").distinct()
    pairs = match_submissions(keys, updatable(ledger, cfg)).select("record_id", "registry_id")
    led = updatable(ledger, cfg).select("registry_id", F.col("modified_when").alias("_ledger_time"))
    changed = (
        rows.join(pairs, "record_id")
        .join(led, "registry_id")
        .where(truncate_to_millis("record_modified_when") > F.col("_ledger_time"))
        .drop("_ledger_time")
    )
    changed = _restrict(changed, pub_ids, cfg)
    return candidate_rows(changed, cfg, None, keep=("registry_id",)).distinct()


def metadata_updates_full(
    t: Tables, cfg: SyncConfig, ledger: DataFrame, pub_ids: DataFrame | None = None, materialise: bool = True
) -> DataFrame:
    cands = metadata_update_candidates(t, cfg, ledger, pub_ids)
    if materialise:
        cands = _materialise(cands)
    return attach_lists(t, cfg, with_ordinal(cands, UPDATE_ORDER, cfg)).withColumn("document", document(cfg))


def metadata_updates(
    t: Tables, cfg: SyncConfig, ledger: DataFrame, pub_ids: DataFrame | None = None
) -> DataFrame:
    """Submitted eligible works whose latest record changed after the ledger's time."""
    return metadata_updates_full(t, cfg, ledger, pub_ids).select(
        "registry_id",
        "pub_id",
        "record_id",
        "repo_id",
        "doi",
        "filename",
        "file_size",
        "record_modified_when",
        "document",
        "ordinal",
        "in_batch",
    )


MEDIA_UPDATE_COLUMNS = (
    "registry_id",
    "ledger_repo_id",
    "media_id",
    "media_file_id",
    "ledger_filename",
    "ledger_size",
    "pub_id",
    "title",
    "record_id",
    "repo_id",
    "filename",
    "file_extension",
    "file_size",
    "file_url",
)


def media_updates(
    t: Tables, cfg: SyncConfig, ledger: DataFrame, pub_ids: DataFrame | None = None
) -> DataFrame:
    """Submitted works whose primary file is new, changed or failed last time.

    No type, funder, affiliation, reporting-date or embargo rule applies: a
    file already in the registry is kept current whatever the work became.
    A NULL stored name or size is not a difference; a stored code above 300
    (or none) asks for a retry.
    """
    latest = latest_records(t.pub_record, cfg)
    works = latest.select("pub_id", "record_id", "repo_id").join(
        t.publication.select("pub_id", "title"), "pub_id"
    )
    files = primary_files(t.record_file).select(
        "record_id", "filename", "file_extension", F.col("size").alias("file_size")
    )
    pairs = match_submissions(
        latest.select("record_id", "pub_id", "doi", "repo_id"), updatable(ledger, cfg)
    ).select("record_id", "registry_id")
    led = updatable(ledger, cfg).select(
        "registry_id",
        repo_id_from_ark("ark").alias("ledger_repo_id"),
        "media_id",
        "media_file_id",
        F.col("filename").alias("ledger_filename"),
        F.col("size").alias("ledger_size"),
        "media_response_code",
        "media_deleted",
    )
    code = F.col("media_response_code")
    name_differs = F.coalesce(match_key("ledger_filename") != match_key("filename"), F.lit(False))
    size_differs = F.coalesce(F.col("ledger_size") != F.col("file_size"), F.lit(False))
    wanted = code.isNull() | (code > 300) | name_differs | size_differs
    out = works.join(files, "record_id").join(pairs, "record_id").join(led, "registry_id").where(wanted)
    if cfg.honour_deleted:
        out = out.where(~F.coalesce(F.col("media_deleted"), F.lit(False)))
    out = _restrict(out, pub_ids, cfg)
    repo = F.col("repo_id")
    out = out.withColumn(
        "file_url", concat_text(F.lit(cfg.file_url_prefix), repo, F.lit("/"), repo, F.lit(".pdf"))
    )
    return out.select(*MEDIA_UPDATE_COLUMNS).distinct()


def targeted_updates(t: Tables, cfg: SyncConfig, ledger: DataFrame, pub_ids: DataFrame) -> DataFrame:
    """Both update flows restricted to listed works; the list only narrows."""
    meta = metadata_update_candidates(t, cfg, ledger, pub_ids).select(
        F.lit("metadata").alias("flow"), "pub_id", "registry_id", "record_id", "filename", "file_size"
    )
    media = media_updates(t, cfg, ledger, pub_ids).select(
        F.lit("media").alias("flow"), "pub_id", "registry_id", "record_id", "filename", "file_size"
    )
    return meta.unionByName(media).distinct()
