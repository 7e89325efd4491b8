"""Which works and files are eligible for the registry.

Eligibility is a chain of filters and semi-joins: a reportable type, a
reporting date inside the lookback window, at least one funder grant and at
least one lab-affiliated user.  Semi-joins keep grants x users fan-out out of
the plan, and the small filtered sides let adaptive execution pick broadcast
joins at run time when, and only when, they are small enough.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsync.config import SyncConfig
from regsync.functions.columns import (
    contains_ignore_case,
    lit_timestamp,
    match_key,
    type_key,
)
from regsync.sources.tables import Tables


def funder_grants(grants: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Grants whose funder name contains the funder pattern, ignoring case."""
    return grants.where(contains_ignore_case("funder_name", cfg.funder_pattern)).select(
        "grant_id", "funder_name"
    )


def affiliated_users(users: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Users whose primary group contains the affiliation pattern, ignoring case."""
    return users.where(contains_ignore_case("primary_group", cfg.affiliation_pattern)).select(
        "user_id"
    )


def funded_works(t: Tables, cfg: SyncConfig) -> DataFrame:
    """Works with at least one funder grant, and how many distinct such grants."""
    links = (
        t.grant_link.join(funder_grants(t.funding_grant, cfg).select("grant_id"), "grant_id", "left_semi")
        .select("pub_id", "grant_id")
        .distinct()
    )
    counts = links.groupBy("pub_id").agg(F.count(F.lit(1)).alias("matching_grants"))
    return counts.join(t.publication.select("pub_id"), "pub_id", "left_semi")


def affiliated_works(t: Tables, cfg: SyncConfig) -> DataFrame:
    """Works with at least one lab-affiliated user, and how many distinct such users."""
    links = (
        t.user_link.join(affiliated_users(t.lab_user, cfg), "user_id", "left_semi")
        .select("pub_id", "user_id")
        .distinct()
    )
    counts = links.groupBy("pub_id").agg(F.count(F.lit(1)).alias("matching_users"))
    return counts.join(t.publication.select("pub_id"), "pub_id", "left_semi")


def reportable_works(publication: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Works of a reportable type reported on or after the lookback cutoff."""
    types = [x.lower() for x in cfg.reportable_types]
    return publication.where(
        type_key("pub_type").isin(types)
        & F.col("reporting_date").isNotNull()
        & (F.col("reporting_date") >= F.lit(cfg.lookback_cutoff))
    )


def eligible_works(t: Tables, cfg: SyncConfig) -> DataFrame:
    """Reportable works with a funder grant and a lab-affiliated user; all columns."""
    funded = t.grant_link.join(
        funder_grants(t.funding_grant, cfg).select("grant_id"), "grant_id", "left_semi"
    ).select("pub_id")
    affiliated = t.user_link.join(affiliated_users(t.lab_user, cfg), "user_id", "left_semi").select(
        "pub_id"
    )
    return (
        reportable_works(t.publication, cfg)
        .join(funded, "pub_id", "left_semi")
        .join(affiliated, "pub_id", "left_semi")
    )


def repository_records(pub_record: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Records that come from the repository, of any date."""
    return pub_record.where(match_key("source") == cfg.repository_source.lower())


def latest_records(pub_record: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Per work, the repository record with the highest id among those created since the cutoff.

    The date filter runs first, so an old record with a higher id never hides a
    newer one.  A max over a struct led by record_id is a plain aggregation, so
    each task pre-aggregates before the shuffle and a work with many records
    costs one row per task.
    """
    cutoff = lit_timestamp(dt.datetime.combine(cfg.lookback_cutoff, dt.time()))
    candidates = repository_records(pub_record, cfg).where(F.col("created_when") >= cutoff)
    cols = [c for c in pub_record.columns if c not in ("record_id", "pub_id")]
    latest = candidates.groupBy("pub_id").agg(F.max(F.struct("record_id", *cols)).alias("r"))
    return latest.select("pub_id", "r.*")


def primary_files(record_file: DataFrame) -> DataFrame:
    """Named files with a URL whose key is present and not supplemental; repeats once."""
    return record_file.where(
        F.col("filename").isNotNull()
        & F.col("file_url").isNotNull()
        & F.col("file_key").isNotNull()
        & ~F.lower("file_key").contains("/supp/")
    ).distinct()


def supplemental_files(record_file: DataFrame) -> DataFrame:
    """Files whose key contains '/supp/' ignoring case; a NULL key is not supplemental."""
    return record_file.where(F.coalesce(F.lower("file_key").contains("/supp/"), F.lit(False)))


def unembargoed(files: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Files with no embargo or one that ended strictly before as_of."""
    as_of = lit_timestamp(cfg.as_of)
    return files.where(
        F.col("embargo_release_date").isNull()
        | (F.col("embargo_release_date").cast("timestamp_ntz") < as_of)
    )


CANDIDATE_COLUMNS = (
    "pub_id",
    "record_id",
    "repo_id",
    "doi",
    "filename",
    "file_extension",
    "file_size",
    "record_modified_when",
)


def eligible_candidate_rows(t: Tables, cfg: SyncConfig) -> DataFrame:
    """Eligible works x latest record x unembargoed primary files, with every column.

    Carries the work's and record's descriptive columns (prefixed ``w_`` and
    ``r_``) so later steps need no second pass over the catalog.
    """
    works = eligible_works(t, cfg)
    works = works.select("pub_id", *[F.col(c).alias(f"w_{c}") for c in works.columns if c != "pub_id"])
    latest = latest_records(t.pub_record, cfg)
    latest = latest.select(
        "pub_id",
        "record_id",
        "repo_id",
        "doi",
        F.col("modified_when").alias("record_modified_when"),
        *[
            F.col(c).alias(f"r_{c}")
            for c in latest.columns
            if c not in ("pub_id", "record_id", "repo_id", "doi", "modified_when")
        ],
    )
    files = unembargoed(primary_files(t.record_file), cfg).select(
        "record_id", "filename", "file_extension", F.col("size").alias("file_size")
    )
    return works.join(latest, "pub_id").join(files, "record_id").distinct()


def eligible_candidates(t: Tables, cfg: SyncConfig) -> DataFrame:
    """The shared input of new submissions and metadata updates."""
    return eligible_candidate_rows(t, cfg).select(*CANDIDATE_COLUMNS).distinct()


CONFERENCE_TYPES = ("report", "poster", "conference papers")


def record_conference_fallback(pub_record: DataFrame) -> DataFrame:
    """Per work, the conference name of its lowest-id record that has one (any source, date)."""
    return (
        pub_record.where(F.col("conference_name").isNotNull())
        .groupBy("pub_id")
        .agg(F.min_by("conference_name", "record_id").alias("record_conference_name"))
    )


def conference_names(publication: DataFrame, pub_record: DataFrame) -> DataFrame:
    """Conference name of reports, posters and conference papers, with the record fallback."""
    fallback = record_conference_fallback(pub_record)
    is_conf = type_key("pub_type").isin(*CONFERENCE_TYPES)
    return publication.join(fallback, "pub_id", "left").select(
        "pub_id",
        F.when(is_conf, F.coalesce("conference_name", "record_conference_name")).alias(
            "conference_name"
        ),
    )
