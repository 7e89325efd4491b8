"""Reports over the registry export: issues, links, URL sets, audit and comment lines.

A per-record lookup (one request per record) is a join against the registry
export here.  Exports page with overlap, so exact
repeated rows are removed first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsync.config import SyncConfig
from regsync.functions.columns import clean_timestamp_text, comment_state_name, repo_id_from_ark

PROBLEM_UNRELEASED = "SV Status"
PROBLEM_HIDDEN = "Hidden"


def site_records(
    registry_record: DataFrame, cfg: SyncConfig, submitted_from=None, columns: tuple[str, ...] = ("*",)
) -> DataFrame:
    """The site's records first submitted on or after a date; repeats in the given columns once."""
    since = submitted_from or cfg.issues_submitted_from
    return registry_record.where(
        (F.col("site_ownership_code") == cfg.site_code) & (F.col("date_first_submitted") >= F.lit(since))
    ).select(*columns).distinct()


def issue_union(registry_record: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Unreleased ('SV') then hidden records, each labelled; a record in both appears twice."""
    recs = site_records(registry_record, cfg, columns=("registry_id", "workflow_status", "hidden_flag"))
    sv = recs.where(F.col("workflow_status") == "SV").withColumn("problem", F.lit(PROBLEM_UNRELEASED))
    hidden = recs.where(F.col("hidden_flag")).withColumn("problem", F.lit(PROBLEM_HIDDEN))
    return (
        sv.unionByName(hidden)
        .select("problem", "registry_id", "workflow_status", "hidden_flag")
        .dropDuplicates(["problem", "registry_id"])
    )


def registry_issue_counts(registry_record: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Flagged records per problem, plus a total row (problem NULL) summing both."""
    issues = issue_union(registry_record, cfg)
    problems = registry_record.sparkSession.createDataFrame(
        [(PROBLEM_UNRELEASED,), (PROBLEM_HIDDEN,)], "problem string"
    )
    per = problems.join(issues.groupBy("problem").agg(F.count(F.lit(1)).alias("records")), "problem", "left").select(
        "problem", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")
    )
    total = per.agg(F.sum("records").cast("bigint").alias("records")).select(
        F.lit(None).cast("string").alias("problem"), "records"
    )
    return per.unionByName(total)


def registry_submission_count(registry_record: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Distinct site records first submitted on or after the count date."""
    recs = site_records(registry_record, cfg, cfg.count_submitted_from, ("registry_id",))
    return recs.agg(F.count_distinct("registry_id").cast("bigint").alias("total"))


def registry_links(registry_record: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Registry page and DOI link per registry id; a NULL doi gives a NULL link."""
    recs = registry_record.select("registry_id", "doi").distinct()
    return recs.groupBy("registry_id").agg(F.first("doi", ignorenulls=False).alias("doi")).select(
        "registry_id",
        F.concat(F.lit(cfg.record_url_prefix), F.col("registry_id").cast("string")).alias("record_url"),
        F.concat(F.lit(cfg.doi_url_prefix), F.col("doi")).alias("doi_url"),
    )


def url_set(cfg: SyncConfig):
    """Column: sorted distinct repository URLs from identifiers, site URL and media files."""
    idents = F.transform(
        F.filter(
            F.coalesce(F.col("identifiers"), F.array().cast("array<struct<type:string,value:string>>")),
            lambda i: i["value"].contains(cfg.item_url_prefix),
        ),
        lambda i: i["value"],
    )
    media_urls = F.filter(
        F.flatten(
            F.transform(
                F.coalesce(F.col("media"), F.array().cast("array<struct<files:array<struct<url:string>>>>")),
                lambda m: F.transform(
                    F.coalesce(m["files"], F.array().cast("array<struct<url:string>>")), lambda f: f["url"]
                ),
            )
        ),
        lambda u: u.isNotNull() & (u != ""),
    )
    every = F.concat(idents, F.array(F.col("site_url")), media_urls)
    return F.array_sort(F.array_distinct(F.array_compact(every)))


def record_url_sets(registry_record: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Per registry id, the distinct repository URLs it carries."""
    per_row = registry_record.select("registry_id", url_set(cfg).alias("urls"))
    return per_row.groupBy("registry_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("urls")))).alias("repo_urls")
    )


def audit_line_list():
    """Column: '[ts] [type] [status] :: m1;m2' per audit log entry, in order."""
    logs = F.coalesce(
        F.col("audit_logs"),
        F.array().cast("array<struct<audit_date:string,type:string,status:string,messages:array<string>>>"),
    )
    return F.transform(
        logs,
        lambda a: F.concat(
            F.lit("["),
            F.coalesce(clean_timestamp_text(a["audit_date"]), F.lit("None")),
            F.lit("] ["),
            F.coalesce(a["type"], F.lit("None")),
            F.lit("] ["),
            F.coalesce(a["status"], F.lit("None")),
            F.lit("] :: "),
            F.coalesce(F.array_join(a["messages"], ";"), F.lit("")),
        ),
    )


def audit_lines(registry_record: DataFrame) -> DataFrame:
    """Printable audit-log lines per registry id."""
    return (
        registry_record.select("registry_id", audit_line_list().alias("lines"))
        .groupBy("registry_id")
        .agg(F.first("lines").alias("lines"))
    )


def comment_rows(registry_comment: DataFrame) -> DataFrame:
    """Distinct comment rows with their first text."""
    return registry_comment.distinct().select(
        "registry_id",
        "seq",
        "state",
        "date_added",
        F.try_element_at(F.col("comments"), F.lit(1))["text"].alias("text"),
    )


def comment_lines(registry_comment: DataFrame) -> DataFrame:
    """'[ts] [state] :: text' per comment row, ordered by seq then date_added."""
    rows = comment_rows(registry_comment)
    line = F.concat(
        F.lit("["),
        clean_timestamp_text("date_added"),
        F.lit("] ["),
        comment_state_name("state"),
        F.lit("] :: "),
        F.coalesce("text", F.lit("")),
    )
    return rows.groupBy("registry_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("seq", "date_added", line.alias("line")))),
            lambda e: e["line"],
        ).alias("lines")
    )


def registry_comment_threads(registry_record: DataFrame, registry_comment: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Each flagged record's comments in order as {seq, state, date_added, text}."""
    issues = issue_union(registry_record, cfg).select("problem", "registry_id")
    rows = comment_rows(registry_comment).join(issues.select("registry_id").distinct(), "registry_id", "left_semi")
    threads = rows.groupBy("registry_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "date_added", "state", "text"))).alias("_c")
    )
    threads = threads.select(
        "registry_id",
        F.transform(
            "_c",
            lambda e: F.struct(
                e["seq"].alias("seq"), e["state"].alias("state"), e["date_added"].alias("date_added"), e["text"].alias("text")
            ),
        ).alias("comments"),
    )
    return issues.join(threads, "registry_id", "left").select("problem", "registry_id", "comments")


def issue_report(registry_record: DataFrame, registry_comment: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Per problem and record: links, repository URLs, audit lines and comment lines."""
    issues = issue_union(registry_record, cfg).select("problem", "registry_id")
    recs = site_records(registry_record, cfg).join(issues.select("registry_id").distinct(), "registry_id", "left_semi")
    detail = recs.select(
        "registry_id",
        F.concat(F.lit(cfg.record_url_prefix), F.col("registry_id").cast("string")).alias("record_url"),
        F.concat(F.lit(cfg.doi_url_prefix), F.col("doi")).alias("doi_url"),
        url_set(cfg).alias("repo_urls"),
        audit_line_list().alias("audit_lines"),
    ).dropDuplicates(["registry_id"])
    comments = comment_lines(
        registry_comment.join(issues.select("registry_id").distinct(), "registry_id", "left_semi")
    ).withColumnRenamed("lines", "comment_lines")
    return issues.join(detail, "registry_id", "left").join(comments, "registry_id", "left").select(
        "problem", "registry_id", "record_url", "doi_url", "repo_urls", "audit_lines", "comment_lines"
    )


def missing_doi_gaps(ledger: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Ledger rows of this fiscal year with neither a DOI nor a registry DOI."""
    return ledger.where(
        F.col("doi").isNull()
        & F.col("registry_doi").isNull()
        & (F.col("date_stamp") >= F.lit(cfg.fiscal_year_start))
    ).select("id", "registry_id", "pub_id", repo_id_from_ark("ark").alias("repo_id"))


def usable_registry_dois(registry_record: DataFrame) -> DataFrame:
    """Registry ids with a DOI that is neither NULL nor the text 'None'."""
    return (
        registry_record.where(F.col("doi").isNotNull() & (F.col("doi") != "None"))
        .select("registry_id", F.col("doi").alias("registry_doi"))
        .distinct()
    )


def registry_doi_lookup(ledger: DataFrame, registry_record: DataFrame, cfg: SyncConfig) -> DataFrame:
    """For each DOI gap, the DOI the registry holds for it."""
    gaps = missing_doi_gaps(ledger, cfg)
    return gaps.join(usable_registry_dois(registry_record), "registry_id").select("id", "registry_id", "registry_doi")


def doi_backfill(ledger: DataFrame, registry_record: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Gaps filled from the registry: ledger id, registry id, pub id and the DOI stored."""
    gaps = missing_doi_gaps(ledger, cfg)
    return gaps.join(usable_registry_dois(registry_record), "registry_id").select(
        "id", "registry_id", "pub_id", "registry_doi"
    )


def next_ledger_with_dois(ledger: DataFrame, filled: DataFrame) -> DataFrame:
    """The ledger with registry_doi set on filled ids; every other value unchanged."""
    fills = filled.select("id", F.col("registry_doi").alias("_new_doi"))
    return (
        ledger.join(fills, "id", "left")
        .withColumn("registry_doi", F.coalesce("_new_doi", "registry_doi"))
        .drop("_new_doi")
        .select(*ledger.columns)
    )


def ledger_verification(ledger: DataFrame, registry_record: DataFrame) -> DataFrame:
    """Ledger rows whose registry id the registry does not know."""
    known = registry_record.select("registry_id").distinct()
    return ledger.join(known, "registry_id", "left_anti").select(
        "id", "registry_id", "pub_id", "doi", "ark", F.lit("not found").alias("reason")
    )
