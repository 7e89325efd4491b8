"""Declared schemas of every input table.

Tables are always read with these schemas, never inferred ones, so a changed
export fails loudly instead of silently changing types.
"""

from __future__ import annotations


def _schema(ddl: str) -> str:
    """Schemas are kept as DDL text; Spark's readers accept it directly."""
    return ddl


def column_names(ddl: str) -> tuple[str, ...]:
    """Top-level column names of a DDL schema (types never contain a top-level comma)."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split()[0])
            start = i + 1
    return tuple(names)


PUBLICATION = _schema(
    "pub_id BIGINT, title STRING, pub_type STRING, publication_status STRING, "
    "parent_title STRING, reporting_date DATE, canonical_journal_title STRING, "
    "journal STRING, volume STRING, issue STRING, number STRING, conference_name STRING"
)

PUB_RECORD = _schema(
    "record_id BIGINT, pub_id BIGINT, source STRING, repo_id STRING, doi STRING, "
    "volume STRING, issue STRING, abstract STRING, publication_date DATE, "
    "online_publication_date DATE, public_url STRING, conference_name STRING, "
    "created_when TIMESTAMP_NTZ, modified_when TIMESTAMP_NTZ"
)

RECORD_FILE = _schema(
    "record_id BIGINT, file_key STRING, filename STRING, file_extension STRING, "
    "size BIGINT, file_url STRING, embargo_release_date DATE"
)

RECORD_PERSON = _schema(
    "record_id BIGINT, idx INT, property STRING, last_name STRING, first_name STRING, "
    "middle_name STRING, email STRING, phone STRING"
)

FUNDING_GRANT = _schema("grant_id BIGINT, funder_name STRING")
GRANT_LINK = _schema("grant_id BIGINT, pub_id BIGINT")
LAB_USER = _schema("user_id BIGINT, primary_group STRING")
USER_LINK = _schema("user_id BIGINT, pub_id BIGINT")

LEDGER = _schema(
    "id BIGINT, registry_id BIGINT, pub_id BIGINT, doi STRING, ark STRING, repo_id STRING, "
    "md5 STRING, modified_when TIMESTAMP_NTZ, filename STRING, size BIGINT, "
    "media_response_code INT, media_id BIGINT, media_file_id BIGINT, media_deleted BOOLEAN, "
    "date_stamp DATE, report_number STRING, registry_doi STRING"
)

REGISTRY_RECORD = _schema(
    "registry_id BIGINT, doi STRING, site_url STRING, site_ownership_code STRING, "
    "date_first_submitted DATE, workflow_status STRING, hidden_flag BOOLEAN, "
    "identifiers ARRAY<STRUCT<type: STRING, value: STRING>>, "
    "media ARRAY<STRUCT<files: ARRAY<STRUCT<url: STRING>>>>, "
    "audit_logs ARRAY<STRUCT<audit_date: STRING, type: STRING, status: STRING, messages: ARRAY<STRING>>>"
)

REGISTRY_COMMENT = _schema(
    "registry_id BIGINT, seq INT, state STRING, date_added STRING, "
    "comments ARRAY<STRUCT<text: STRING>>"
)

REGISTRY_RESPONSE = _schema(
    "request_key STRING, stage STRING, pub_id BIGINT, registry_id BIGINT, status INT, "
    "body STRING, received_at TIMESTAMP_NTZ"
)

REVIEW_OUTCOME = _schema("registry_id BIGINT, outcome STRING, reviewed_on DATE")

FILE_DOWNLOAD = _schema("download_id BIGINT, file_url STRING, status INT, content BINARY")

CATALOG_SCHEMAS: dict[str, str] = {
    "publication": PUBLICATION,
    "pub_record": PUB_RECORD,
    "record_file": RECORD_FILE,
    "record_person": RECORD_PERSON,
    "funding_grant": FUNDING_GRANT,
    "grant_link": GRANT_LINK,
    "lab_user": LAB_USER,
    "user_link": USER_LINK,
}

ALL_SCHEMAS: dict[str, str] = {
    **CATALOG_SCHEMAS,
    "ledger": LEDGER,
    "registry_record": REGISTRY_RECORD,
    "registry_comment": REGISTRY_COMMENT,
    "registry_response": REGISTRY_RESPONSE,
}

# Tables that only some jobs read, so a folder may lack them.
OPTIONAL_SCHEMAS: dict[str, str] = {"review_outcome": REVIEW_OUTCOME, "file_download": FILE_DOWNLOAD}

# Ids each catalog table joins on; a row lacking one cannot take part in any job.
CATALOG_JOIN_IDS: dict[str, tuple[str, ...]] = {
    "publication": ("pub_id",),
    "pub_record": ("record_id", "pub_id"),
    "record_file": ("record_id",),
    "record_person": ("record_id",),
    "funding_grant": ("grant_id",),
    "grant_link": ("grant_id", "pub_id"),
    "lab_user": ("user_id",),
    "user_link": ("user_id", "pub_id"),
}
