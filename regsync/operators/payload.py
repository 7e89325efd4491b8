"""The registry submission: flat candidate row, type fields, identifiers and the JSON document.

The registry's document mixes two rules for absent values: some keys are
always present and may hold ``null`` (title, volume, ...), some are left out
when empty (doi, description), and inside people entries every NULL field is
left out.  ``to_json`` alone can only do one or the other, so the document is
assembled as a ``map<string, variant>``: a present-but-NULL key carries a
variant ``null``, an absent key carries SQL NULL and is dropped with
``map_filter`` before serialising.  Everything stays inside Spark expressions.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsync.config import SyncConfig
from regsync.functions.columns import (
    ark_from_repo_id,
    concat_text,
    detect_report_number,
    normalise_report_number,
    type_key,
    us_date,
)
from regsync.operators.nesting import ORG_TYPE, PERSON_TYPE

IDENTIFIER_TYPE = "array<struct<type:string,value:string>>"

CANDIDATE_ROW_COLUMNS = (
    "pub_id",
    "record_id",
    "filename",
    "file_size",
    "catalog_url",
    "title",
    "pub_type",
    "publication_status",
    "parent_title",
    "reporting_date",
    "journal_name",
    "volume",
    "issue",
    "report_number",
    "conference_name",
    "doi",
    "publication_date",
    "online_publication_date",
    "abstract",
    "repo_id",
    "public_url",
    "ark",
    "file_extension",
    "file_url",
)


def candidate_rows(
    rows: DataFrame, cfg: SyncConfig, conference: DataFrame | None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """The flat candidate row from an ``eligible_candidate_rows`` frame.

    ``conference`` holds (pub_id, conference_name) with the record fallback; when
    it is None the work's own conference name is used (the update flow).
    Keeps ``record_modified_when`` alongside the published columns.
    """
    if conference is not None:
        rows = rows.join(conference.withColumnRenamed("conference_name", "_conf"), "pub_id", "left")
        conf = F.col("_conf")
    else:
        conf = F.col("w_conference_name")
    repo = F.col("repo_id")
    out = rows.select(
        "pub_id",
        "record_id",
        "filename",
        "file_size",
        concat_text(F.lit(cfg.catalog_url_prefix), F.col("pub_id").cast("string")).alias("catalog_url"),
        F.col("w_title").alias("title"),
        F.col("w_pub_type").alias("pub_type"),
        F.col("w_publication_status").alias("publication_status"),
        F.col("w_parent_title").alias("parent_title"),
        us_date("w_reporting_date").alias("reporting_date"),
        F.coalesce("w_canonical_journal_title", "w_journal").alias("journal_name"),
        F.coalesce("w_volume", "r_volume").alias("volume"),
        F.coalesce("w_issue", "r_issue").alias("issue"),
        detect_report_number("w_number", cfg.report_number_markers).alias("report_number"),
        conf.alias("conference_name"),
        "doi",
        us_date("r_publication_date").alias("publication_date"),
        us_date("r_online_publication_date").alias("online_publication_date"),
        F.col("r_abstract").alias("abstract"),
        "repo_id",
        F.col("r_public_url").alias("public_url"),
        ark_from_repo_id(repo, cfg.ark_prefix).alias("ark"),
        "file_extension",
        concat_text(F.lit(cfg.file_url_prefix), repo, F.lit("/"), repo, F.lit(".pdf")).alias("file_url"),
        "record_modified_when",
        *keep,
    )
    return out


JA_TYPES = ("journal article", "internet publication")
CO_TYPES = ("conference papers", "poster")
B_TYPES = ("book", "chapter")
TR_TYPES = ("report",)


def product_type(pub_type: Column) -> Column:
    k = type_key(pub_type)
    return (
        F.when(k.isin(*JA_TYPES), F.lit("JA"))
        .when(k.isin(*CO_TYPES), F.lit("CO"))
        .when(k.isin(*B_TYPES), F.lit("B"))
        .when(k.isin(*TR_TYPES), F.lit("TR"))
    )


def conference_information(conference_name: Column, journal_name: Column) -> Column:
    """The conference name unless it is NULL or empty, then the journal name."""
    return F.when(conference_name.isNotNull() & (conference_name != ""), conference_name).otherwise(
        journal_name
    )


def product_type_fields(cands: DataFrame) -> DataFrame:
    """Registry product type and its type-specific fields per (pub_id, record_id)."""
    pt = product_type(F.col("pub_type"))
    is_ja = pt == "JA"
    is_co = pt == "CO"
    k = type_key("pub_type")
    return cands.select(
        "pub_id",
        "record_id",
        pt.alias("product_type"),
        F.when(is_ja, F.lit("AM")).alias("journal_type"),
        F.when(is_ja, F.col("journal_name")).alias("journal_name"),
        F.when(is_ja, F.col("volume")).alias("volume"),
        F.when(is_ja, F.col("issue")).alias("issue"),
        F.when(is_co, F.when(k == "conference papers", F.lit("A")).otherwise(F.lit("O"))).alias(
            "conference_type"
        ),
        F.when(is_co, conference_information(F.col("conference_name"), F.col("journal_name"))).alias(
            "conference_information"
        ),
    ).distinct()


def _template(cfg: SyncConfig) -> dict:
    return json.loads(cfg.template_json)


def _typed_literal(value, ddl: str) -> Column:
    """A JSON literal read into a typed column."""
    return F.from_json(F.lit(json.dumps({"v": value})), f"struct<v:{ddl}>")["v"]


def _json_literal(value) -> Column:
    """Any JSON value of the template as a variant."""
    return F.parse_json(F.lit(json.dumps(value)))


def _after_template(template: dict, key: str, items: Column, to_variant: Callable[[Column], Column]) -> Column:
    """The template's entries of a list with all their fields, then the record's own."""
    given = [_json_literal(entry) for entry in template.get(key) or []]
    if not given:
        return to_variant(items)
    return F.concat(F.array(*given), F.transform(items, to_variant)).cast("variant")


def own_identifiers(cfg: SyncConfig) -> Column:
    """The ark, the public URL and the lab report number."""
    base = F.array(
        F.struct(F.lit("OTHER_ID").alias("type"), F.col("ark").alias("value")),
        F.struct(F.lit("OTHER_ID").alias("type"), F.col("public_url").alias("value")),
    )
    rn = F.col("report_number")
    rn_entry = F.struct(F.lit("RN").alias("type"), normalise_report_number(rn, cfg.report_number_prefix).alias("value"))
    if cfg.compat:
        missing = F.array(F.struct(F.lit("RN").alias("type"), F.lit("None").alias("value")))
    else:
        missing = F.array().cast(IDENTIFIER_TYPE)
    tail = F.when(rn.isNotNull(), F.array(rn_entry)).otherwise(missing)
    return F.concat(base, tail).cast(IDENTIFIER_TYPE)


def identifiers(cfg: SyncConfig) -> Column:
    """Template identifiers (type and value), then the candidate's own."""
    template = _typed_literal(_template(cfg).get("identifiers", []), IDENTIFIER_TYPE)
    return F.concat(F.coalesce(template, F.array().cast(IDENTIFIER_TYPE)), own_identifiers(cfg))


def submission_identifiers(cands: DataFrame, cfg: SyncConfig) -> DataFrame:
    return cands.select("pub_id", "record_id", identifiers(cfg).alias("identifiers")).distinct()


def _present(value: Column) -> Column:
    """A key that is always written: NULL becomes JSON null."""
    return F.coalesce(value.cast("variant"), F.parse_json(F.lit("null")))


def _optional(value: Column) -> Column:
    """A key written only when the value is not NULL."""
    return value.cast("variant")


def document(cfg: SyncConfig) -> Column:
    """The submission document as JSON text.

    Expects the candidate row columns plus ``persons`` and ``organizations``
    (person/organisation split of the record's authors) and ``sponsors``.
    """
    template = _template(cfg)
    pt = product_type(F.col("pub_type"))
    is_ja = pt == "JA"
    is_co = pt == "CO"
    k = type_key("pub_type")
    entries: list[tuple[str, Column]] = []
    computed = {
        "product_type", "journal_type", "journal_name", "volume", "issue", "conference_type",
        "conference_information", "title", "site_unique_id", "publication_date", "product_size",
        "doi", "description", "identifiers", "persons", "organizations",
    }
    for key, value in template.items():
        if key not in computed:
            entries.append((key, _json_literal(value)))
    entries += [
        ("product_type", F.when(pt.isNotNull(), _present(pt))),
        ("journal_type", F.when(is_ja, _present(F.lit("AM")))),
        ("journal_name", F.when(is_ja, _present(F.col("journal_name")))),
        ("volume", F.when(is_ja, _present(F.col("volume")))),
        ("issue", F.when(is_ja, _present(F.col("issue")))),
        (
            "conference_type",
            F.when(is_co, _present(F.when(k == "conference papers", F.lit("A")).otherwise(F.lit("O")))),
        ),
        (
            "conference_information",
            F.when(is_co, _present(conference_information(F.col("conference_name"), F.col("journal_name")))),
        ),
        ("title", _present(F.col("title"))),
        ("site_unique_id", _present(F.col("pub_id"))),
        ("publication_date", _present(F.col("reporting_date"))),
        ("product_size", _present(F.col("file_size"))),
        ("doi", _optional(F.col("doi"))),
        ("description", _optional(F.col("abstract"))),
        ("identifiers", _after_template(template, "identifiers", own_identifiers(cfg), F.to_variant_object)),
    ]
    # What the record leaves open keeps the template's value.
    entries = [
        (key, F.coalesce(value, _json_literal(template[key])) if key in template else value) for key, value in entries
    ]
    persons = F.coalesce(F.col("persons"), F.array().cast(PERSON_TYPE))
    orgs = F.concat(
        F.coalesce(F.col("organizations"), F.array().cast(ORG_TYPE)),
        F.coalesce(
            F.transform("sponsors", lambda e: F.struct(e["name"].alias("name"), e["type"].alias("type"))),
            F.array().cast(ORG_TYPE),
        ),
    )
    # People drop their NULL fields; organisations keep them.
    entries.append(("persons", _after_template(template, "persons", persons, lambda e: F.parse_json(F.to_json(e)))))
    entries.append(("organizations", _after_template(template, "organizations", orgs, F.to_variant_object)))
    doc = F.map_from_arrays(
        F.array(*[F.lit(k) for k, _ in entries]), F.array(*[v for _, v in entries])
    )
    return F.to_json(F.map_filter(doc, lambda _k, v: v.isNotNull()))
