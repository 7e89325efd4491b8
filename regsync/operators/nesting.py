"""Child collections of a submission: people, sponsors and supplemental files.

Written naively these are correlated subqueries, one per output row.  Here each is one aggregation over the child table, joined
back by key.  Lists are ordered explicitly (``array_sort`` over a struct led
by the ordering fields), because ``collect_list`` alone has no defined order.

Callers may pass ``only`` - a DataFrame of the keys they need - so the child
table is semi-joined down to the candidates before it is shuffled; the
person table is the largest input and most records are never submitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsync.config import SyncConfig
from regsync.functions.columns import (
    concat_text,
    contributor_type,
    is_org_author,
    org_author_name,
    person_type,
)
from regsync.operators.selection import funder_grants, supplemental_files

AUTHOR_FIELDS = ("idx", "last_name", "first_name", "middle_name", "email", "phone")


def _narrow(df: DataFrame, key: str, only: DataFrame | None) -> DataFrame:
    if only is None:
        return df
    return df.join(only.select(key).distinct(), key, "left_semi")


def author_lists(record_person: DataFrame, cfg: SyncConfig, only: DataFrame | None = None) -> DataFrame:
    """Per record, its people below the index limit in list order, with registry types.

    The index limit is applied before the shuffle; it also bounds the size of
    the largest list (a collaboration record can list thousands of people).
    """
    people = _narrow(record_person, "record_id", only)
    if cfg.person_limit is not None:
        people = people.where(F.col("idx") < cfg.person_limit)
    entry = F.struct(
        *[F.col(c) for c in AUTHOR_FIELDS],
        person_type("property").alias("type"),
        contributor_type("property").alias("contributor_type"),
    )
    return people.groupBy("record_id").agg(F.array_sort(F.collect_list(entry)).alias("authors"))


PERSON_TYPE = (
    "array<struct<last_name:string,first_name:string,middle_name:string,email:array<string>,"
    "phone:string,type:string,contributor_type:string>>"
)
ORG_TYPE = "array<struct<name:string,type:string>>"


AUTHOR_TYPE = (
    "array<struct<idx:int,last_name:string,first_name:string,middle_name:string,email:string,"
    "phone:string,type:string,contributor_type:string>>"
)


def persons_of(authors: Column) -> Column:
    """People who are not organisations, in order, without idx; email as a one-entry list."""
    lst = F.coalesce(authors, F.array().cast(AUTHOR_TYPE))
    return F.transform(
        F.filter(lst, lambda a: ~is_org_author(a["last_name"], a["first_name"])),
        lambda a: F.struct(
            a["last_name"].alias("last_name"),
            a["first_name"].alias("first_name"),
            a["middle_name"].alias("middle_name"),
            F.when(a["email"].isNotNull(), F.array(a["email"])).alias("email"),
            a["phone"].alias("phone"),
            a["type"].alias("type"),
            a["contributor_type"].alias("contributor_type"),
        ),
    ).cast(PERSON_TYPE)


def organizations_of(authors: Column) -> Column:
    """Organisation authors (either name contains 'collaboration') as {name, 'AUTHOR'}, in order."""
    lst = F.coalesce(authors, F.array().cast(AUTHOR_TYPE))
    return F.transform(
        F.filter(lst, lambda a: is_org_author(a["last_name"], a["first_name"])),
        lambda a: F.struct(
            org_author_name(a["last_name"], a["first_name"]).alias("name"), F.lit("AUTHOR").alias("type")
        ),
    ).cast(ORG_TYPE)


def split_people(authors: DataFrame) -> DataFrame:
    """Split an ``authors`` list into ``persons`` and organisation authors, keeping order."""
    return authors.select(
        "record_id",
        persons_of(F.col("authors")).alias("persons"),
        organizations_of(F.col("authors")).alias("organizations"),
    )


def person_org_split(record_person: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Per record of the person table, its persons and organisation authors."""
    records = record_person.select("record_id").distinct()
    lists = records.join(author_lists(record_person, cfg), "record_id", "left")
    return split_people(lists)


def sponsor_lists(
    grant_link: DataFrame, funding_grant: DataFrame, cfg: SyncConfig, only: DataFrame | None = None
) -> DataFrame:
    """Per work, one {SPONSOR, funder name} per link to a funder grant, by grant id, repeats kept."""
    links = _narrow(grant_link, "pub_id", only).join(funder_grants(funding_grant, cfg), "grant_id")
    entry = F.struct("grant_id", F.lit("SPONSOR").alias("type"), F.col("funder_name").alias("name"))
    return links.groupBy("pub_id").agg(
        F.transform(
            F.array_sort(F.collect_list(entry)),
            lambda e: F.struct(e["type"].alias("type"), e["name"].alias("name")),
        ).alias("sponsors")
    )


def supplemental_file_lists(
    pub_record: DataFrame, record_file: DataFrame, cfg: SyncConfig, only: DataFrame | None = None
) -> DataFrame:
    """Per record, {url, file_extension} of its supplemental files by name, repeats kept."""
    supp = _narrow(supplemental_files(record_file), "record_id", only).join(
        pub_record.select("record_id", "repo_id"), "record_id"
    )
    url = concat_text(F.lit(cfg.file_url_prefix), F.col("repo_id"), F.lit("/supp/"), F.col("filename"))
    entry = F.struct("filename", "file_extension", url.alias("url"))
    return supp.groupBy("record_id").agg(
        F.transform(
            F.array_sort(F.collect_list(entry)),
            lambda e: F.struct(e["url"].alias("url"), e["file_extension"].alias("file_extension")),
        ).alias("files")
    )
