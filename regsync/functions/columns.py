"""Column helpers.

Each helper returns a native ``Column`` so that it stays inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "match_key",
    "type_key",
    "lookback_cutoff",
    "fiscal_year_start",
    "us_date",
    "truncate_to_millis",
    "clean_timestamp_text",
    "ark_from_repo_id",
    "repo_id_from_ark",
    "concat_text",
    "detect_report_number",
    "normalise_report_number",
    "placeholder_to_null",
    "url_basename",
    "person_type",
    "contributor_type",
    "is_org_author",
    "org_author_name",
    "comment_state_name",
    "fiscal_year_of",
    "contains_ignore_case",
    "lit_timestamp",
    "LEDGER_NULL_PLACEHOLDERS",
]


def match_key(c: Column | str) -> Column:
    """Join key for text that compares ignoring case and trailing spaces."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(c))


def type_key(c: Column | str) -> Column:
    """Catalog type as compared against the reportable list."""
    return match_key(c)


def contains_ignore_case(c: Column | str, pattern: str) -> Column:
    """Substring test without case; NULL text never matches."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.lower(c).contains(pattern.lower()), F.lit(False))


def lookback_cutoff(as_of: Column, late_years: int = 3, early_years: int = 2) -> Column:
    """1 October of year(as_of) - late_years from October on, else - early_years."""
    back = F.when(F.month(as_of) >= 10, F.lit(late_years)).otherwise(F.lit(early_years))
    return F.make_date(F.year(as_of) - back, F.lit(10), F.lit(1))


def fiscal_year_start(as_of: Column) -> Column:
    """The latest 1 October on or before as_of's date."""
    return lookback_cutoff(as_of, 0, 1)


def fiscal_year_of(d: Column | str) -> Column:
    """Fiscal year a date reports in: year + 1 from October on."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) + F.when(F.month(d) >= 10, 1).otherwise(0)).cast("int")


def us_date(d: Column | str) -> Column:
    """Date as MM/dd/yyyy text."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_format(d, "MM/dd/yyyy")


def truncate_to_millis(ts: Column | str) -> Column:
    """Cut a timestamp_ntz to whole milliseconds; NULL stays NULL.

    Works on the wall-clock value itself, so the session time zone plays no part.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros_past_milli = (F.extract(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long") % 1000
    return ts - F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (micros_past_milli / F.lit(1_000_000)).cast("decimal(18,6)")
    )


def clean_timestamp_text(text: Column | str) -> Column:
    """Cut ISO text at its first '+', then at its first '.', and turn 'T' into a space.

    No zone conversion: 'Z' and negative offsets without a fraction survive.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.replace(
        F.substring_index(F.substring_index(text, "+", 1), ".", 1), F.lit("T"), F.lit(" ")
    )


def utc_time(text: Column | str) -> Column:
    """ISO text as a timestamp_ntz in UTC: its offset counts, and without one it is UTC already.

    Text that is no time gives NULL.  The session time zone plays no part.
    """
    text = F.col(text) if isinstance(text, str) else text
    zoned = (
        F.when(text.rlike(r"[T ].*(Z|[+-]\d\d(:?\d\d)?)$"), text)
        .when(text.rlike(r"[T ]"), F.concat(text, F.lit("Z")))
        .otherwise(F.concat(text, F.lit("T00:00:00Z")))
    )
    seconds = (F.unix_micros(zoned.try_cast("timestamp")).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def ark_from_repo_id(repo_id: Column | str, prefix: str) -> Column:
    """Repository ark: prefix + repo_id, a NULL id counting as empty text."""
    repo_id = F.col(repo_id) if isinstance(repo_id, str) else repo_id
    return concat_text(F.lit(prefix), repo_id)


def repo_id_from_ark(ark: Column | str) -> Column:
    """The repository id inside an ark: its text from character 12 on."""
    ark = F.col(ark) if isinstance(ark, str) else ark
    return F.substring(ark, 12, 1 << 30)


def concat_text(*parts: Column) -> Column:
    """Concatenation where a NULL part counts as empty text."""
    return F.concat_ws("", *parts)


def detect_report_number(number: Column | str, markers: Iterable[str]) -> Column:
    """The report number when its upper case contains a lab marker, else NULL."""
    number = F.col(number) if isinstance(number, str) else number
    upper = F.upper(number)
    test = None
    for marker in markers:
        hit = upper.contains(marker.upper())
        test = hit if test is None else (test | hit)
    return F.when(test, number)


def normalise_report_number(number: Column | str, prefix: str) -> Column:
    """Prefix a report number unless it already starts with exactly the prefix."""
    number = F.col(number) if isinstance(number, str) else number
    return F.when(number.startswith(prefix), number).otherwise(F.concat(F.lit(prefix), number))


# Placeholder texts that every ledger write stores as a real NULL.
LEDGER_NULL_PLACEHOLDERS = ("", "None", "Null")


def placeholder_to_null(c: Column | str) -> Column:
    """'', 'None' and 'Null' (exact) become NULL; other values stay."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~c.isin(*LEDGER_NULL_PLACEHOLDERS), c)


def url_basename(url: Column | str) -> Column:
    """Last path segment of a URL: the text after its last '/'."""
    url = F.col(url) if isinstance(url, str) else url
    return F.substring_index(url, "/", -1)


def person_type(prop: Column | str) -> Column:
    """Registry person type of a catalog person property."""
    p = F.lower(F.col(prop) if isinstance(prop, str) else prop)
    return F.when(p.isin("authors", "associated-authors"), F.lit("AUTHOR")).when(
        p == "editors", F.lit("CONTRIBUTING")
    )


def contributor_type(prop: Column | str) -> Column:
    """Registry contributor type: 'Editor' for editors, else NULL."""
    p = F.lower(F.col(prop) if isinstance(prop, str) else prop)
    return F.when(p == "editors", F.lit("Editor"))


def is_org_author(last_name: Column, first_name: Column) -> Column:
    """An organisation author has 'collaboration' in either name, any case."""
    return contains_ignore_case(last_name, "collaboration") | contains_ignore_case(
        first_name, "collaboration"
    )


def org_author_name(last_name: Column, first_name: Column) -> Column:
    """'first last', or last alone when first is NULL or '.'."""
    use_first = first_name.isNotNull() & (first_name != ".")
    return F.when(use_first, F.concat(first_name, F.lit(" "), last_name)).otherwise(last_name)


def comment_state_name(state: Column | str) -> Column:
    """Printable comment state."""
    state = F.col(state) if isinstance(state, str) else state
    return (
        F.when(state == "I", F.lit("INFO"))
        .when(state == "O", F.lit("OPEN ISSUE"))
        .when(state == "C", F.lit("CLOSED ISSUE"))
        .otherwise(F.lit("???"))
    )


def lit_timestamp(value: dt.datetime) -> Column:
    """A timestamp_ntz literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
