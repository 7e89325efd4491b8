"""Run parameters.

One frozen object carries every site constant and run parameter, so a query
never reads the clock or a global: the same tables and the same config always
give the same rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The catalog types that the registry accepts, as the catalog spells them.
REPORTABLE_TYPES = (
    "Book",
    "Chapter",
    "Conference papers",
    "Internet publication",
    "Journal article",
    "Poster",
    "Report",
)


@dataclass(frozen=True)
class SyncConfig:
    """Parameters of one run.

    as_of: the instant the run pretends it is; drives the lookback cutoff,
        the fiscal-year start, embargo checks and insert dates.
    lookback_late_years / lookback_early_years: the cutoff is 1 October of
        year(as_of) minus the first number from October on, minus the second
        before October.
    batch_size / person_limit: None sends every row, or lists every person.
    """

    as_of: dt.datetime = dt.datetime(2027, 1, 1, 0, 0, 0)
    lookback_late_years: int = 3
    lookback_early_years: int = 2
    reportable_types: tuple[str, ...] = REPORTABLE_TYPES
    funder_pattern: str = "USDOE"
    affiliation_pattern: str = "kxl"
    repository_source: str = "campusrepo"
    registry_floor: int = 2568336
    batch_size: int | None = 200
    person_limit: int | None = 500
    # Report numbers worth reporting contain one of these (upper-cased test).
    report_number_markers: tuple[str, ...] = ("KXL", "KXNL")
    report_number_prefix: str = "KXNL-"
    ark_prefix: str = "ark:/99999/"
    catalog_url_prefix: str = "https://catalog.example.org/viewobject.html?cid=1&id="
    file_url_prefix: str = "https://files.repo.example.org/content/"
    item_url_prefix: str = "https://repo.example.org/uc/item/"
    record_url_prefix: str = "https://registry.example.gov/record/"
    doi_url_prefix: str = "https://doi.org/"
    site_code: str = "KXNLSCH"
    issues_submitted_from: dt.date = dt.date(2024, 10, 1)
    count_submitted_from: dt.date = dt.date(2024, 6, 1)
    # Base document every submission is laid over: a JSON object text.
    template_json: str = '{"identifiers": [], "organizations": [], "persons": []}'
    # compat=True keeps older behaviour: the offset "cap" and RN "None" for a missing number.
    compat: bool = False
    honour_deleted: bool = True
    pub_ids: tuple[int, ...] | None = field(default=None)

    @property
    def as_of_date(self) -> dt.date:
        return self.as_of.date()

    @property
    def lookback_cutoff(self) -> dt.date:
        """1 October, three years back from October on, else two."""
        back = self.lookback_late_years if self.as_of.month >= 10 else self.lookback_early_years
        return dt.date(self.as_of.year - back, 10, 1)

    @property
    def fiscal_year_start(self) -> dt.date:
        """The latest 1 October on or before as_of's date."""
        year = self.as_of.year if self.as_of.month >= 10 else self.as_of.year - 1
        return dt.date(year, 10, 1)


DEFAULT = SyncConfig()
