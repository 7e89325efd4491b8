"""Reading pages through a client made up for the tests, with overlaps and failures."""

from __future__ import annotations

import pytest

from regsync.sources.paged import count_pages, read_comment_pages, read_pages, read_registry_pages


class Service:
    """Serves ``records`` in overlapping pages; some pages fail the first ``failures`` times in each process."""

    def __init__(self, records: list[dict], failures: int = 1) -> None:
        self.records, self.failures, self.asked = records, failures, {}

    def __call__(self, page: int) -> list[dict]:
        self.asked[page] = self.asked.get(page, 0) + 1
        if page % 10 == 3 and self.asked[page] <= self.failures:
            raise ConnectionError(f"page {page}")
        return self.records[page * 8 : page * 8 + 10]


def service(records: list[dict], failures: int = 1) -> Service:
    """Made here, so that tasks get the class by value."""
    return type("Service", (), dict(Service.__dict__))(records, failures)


RECORDS = [
    {"registry_id": i, "doi": None, "date_first_submitted": "2026-05-01", "hidden_flag": i % 2 == 0, "extra": 1,
     "media": [{"files": [{"url": "https://x/é"}, {"url": None}]}], "identifiers": []}
    for i in range(333)
]


def test_every_record_comes_once(spark):
    got = read_registry_pages(spark, service(RECORDS), tasks=5, pause=0.01).collect()
    assert sorted(r.registry_id for r in got) == list(range(333))
    row = next(r for r in got if r.registry_id == 7)
    assert row.date_first_submitted.isoformat() == "2026-05-01" and row.hidden_flag is False and row.audit_logs is None
    assert row.media[0].files[0].url == "https://x/é" and row.media[0].files[1].url is None and row.identifiers == []


def test_a_page_is_asked_for_until_it_answers(spark):
    pages = read_pages(spark, service(RECORDS, failures=2), tasks=50, attempts=3, pause=0.01)
    assert pages.where("page = 13").count() == 10


def test_a_page_that_keeps_failing_fails_the_job(spark):
    def broken(page: int) -> list[dict]:
        if page == 13:
            raise ConnectionError("page 13")
        return [{"registry_id": page}] if page < 20 else []

    with pytest.raises(Exception, match="page 13"):
        read_registry_pages(spark, broken, attempts=3, pause=0.01)


def test_no_pages_give_no_records(spark):
    assert read_comment_pages(spark, service([]), pause=0.01).count() == 0


@pytest.mark.parametrize("pages", [0, 1, 2, 3, 4, 7, 8, 9, 1000])
def test_the_end_is_found_with_few_requests(pages):
    asked = []
    assert count_pages(lambda page: asked.append(page) or range(page < pages)) == pages
    assert len(asked) <= 2 * pages.bit_length() + 1
