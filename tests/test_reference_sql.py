"""Each job equals its reference SQL (run on DuckDB) over the sf0.01 tables."""

from __future__ import annotations

import pytest

from regsync import jobs
from regsync.reference_sql import available, reference_sql
from tests.helpers import duck, duck_rows, spark_rows

# Sums and products of many fractions, which each engine takes in its own order.
ORDER_DEPENDENT = ("related_works", "release_waiting_times")

JOB_OF = {name: getattr(jobs, name) for name in available()}


@pytest.mark.parametrize("name", sorted(JOB_OF))
def test_job_matches_reference_sql(spark, sf001, name):
    got = JOB_OF[name](spark, sf001)
    expected = duck_rows(duck(sf001), reference_sql(name))
    actual = spark_rows(got)
    assert len(actual) == len(expected)
    if name in ORDER_DEPENDENT:
        expected = [tuple(pytest.approx(v, rel=1e-12) if isinstance(v, float) else v for v in row) for row in expected]
    assert actual == expected
