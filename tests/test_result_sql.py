"""Every job with a result SQL file gives the same rows as that SQL, at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from changeloom.plans import change_jobs, churn_jobs, metric_jobs, search_jobs, stream_jobs
from tests.sql_check import SQL_DIR, assert_same, sql_for

JOBS = {}
for module in (change_jobs, churn_jobs, metric_jobs, search_jobs, stream_jobs):
    for name in dir(module):
        if not name.startswith("_"):
            JOBS.setdefault(name, getattr(module, name))

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), sql_for(name), sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(JOBS[name](spark, odd), sql_for(name), odd)
