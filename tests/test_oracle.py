"""Every job that has expected-result SQL returns exactly the SQL's rows at sf0.01."""

from __future__ import annotations

import importlib
import os

import pytest

from cadenza.plans.expected_sql import expected_sql
from tests.helpers import diff, duckdb_over, rows_of_duckdb, rows_of_spark

TABLES = ["roles", "users", "child", "address", "child_address", "student", "course",
          "teacher_course", "student_course", "requests", "route_policy", "course_meeting"]
JOB_MODULES = ["cadenza.plans.enrolment", "cadenza.plans.integrity", "cadenza.plans.access",
               "cadenza.plans.loading", "cadenza.plans.households", "cadenza.plans.timetable",
               "cadenza.plans.admissions", "cadenza.plans.recommendations", "cadenza.plans.learners",
               "cadenza.plans.release", "cadenza.streaming.jobs"]


def job_named(name: str):
    for m in JOB_MODULES:
        fn = getattr(importlib.import_module(m), f"{name}_job", None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.fixture(scope="module")
def con(sf001):
    return duckdb_over(sf001, TABLES)


@pytest.fixture(scope="module")
def odd_root():
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd-row tables")
    return root


@pytest.mark.parametrize("name", sorted(expected_sql()))
def test_job_matches_expected_sql(name, spark, sf001, con):
    got = rows_of_spark(job_named(name)(spark, sf001))
    want = rows_of_duckdb(con, expected_sql()[name])
    assert sum(want.values()) > 0, "oracle returned nothing"
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(expected_sql()))
def test_job_matches_expected_sql_on_odd_rows(name, spark, odd_root):
    """The small tables with NULLs, repeated rows and repeated keys."""
    got = rows_of_spark(job_named(name)(spark, odd_root))
    want = rows_of_duckdb(duckdb_over(odd_root, TABLES), expected_sql()[name])
    assert got == want, diff(got, want)
