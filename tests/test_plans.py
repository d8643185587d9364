"""Physical plans: no Cartesian products, no row-at-a-time Python, Python only
where tokens or bodies are checked; every job runs on the odd-row tables."""

from __future__ import annotations

import os

import pytest

from cadenza.__main__ import jobs

PYTHON_JOBS = {
    "request_body_status", "token_verification", "token_claims", "role_checks",
    "access_outcomes_by_route_day", "role_claim_mismatch", "unknown_token_subjects",
    "expired_token_usage", "denied_users_hourly", "user_sessions", "daily_active_users",
    "approx_daily_active_users", "top_denied_routes",
}
# Jobs whose result is read back from what they wrote: the plan shows a scan.
WRITING_JOBS = {"audit_access", "dedup_requests", "validate_enrolments", "users_export_masked",
                "load_academy", "append_enrolment_batch", "incremental_enrolment_load",
                "audit_access_stream", "dedup_requests_stream", "denial_windows_stream",
                "stream_course_occupancy", "stream_enrolment_validation"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(jobs()) - WRITING_JOBS))
def test_plan_shape(name, spark, sf0001):
    plan = plan_text(jobs()[name](spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan
    if name not in PYTHON_JOBS:
        assert "ArrowEvalPython" not in plan
    if name != "age_band_fit":  # ages x bands: both sides distinct and small
        assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", sorted(jobs()))
def test_every_job_runs_on_odd_rows(name, spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd-row tables")
    assert jobs()[name](spark, root).count() >= 0


def test_scan_reads_only_needed_columns(spark, sf0001):
    from cadenza.plans import enrolment
    plan = plan_text(enrolment.course_teachers_job(spark, sf0001))
    assert "ReadSchema: struct<id:bigint>" in plan or "struct<id:bigint>" in plan
    assert "password" not in plan
