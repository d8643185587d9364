"""Streams equal their batch counterparts, including across a stop and restart.

The log is split into several files; the first run sees only the first files
(as if the job stopped there), the second run resumes from the same
checkpoint after the rest arrive.
"""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadenza.plans import access, enrolment, integrity
from cadenza.sources.tables import AcademyTables
from cadenza.streaming import jobs


def split_into_files(df, order_col, parts, folder):
    """Write ``df`` as ``parts`` Parquet files in ``folder``, in ``order_col`` order."""
    tmp = folder + "_all"
    df.repartitionByRange(parts, order_col).write.parquet(tmp)
    files = sorted(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    os.makedirs(folder)
    return tmp, files


def feed(tmp, files, folder):
    for f in files:
        shutil.copy(os.path.join(tmp, f), os.path.join(folder, f))


def run_twice(tmp_path, df, order_col, job, spark, root):
    folder = str(tmp_path / "in")
    tmp, files = split_into_files(df, order_col, 4, folder)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    feed(tmp, files[:2], folder)
    job(spark, root, out=out, checkpoint=ck, max_files_per_trigger=1, folder=folder).count()
    feed(tmp, files[2:], folder)
    return job(spark, root, out=out, checkpoint=ck, max_files_per_trigger=1, folder=folder)


def bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def t(spark, sf001):
    return AcademyTables(spark, sf001)


def test_audit_stream_equals_batch_after_restart(tmp_path, spark, sf001, t):
    got = run_twice(tmp_path, t.requests, "request_id", jobs.audit_access_stream_job, spark, sf001)
    want = access.audit_access(t.requests, t.route_policy)
    assert bag(got, access.AUDIT_COLUMNS) == bag(want, access.AUDIT_COLUMNS)


def test_dedup_stream_equals_batch_after_restart(tmp_path, spark, sf001, t):
    got = run_twice(tmp_path, t.requests, "request_id", jobs.dedup_requests_stream_job,
                    spark, sf001)
    want = access.dedup_requests(t.requests)
    assert bag(got, want.columns) == bag(want, want.columns)


def test_denial_windows_stream_after_restart(tmp_path, spark, sf001, t):
    got = run_twice(tmp_path, t.requests, "request_id", jobs.denial_windows_stream_job,
                    spark, sf001)
    d = access.decide(access.dedup_requests(t.requests), t.route_policy)
    w = (d.groupBy(F.window("ts", "15 minutes").alias("w"), "method", "path")
         .agg(F.count(F.when(F.col("status").isin(401, 403), 1)).alias("denied"),
              F.count(F.when(F.col("status") == 401, 1)).alias("unauthenticated"),
              F.count(F.when(F.col("status") == 403, 1)).alias("forbidden"),
              F.count(F.lit(1)).alias("total"))
         .where("denied > 0")
         .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                 "method", "path", "denied", "unauthenticated", "forbidden", "total"))
    assert bag(got, w.columns) == bag(w, w.columns)
    assert got.count() > 0


def test_course_occupancy_stream_after_restart(tmp_path, spark, sf001, t):
    got = run_twice(tmp_path, t.student_course, "id", jobs.stream_course_occupancy_job,
                    spark, sf001)
    want = enrolment.course_occupancy(t.course, t.student_course)
    cols = ["course_id", "capacity", "enrolled", "over_by"]
    assert bag(got, cols) == bag(want, cols)


def test_enrolment_validation_stream_after_restart(tmp_path, spark, sf001, t):
    got = run_twice(tmp_path, t.student_course, "id", jobs.stream_enrolment_validation_job,
                    spark, sf001)
    want = integrity.enrolment_rules(t.student_course, t.student, t.course)
    want = want.select("id", F.array_remove("rules", "duplicate_key").alias("rules"))
    want = want.select("id", (F.size("rules") == 0).alias("accepted"), "rules")
    norm = lambda df: Counter((r.id, r.accepted, tuple(r.rules)) for r in df.collect())
    assert norm(got) == norm(want)
    assert got.where("accepted").count() > 0 and got.where("not accepted").count() > 0
