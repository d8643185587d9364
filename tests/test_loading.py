"""Loads: rerun safety, all-or-nothing appends, resumable batches, serial ids."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadenza.operators.serial import assign_serial
from cadenza.plans import integrity, loading
from cadenza.sources.tables import AcademyTables
from cadenza.specs import ROLES, STUDENT_COURSE


@pytest.fixture(scope="module")
def t(spark, sf001):
    return AcademyTables(spark, sf001)


def test_load_academy_rerun_and_refusal(tmp_path, t, spark):
    target = str(tmp_path / "store")
    first = {r.table_name: tuple(r) for r in loading.load_academy(t, target).collect()}
    assert set(first) == set(loading.LOAD_ORDER)
    for name, read, accepted, rejected in first.values():
        assert read == accepted + rejected
        assert spark.read.parquet(f"{target}/{name}").count() == accepted
        assert spark.read.parquet(f"{target}/_quarantine/{name}").count() == rejected
    before = spark.read.parquet(f"{target}/student_course").count()
    again = {r.table_name: tuple(r) for r in loading.load_academy(t, target).collect()}
    assert again == first
    assert spark.read.parquet(f"{target}/student_course").count() == before
    # accepted rows carry declared types and fit their limits
    child = spark.read.parquet(f"{target}/child")
    assert dict(child.dtypes)["birth_date"] == "date"
    assert child.where(F.col("birth_date").isNull()).count() == 0
    city = spark.read.parquet(f"{target}/address").where(F.char_length("city") > 10)
    assert city.count() == 0
    # passwords never reach the quarantine
    assert "password" not in spark.read.parquet(f"{target}/_quarantine/users").columns
    # a non-empty target without a completion marker is refused
    other = tmp_path / "partial"
    (other / "roles").mkdir(parents=True)
    (other / "roles" / "part-0.parquet").write_bytes(b"")
    with pytest.raises(RuntimeError):
        loading.load_academy(t, str(other))


def test_load_rejects_what_integrity_reports(tmp_path, t):
    summary = {r.table_name: r for r in loading.load_academy(t, str(tmp_path / "s")).collect()}
    flagged = integrity.integrity_summary(t).groupBy("table_name").agg(F.max("rows").alias("m"))
    for r in flagged.collect():
        # at least as many rejected rows as the largest single rule flags
        assert summary[r.table_name].rows_rejected >= r.m


def test_append_batch_all_or_nothing(tmp_path, t, spark):
    target = str(tmp_path / "enrolments")
    parents = {"student": t.student.select("id"), "course": t.course.select("id")}
    dirty = loading.append_batch(t.student_course, STUDENT_COURSE, target, parents).first()
    assert dirty.status == "rejected" and dirty.rows_written == 0 and dirty.rows_in_target == 0
    checked = integrity.enrolment_rules(t.student_course, t.student, t.course)
    clean = checked.where(F.size("rules") == 0).drop("rules")
    n = clean.count()
    ok = loading.append_batch(clean, STUDENT_COURSE, target, parents).first()
    assert (ok.status, ok.rows_written, ok.rows_in_target) == ("appended", n, n)
    again = loading.append_batch(clean.limit(5), STUDENT_COURSE, target, parents).first()
    assert again.status == "rejected" and again.violating_rows == 5
    assert spark.read.parquet(target).count() == n


def test_incremental_load_resumes(tmp_path, t):
    full = loading.incremental_enrolment_load(t.student_course, str(tmp_path / "a"))
    target = str(tmp_path / "b")
    partial = loading.incremental_enrolment_load(t.student_course, target, max_batches=3)
    assert 0 < partial.count() < full.count()
    resumed = loading.incremental_enrolment_load(t.student_course, target)
    assert Counter(map(tuple, resumed.collect())) == Counter(map(tuple, full.collect()))
    serials = sorted(r.serial for r in full.select("serial").collect())
    assert serials == list(range(1, t.student_course.count() + 1))
    # batches follow month order, the NULL batch last
    by_batch = full.groupBy("batch").agg(F.min("serial").alias("lo"), F.max("serial").alias("hi"))
    rows = sorted(by_batch.collect(), key=lambda r: r.lo)
    assert rows[-1].batch is None
    assert all(a.hi + 1 == b.lo for a, b in zip(rows, rows[1:]))
    assert [r.batch for r in rows[:-1]] == sorted(r.batch for r in rows[:-1])


def test_incremental_load_takes_new_months_and_late_rows(spark, tmp_path):
    def rows(*dates):
        return spark.createDataFrame(
            [(i, 1, 1, "Presencial", "Español", d and dt.date.fromisoformat(d)) for i, d in dates],
            STUDENT_COURSE.declared_schema())

    def load(source):
        return sorted((r.serial, r.id, r.batch and r.batch.isoformat()) for r in
                      loading.incremental_enrolment_load(source, str(tmp_path / "t")).collect())

    first = [(1, "2024-01-05"), (2, "2024-02-01"), (2, "2024-02-01"), (3, None)]
    loaded = [(1, 1, "2024-01-01"), (2, 2, "2024-02-01"), (3, 2, "2024-02-01"), (4, 3, None)]
    assert load(rows(*first)) == loaded
    assert load(rows(*first)) == loaded
    late = [(4, "2024-03-09"), (5, "2024-01-20"), (3, None)]
    assert load(rows(*first, *late)) == loaded + [
        (5, 5, "2024-01-01"), (6, 4, "2024-03-01"), (7, 3, None)]


def test_append_rejects_stored_unique_values(spark, tmp_path):
    target = str(tmp_path / "roles")
    schema = ROLES.declared_schema()
    loading.append_rows(spark.createDataFrame([(1, "admin")], schema), ROLES, target)
    with pytest.raises(ValueError, match="1 of 2 rows"):
        loading.append_rows(spark.createDataFrame([(2, "admin"), (3, "sup")], schema), ROLES, target)
    assert spark.read.parquet(target).count() == 1


def test_serials_do_not_depend_on_partitioning(spark, t):
    order = loading.ENROLMENT_ORDER
    one = assign_serial(t.student_course.coalesce(1), order, num_buckets=1)
    seven = assign_serial(t.student_course.repartition(7), order, num_buckets=7)
    cols = ["serial", "id", "student_id", "course_id", "modality", "language", "registered_at"]
    assert Counter(map(tuple, one.select(*cols).collect())) == \
        Counter(map(tuple, seven.select(*cols).collect()))
    empty = assign_serial(t.student_course.limit(0), order)
    assert empty.count() == 0


def test_serials_within_groups_with_made_up_rows(spark):
    rows = [("a", 3), ("a", 1), ("b", 2), (None, 5), ("a", None), (None, 1), ("b", 2)]
    df = spark.createDataFrame(rows, "g string, v int")
    out = assign_serial(df, ["v"], partition_by=["g"], start=10, num_buckets=3)
    got = sorted((r.g or "", r.v if r.v is not None else 99, r.serial) for r in out.collect())
    assert got == [("", 1, 10), ("", 5, 11), ("a", 1, 10), ("a", 3, 11), ("a", 99, 12),
                   ("b", 2, 10), ("b", 2, 11)]


def test_defaults_keep_explicit_nulls(spark):
    rows = [(1, 1, 1, "Presencial", "Español", None), (2, 1, 1, "Presencial", "Español",
                                                       dt.date(2024, 1, 2))]
    df = spark.createDataFrame(rows, STUDENT_COURSE.declared_schema())
    kept = {r.id: r.registered_at for r in loading.enrolment_date_defaults(df).collect()}
    assert kept == {1: None, 2: dt.date(2024, 1, 2)}
    filled = loading.enrolment_date_defaults(df.drop("registered_at")).collect()
    assert {r.registered_at for r in filled} == {loading.DEFAULT_LOAD_DATE}


def test_load_dataset_from_csv_and_json(tmp_path, spark, sf0001):
    from cadenza.sources.tables import read_table
    from cadenza.specs import ACADEMY
    t = AcademyTables(spark, sf0001)
    staged = tmp_path / "staged"
    t.roles.write.option("header", "true").csv(str(staged / "roles.csv"))
    t.course.write.json(str(staged / "course.json"))
    tables = {"roles": read_table(spark, str(staged), "roles", "csv"),
              "course": read_table(spark, str(staged), "course", "json")}
    specs = {"roles": ACADEMY["roles"], "course": ACADEMY["course"]}
    out = {r.table_name: r.rows_read for r in
           loading.load_dataset(tables, specs, str(tmp_path / "store")).collect()}
    assert out == {"roles": t.roles.count(), "course": t.course.count()}
