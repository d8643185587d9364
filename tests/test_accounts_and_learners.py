"""Jobs that store accounts and learners: what they write, and their laws.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadenza.functions.text import parse_text
from cadenza.operators.components import connected_components, links_through
from cadenza.plans import erasure, history, learners, loading, reenrolment
from cadenza.sources.tables import TEXT_FORMAT, AcademyTables
from cadenza.specs import COURSE, STUDENT_COURSE


def test_parse_text(spark):
    cases = {"int": {"7": 7, "-07": -7, "2147483648": None, "1.0": None, " 1": None, "1\n": None, "": None, "1e2": None},
             "double": {"1.5": 1.5, "1,5": None, "1e2": 100.0, "1e999": None, ".5": 0.5, "5.": 5.0, "NaN": None},
             "boolean": {"on": True, "off": False, "true": True, "quizás": None, "": None},
             "date": {"2024-02-29": dt.date(2024, 2, 29), "2023-02-29": None, "2024-2-1": None}}
    for kind, texts in cases.items():
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        to = spark.createDataFrame([], f"x {kind}").schema[0].dataType
        assert {r[0]: r[1] for r in df.select("t", parse_text("t", to)).collect()} == texts


def test_text_files_keep_every_value(spark, tmp_path):
    names = ["", " a ", '"', "a\nb", "\\", 'a,"b"', "\\,", "é\t", "null"]
    rows = [(i, n, i, i + 0.25) for i, n in enumerate(names)]
    text = [(str(i), n, str(c), str(d)) for i, n, c, d in rows] + [("90", None, "3", "x"), ("91", "x", "-", "1")]
    text += [("91", "x", "-", "1")]
    df = spark.createDataFrame(text, "id string, name string, capacity string, cost string")
    df.write.options(**TEXT_FORMAT).csv(str(tmp_path / "in/course"))
    found = loading.load_text_files(spark, str(tmp_path / "in"), str(tmp_path / "out"), {"course": COURSE})
    assert sorted(map(tuple, found.collect())) == [
        ("course", "capacity", "bad_type", "91")] * 2 + [("course", "cost", "bad_type", "90")]
    stored = spark.read.parquet(str(tmp_path / "out/course"))
    assert stored.schema == COURSE.declared_schema() and sorted(map(tuple, stored.collect())) == rows
    assert spark.read.parquet(str(tmp_path / "out/_quarantine/course")).count() == 3


def test_user_batches_store_unique_accounts_without_leaking_passwords(spark, sf001, tmp_path):
    t = AcademyTables(spark, sf001)
    report = loading.load_user_batches(t.users, t.roles, str(tmp_path))
    stored = spark.read.parquet(str(tmp_path / "accounts"))
    rejected = spark.read.parquet(str(tmp_path / "quarantine"))
    assert stored.count() + rejected.count() == report.count() == t.users.count()
    for column in ("id", "email"):
        assert stored.select(column).distinct().count() == stored.count() > 0
    assert stored.where("password IS NULL").isEmpty() and "password" not in rejected.columns
    assert stored.drop("batch").select(*t.users.columns).exceptAll(t.users).isEmpty()


def test_merged_learners_leave_no_reference_behind(spark, sf001, tmp_path):
    t = AcademyTables(spark, sf001)
    report = learners.merge_learners(t.child, t.student, t.child_address, str(tmp_path)).collect()
    merged = {i for r in report for i in r["merged_ids"]}
    kept = {r["child_id"] for r in report}
    assert merged and not merged & kept and merged | kept == {r[0] for r in t.child.select("id").collect()}
    for name, column in (("child", "id"), ("student", "child_id"), ("child_address", "child_id")):
        table = spark.read.parquet(str(tmp_path / name))
        assert not merged & {r[0] for r in table.select(column).distinct().collect()}
        assert table.columns == t[name].columns
        assert name == "child" or table.count() == t[name].count()


def test_erasure_splits_tables_and_leaves_no_reference(spark, sf001, tmp_path):
    t = AcademyTables(spark, sf001)
    report = erasure.erase_accounts(t, t.users.where("id % 3 = 0").select("id"), str(tmp_path)).groupBy("table_name") \
        .agg(F.sum("erased_rows")).collect()
    kept = {name: spark.read.parquet(str(tmp_path / name)) for name, _ in report}
    assert len(kept) == 7
    for name, erased in report:
        assert kept[name].count() + erased == t[name].count()
    for name, column, parent in (("teacher_course", "teacher_id", "users"), ("student", "parent_id", "users"),
                                 ("student", "child_id", "child"), ("student_course", "student_id", "student"),
                                 ("child_address", "child_id", "child"), ("child_address", "address_id", "address")):
        gone = t[parent].select("id").join(kept[parent].select("id"), "id", "left_anti")
        assert kept[name].join(gone, kept[name][column] == gone["id"]).isEmpty(), (name, column)


def test_history_follows_exports(spark, tmp_path):
    def export(*rows):
        return spark.createDataFrame([(i, n, "x", None, None, r) for i, n, r in rows],
                                     "id long, name string, last_name string, phone string, email string, role_id long")
    days = [dt.date(2025, m, 1) for m in (1, 2, 3, 4)]
    target = str(tmp_path / "h")
    exports = [export((1, "a", 1), (1, "a", 1), (2, "b", None), (3, "c", 1)),
               export((1, "A", 1), (2, "b", None), (4, "d", 1), (4, "e", 1)),
               export((2, "b", None), (3, "c", 1), (4, "d", 1)), export((1, "A", 1), (2, "b", 5), (3, "c", 1))]
    for day, rows in zip(days, exports):
        history.apply_export(rows, day, target)
    want = [(1, days[0], days[1], "a", 1), (1, days[1], days[2], "A", 1), (1, days[3], None, "A", 1),
            (2, days[0], days[3], "b", None), (2, days[3], None, "b", 5), (3, days[0], days[1], "c", 1),
            (3, days[2], None, "c", 1)]

    def found():
        rows = history.account_history(spark, target).select("id", "valid_from", "valid_to", "name", "role_id")
        return sorted(map(tuple, rows.collect()), key=lambda r: r[:2])
    assert found() == want
    history.apply_export(exports[-1], days[-1], target)
    assert found() == want
    with pytest.raises(ValueError):
        history.apply_export(exports[0], dt.date(2024, 1, 1), target)


def test_likelihood_is_good_and_ignores_later_rows(spark, sf001):
    rows = AcademyTables(spark, sf001).student_course
    got = {r[0]: r[1] for r in reenrolment.reenrolment_likelihood(rows).collect()}
    known = rows.where(F.col("registered_at") <= F.lit(reenrolment.AS_OF))
    again = {r[0]: r[1] for r in reenrolment.reenrolment_likelihood(known).collect()}
    assert got.keys() == again.keys() and all(abs(got[i] - again[i]) <= 0.01 for i in got)
    end = reenrolment.AS_OF + dt.timedelta(days=reenrolment.HORIZON)
    later = rows.where((F.col("registered_at") > F.lit(reenrolment.AS_OF)) & (F.col("registered_at") <= F.lit(end)))
    came = {r[0] for r in later.select("student_id").distinct().collect()}
    share = sum(i in came for i in got) / len(got)
    error = sum((p - (i in came)) ** 2 for i, p in got.items())
    assert error <= 0.6 * sum((share - (i in came)) ** 2 for i in got)


@pytest.mark.parametrize("days_ago, likelihood", [(10, 0.5), (400, 0.0)])
def test_likelihood_without_examples_of_both_kinds(spark, days_ago, likelihood):
    day = reenrolment.AS_OF - dt.timedelta(days=days_ago)
    rows = spark.createDataFrame([(i, i, 1, "a", "b", day) for i in range(4)], STUDENT_COURSE.declared_schema())
    assert {r[1] for r in reenrolment.reenrolment_likelihood(rows).collect()} == {likelihood}
    assert reenrolment.reenrolment_likelihood(rows.limit(0)).count() == 0


def test_a_hub_is_split_over_tasks(spark):
    """Everybody lives at one address: with joins that cannot broadcast, no task gets
    more than a small share of its rows."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    rows = spark.range(0, 200_000, 1, 50).select(F.lit(7).alias("home"), "id")
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        links = links_through(rows, "home", "id")
        tasks = links.groupBy(F.spark_partition_id()).count().collect()
        found = connected_components(links).groupBy("component").count().collect()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert max(r["count"] for r in tasks) <= 200_000 / 10
    assert [tuple(r) for r in found] == [(0, 200_000)]
