"""Tables in part files, unfinished attempts, and values at the edge of what
the rules allow.  All values are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadenza.functions.bodies import _deep_json_top_level, _json_top_level
from cadenza.functions.text import over_limit
from cadenza.plans.households import household_components
from cadenza.streaming import jobs


@pytest.mark.parametrize("job", [jobs.audit_access_stream_job, jobs.dedup_requests_stream_job,
                                 jobs.stream_course_occupancy_job])
def test_streams_read_part_files(spark, sf0001, tmp_path, job):
    for name in ("requests", "student_course", "route_policy", "course"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(
            str(tmp_path / f"{name}.parquet"))
    one, parts = job(spark, sf0001), job(spark, str(tmp_path))
    assert one.count() == parts.count() > 0
    assert one.exceptAll(parts).isEmpty()


def test_unfinished_attempts_are_not_read(spark, tmp_path):
    rows, path = spark.range(10), str(tmp_path / "out")
    rows.write.parquet(f"{path}/batch_id=0/attempt=b")
    for name in "ac":
        rows.limit(4).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
            .parquet(f"{path}/batch_id=0/attempt={name}")
    rows.write.parquet(f"{path}/batch_id=0/attempt=d")
    assert sorted(r["id"] for r in jobs._read_batches(spark, path).collect()) == list(range(10))


def test_json_of_any_size():
    assert _json_top_level('{"a": ' + "9" * 5000 + "}") == "object"
    assert _json_top_level("[" * 50_000 + "]" * 50_000) == "array"
    assert _json_top_level("[" * 50_000 + "]" * 49_999) == "invalid"
    for text, kind in {'{"a": [1, {"b": null}], "c": "x\\n"}': "object", "[]": "array", "{}": "object",
                       "[1,]": "invalid", '{"a" 1}': "invalid", "[1] 2": "invalid", "{1: 2}": "invalid",
                       "[01]": "invalid", "[}": "invalid", '{"a":}': "invalid"}.items():
        assert _deep_json_top_level(text) == _json_top_level(text) == kind


def test_only_spaces_at_the_very_end_are_trimmed(spark):
    df = spark.createDataFrame([("1234567890   \n",), ("1234567890    ",)], "t string")
    assert [r[0] for r in df.select(over_limit("t", 10)).collect()] == [True, False]


def test_household_of_a_learner_with_a_large_id(spark):
    child = spark.createDataFrame([(1 << 62,), (1,), (2,)], "id long")
    homes = spark.createDataFrame([(5, 1), (5, 2)], "address_id long, child_id long")
    student = spark.createDataFrame([], "child_id long, parent_id long")
    got = {r["child_id"]: r["household_id"] for r in household_components(child, homes, student).collect()}
    assert got == {1 << 62: 1 << 62, 1: 1, 2: 1}


def test_null_references_are_spread(spark):
    from cadenza.operators.integrity import _missing_flag
    rows = spark.range(4000).select("id", F.lit(None).cast("long").alias("ref"))
    parents = spark.range(50)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = _missing_flag(rows, "ref", parents, "missing")
        parts = found.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert max(r["count"] for r in parts) < 1000


def test_rows_are_not_sorted_to_find_their_parents(spark, capsys):
    from cadenza.operators.integrity import check_foreign_keys
    from cadenza.specs import STUDENT
    student = spark.createDataFrame([(1, 7, 5), (2, 8, 5), (3, 7, None), (4, None, 6), (4, None, 6)],
                                    "id long, child_id long, parent_id long")
    parents = {"child": spark.createDataFrame([(7,), (7,), (None,)], "id long"), "users": spark.range(6)}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = check_foreign_keys(student, STUDENT, parents)
        found.explain()
        rows = sorted((r["column_name"], r["row_key"]) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert rows == [("child_id", "2"), ("parent_id", "4"), ("parent_id", "4")]
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_joins_of_the_checks_carry_only_what_is_kept(spark):
    from cadenza.operators import integrity as rules
    from cadenza.specs import USERS

    def joined(df):
        """The columns that come out of any join in the plan."""
        found, nodes = set(), [df._jdf.queryExecution().optimizedPlan()]
        while nodes:
            node = nodes.pop()
            nodes += [node.children().apply(i) for i in range(node.children().size())]
            if node.nodeName() == "Join":
                found |= {node.output().apply(i).name() for i in range(node.output().size())}
        return found

    # Accounts made up for the test.
    users = spark.createDataFrame(
        [(1, "a", "b", "1", "x@y", "secret", 1), (1, "a", "b", "1", "x@y", None, 9),
         (None, "a", "b", "1", None, "p" * 300, None), (2, None, "b", "1", "z@y", "", 1)],
        USERS.staged_schema())
    checked = rules.with_rules(rules.annotate(users, USERS, {"roles": spark.range(5)})).drop(*USERS.secret)
    assert "email" in joined(checked) and "password" not in joined(checked)
    assert sorted((r["id"] or 0, r["rules"]) for r in checked.collect()) == [
        (0, ["not_null", "null_key", "too_long"]), (1, ["duplicate_key", "duplicate_unique"]),
        (1, ["duplicate_key", "duplicate_unique", "missing_parent", "not_null"]), (2, ["not_null"])]
