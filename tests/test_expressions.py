"""Column expressions and small reports on hand-made rows, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cadenza.functions.dates import completed_years, strict_date, utc_day, utc_hour
from cadenza.functions.text import cut_to_limit, normalise_name, over_limit
from cadenza.operators.variants import label_variants
from cadenza.plans import enrolment, integrity


def one_col(spark, values, t="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {t}")


def test_strict_dates(spark):
    texts = ["2020-02-29", "2019-02-29", "2025-02-30", "2019", "31/12/2019", "",
             " 2017-05-04", "2016-5-4", "2020-02-29T00:00", "2031-01-01", None, "2017-05-04\n"]
    got = [r[0] for r in one_col(spark, texts).select(strict_date("v")).collect()]
    assert got == [dt.date(2020, 2, 29), None, None, None, None, None, None, None, None,
                   dt.date(2031, 1, 1), None, None]


def test_completed_years_leap_birthdays(spark):
    rows = [(dt.date(2020, 2, 29), dt.date(2021, 2, 28), 0),
            (dt.date(2020, 2, 29), dt.date(2021, 3, 1), 1),
            (dt.date(2007, 7, 19), dt.date(2025, 7, 19), 18),
            (dt.date(2007, 7, 20), dt.date(2025, 7, 19), 17),
            (dt.date(2031, 1, 1), dt.date(2025, 7, 19), -5)]
    df = spark.createDataFrame(rows, "b date, at date, want int")
    got = df.select(completed_years(F.col("b"), F.col("at")).alias("g"), "want").collect()
    assert all(r.g == r.want for r in got)


def test_learner_ages_minor_flag(spark):
    child = spark.createDataFrame([(1, "A", "2007-07-19"), (2, "B", "2007-07-20"),
                                   (3, "C", "bad"), (3, "C", "bad")],
                                  "id long, name string, birth_date string")
    got = {(r.id, r.age_years, r.is_minor) for r in enrolment.learner_ages(child).collect()}
    assert got == {(1, 18, False), (2, 17, True), (3, None, None)}


def test_limits_count_characters_and_ignore_trailing_spaces(spark):
    vals = ["áéíóúñáéíó", "abcdefghijk", "abcdefghij  ", "  abcdefghi", None]
    df = one_col(spark, vals)
    got = df.select(over_limit("v", 10).alias("o"), cut_to_limit("v", 10).alias("c")).collect()
    assert [r.o for r in got] == [False, True, False, True, False]
    assert [r.c for r in got] == ["áéíóúñáéíó", "abcdefghijk", "abcdefghij", "  abcdefghi", None]


def test_label_folding_and_canonical_ties(spark):
    vals = ["Inglés"] * 3 + ["Ingles"] * 3 + ["inglés", "Español ", "Español", "ESPAÑOL", None]
    got = {r.value: (r.group_key, r.canonical, r.value_rows, r.group_rows)
           for r in label_variants(one_col(spark, vals).withColumnRenamed("v", "language"),
                                   "language").collect()}
    assert got["Inglés"] == ("ingles", "Ingles", 3, 7)  # tie of 3 goes to the smaller spelling
    assert got["inglés"][1] == "Ingles"
    assert got["Español "][0] == "español " and got["Español "][1] == "Español "
    assert got["ESPAÑOL"][0] == "español" and None not in got


def test_name_normalisation(spark):
    vals = ["  Ana   María\tPérez ", "ANA MARÍA PÉREZ", None]
    got = [r[0] for r in one_col(spark, vals).select(normalise_name("v")).collect()]
    assert got == ["ana maría pérez", "ana maría pérez", None]


def test_utc_boundaries_do_not_follow_session_zone(spark):
    ts = dt.datetime(2025, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
        r = df.select(utc_day("t").alias("d"), F.unix_micros(utc_hour("t")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.d == dt.date(2025, 3, 1)
    assert r.h == int(dt.datetime(2025, 3, 1, 23, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_seat_order_ties_and_null_dates(spark):
    course = spark.createDataFrame([(1, "C", 2, 10.0), (2, "Empty", 5, 1.0)],
                                   "id long, name string, capacity int, cost double")
    sc = spark.createDataFrame([
        (5, 1, 1, "P", "E", dt.date(2025, 1, 2)),
        (3, 2, 1, "P", "E", dt.date(2025, 1, 2)),
        (9, 3, 1, "P", "E", None),
        (1, 4, 1, "P", "E", dt.date(2025, 1, 1)),
        (1, 4, 1, "P", "E", dt.date(2025, 1, 1)),   # exact repeat counts once
        (7, 5, 99, "P", "E", dt.date(2025, 1, 1)),  # unknown course
    ], "id long, student_id long, course_id long, modality string, language string, "
       "registered_at date")
    seats = [(r.seat, r.enrolment_id, r.over_capacity)
             for r in enrolment.seat_order(course, sc).orderBy("seat").collect()]
    assert seats == [(1, 1, False), (2, 3, False), (3, 5, True), (4, 9, True)]
    occ = {r.course_id: (r.enrolled, r.over_by, r.fees)
           for r in enrolment.course_occupancy(course, sc).collect()}
    assert occ == {1: (4, 2, 40.0), 2: (0, 0, 0.0)}


def test_one_row_breaking_two_rules(spark):
    student = spark.createDataFrame([(1, None, None, dt.date(2025, 1, 1), True)],
                                    "id long, child_id long, parent_id long, register_date date, state boolean")
    course = spark.createDataFrame([(1, "C", 1, 1.0)], "id long, name string, capacity int, cost double")
    sc = spark.createDataFrame([
        (1, 1, 1, None, "E" * 25, None),
        (2, 9, None, "P", "E", None),
        (3, 1, 1, "P", "E", None),
        (3, 1, 1, "P", "E", None),
    ], "id long, student_id long, course_id long, modality string, language string, "
       "registered_at date")
    got = {(r.id, tuple(r.rules)) for r in integrity.enrolment_rules(sc, student, course).collect()}
    assert got == {(1, ("not_null", "too_long")), (2, ("missing_parent",)),
                   (3, ("duplicate_key",))}


def test_rule_family_functions(spark):
    from cadenza.operators import integrity as r
    from cadenza.specs import COURSE, USERS
    users = spark.createDataFrame(
        [(1, "A", "B", "1", "a@x", "p", 1), (1, None, "B", "1", "A@x", "p", 9),
         (2, "A", "B", "1" * 15, "a@x", "p", None)], USERS.declared_schema())
    roles = spark.createDataFrame([(1, "admin")], "id long, role string")
    assert r.check_not_null(users, USERS).count() == 1
    assert r.check_length(users, USERS).count() == 1
    assert r.check_primary_key(users, USERS).count() == 2
    assert r.check_unique(users, USERS).count() == 2
    fk = r.check_foreign_keys(users, USERS, {"roles": roles.select("id")}).collect()
    assert [(x.column_name, x.row_key) for x in fk] == [("role_id", "1")]
    ok, bad, counts = r.validate_batch(users, USERS, {"roles": roles.select("id")})
    assert ok.count() + bad.count() == 3
    assert {x.rule for x in counts.collect()} == {"not_null", "too_long", "duplicate_key",
                                                   "duplicate_unique", "missing_parent"}
    assert r.check_types(users, USERS).count() == 0 and COURSE.key == "id"


def test_append_rows_raises_and_keeps_target(spark, tmp_path):
    from cadenza.plans.loading import append_rows, conform_schema
    from cadenza.specs import ROLES
    target = str(tmp_path / "roles")
    good = spark.createDataFrame([(1, "admin"), (2, "sup")], "id long, role string")
    assert append_rows(good, ROLES, target).count() == 2
    import pytest
    with pytest.raises(ValueError):
        append_rows(spark.createDataFrame([(3, "x"), (2, "y")], "id long, role string"),
                    ROLES, target)
    assert spark.read.parquet(target).count() == 2
    typed = conform_schema(spark.createDataFrame([("5", "r")], "id string, role string"), ROLES)
    assert typed.dtypes == [("id", "bigint"), ("role", "string")]


def test_require_role(spark):
    from cadenza.plans.access import require_role
    df = spark.createDataFrame([(1, "admin"), (2, None), (3, "Admin")], "request_id long, role string")
    assert [r.passed for r in require_role(df, "admin").orderBy("request_id").collect()] == \
        [True, False, False]
    assert require_role(df, "admin", as_filter=True).count() == 1


def test_connection_settings_from_environment():
    from cadenza.sources.jdbc import connection_from_env
    # made-up settings for this test
    url, props = connection_from_env({"DB_HOST": "db", "DB_PORT": "5433", "DB_NAME": "academy",
                                      "DB_USER": "reader", "DB_PASSWORD": "not-a-real-password"})
    assert url == "jdbc:postgresql://db:5433/academy"
    assert props["user"] == "reader" and props["driver"] == "org.postgresql.Driver"


def test_prior_max_with_sparse_and_dense_keys(spark):
    from cadenza.operators.ordering import prior_max
    keys = [1, 2, 3, 10**12, 10**12 + 1, 5 * 10**15, -7]
    vals = [5, 3, 9, 1, 10, 2, 4]
    df = spark.createDataFrame(list(zip(keys, vals)), "k long, v long")
    got = {r.k: r.prior_max for r in prior_max(df, "k", "v", num_buckets=3).collect()}
    order = sorted(zip(keys, vals))
    want, best = {}, None
    for k, v in order:
        want[k] = best
        best = v if best is None else max(best, v)
    assert got == want
