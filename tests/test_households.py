"""Households, samples and approximate statistics against exact computations."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cadenza.plans import enrolment, households
from cadenza.sources.tables import AcademyTables


@pytest.fixture(scope="module")
def t(spark, sf001):
    return AcademyTables(spark, sf001)


def union_find_households(child, child_address, student):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    learners = {r.id for r in child.select("id").collect() if r.id is not None}
    for c in learners:
        parent[("c", c)] = ("c", c)
    groups = defaultdict(list)
    for r in child_address.collect():
        if r.child_id in learners and r.address_id is not None:
            groups[("a", r.address_id)].append(r.child_id)
    for r in student.collect():
        if r.child_id in learners and r.parent_id is not None:
            groups[("g", r.parent_id)].append(r.child_id)
    for members in groups.values():
        for m in members[1:]:
            union(("c", members[0]), ("c", m))
    comp = defaultdict(list)
    for c in learners:
        comp[find(("c", c))].append(c)
    out = {}
    for members in comp.values():
        for c in members:
            out[c] = (min(members), len(members))
    return out


def test_households_match_union_find(t):
    want = union_find_households(t.child, t.child_address, t.student)
    got = {r.child_id: (r.household_id, r.household_size)
           for r in households.household_components(t.child, t.child_address, t.student).collect()}
    assert got == want
    assert max(size for _, size in want.values()) > 2


def test_sample_per_course(t):
    s1 = households.enrolment_sample_per_course(t.student_course, t.course).collect()
    s2 = households.enrolment_sample_per_course(t.student_course, t.course).collect()
    s3 = households.enrolment_sample_per_course(t.student_course, t.course, seed=7).collect()
    assert sorted(s1) == sorted(s2) and sorted(s1) != sorted(s3)
    pairs = (t.student_course.select("course_id", F.col("id").alias("enrolment_id"))
             .join(t.course.select(F.col("id").alias("course_id")), "course_id").distinct())
    sizes = Counter(r.course_id for r in pairs.collect())
    got = Counter(r.course_id for r in s1)
    assert got == Counter({c: min(10, n) for c, n in sizes.items()})
    members = {(r.course_id, r.enrolment_id) for r in pairs.collect()}
    assert {(r.course_id, r.enrolment_id) for r in s1} <= members
    assert len(set(s1)) == len(s1)


def test_sample_is_roughly_uniform(spark):
    from cadenza.operators.sampling import sample_per_group
    df = spark.range(20).select(F.lit(1).alias("g"), F.col("id").alias("item"))
    hits = Counter()
    for seed in range(200):
        hits.update(r.item for r in sample_per_group(df, "g", "item", 5, seed).collect())
    # each item is expected 50 times in 200 draws of 5 out of 20
    assert all(25 <= hits[i] <= 75 for i in range(20))


def test_approx_distinct_within_five_percent(t):
    exact = (t.student_course.where(F.col("student_id").isNotNull())
             .join(t.course.select(F.col("id").alias("course_id")), "course_id")
             .groupBy("course_id").agg(F.count_distinct("student_id").alias("n")))
    exact = {r.course_id: r.n for r in exact.collect()}
    got = {r.course_id: r.students_estimate for r in
           households.approx_distinct_learners_per_course(t.student_course, t.course).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_fee_quantiles_within_rank_error(t):
    fees = sorted(r.fees for r in enrolment.guardian_accounts(t.student, t.student_course, t.course)
                  .where("parent_id is not null").collect())
    n = len(fees)
    for r in households.approx_fee_quantiles(t.student, t.student_course, t.course).collect():
        assert r.guardians == n
        positions = [i + 1 for i, v in enumerate(fees) if v == r.fees_estimate]
        assert any(abs(p - r.q * n) <= 0.01 * n for p in positions), r


def test_households_with_negative_and_huge_ids(spark):
    # made-up ids, including negatives and ones too large to pack
    for ids in ([-7, -4, 3, 10], [-7, 2**62, 3, 10]):
        child = spark.createDataFrame([(i, "x", None) for i in ids],
                                      "id long, name string, birth_date string")
        ca = spark.createDataFrame([(100, ids[0]), (100, ids[1]), (-5, ids[2])],
                                   "address_id long, child_id long")
        st = spark.createDataFrame([(1, ids[2], 2**62, None, None), (2, ids[3], 2**62, None, None)],
                                   "id long, child_id long, parent_id long, register_date date, "
                                   "state boolean")
        got = {(r.child_id, r.household_id, r.household_size)
               for r in households.household_components(child, ca, st).collect()}
        a, b, c, d = ids
        assert got == {(a, min(a, b), 2), (b, min(a, b), 2), (c, min(c, d), 2), (d, min(c, d), 2)}
