"""Course recommendations against a plain reckoning, over students and courses made up
for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pytest

from cadenza.plans.recommendations import course_recommendations

#: Ids need not be small, dense or positive.
COURSES = [-(2 ** 63), -7, 0, *range(10, 400, 10), 2 ** 63 - 1]


def tables(spark, taken):
    return (spark.createDataFrame([(s,) for s in sorted({s for s, _ in taken})], "id long"),
            spark.createDataFrame([(c,) for c in sorted({c for _, c in taken})], "id long"),
            spark.createDataFrame(taken, "student_id long, course_id long"))


def expected(taken, most):
    has, students = defaultdict(set), defaultdict(set)
    for s, c in taken:
        has[s].add(c)
        students[c].add(s)
    like = {(a, b): len(x & y) / len(x | y) for a, x in students.items() for b, y in students.items()}
    rows = set()
    for s, own in has.items():
        best = sorted((-max(like[a, b] for a in own), b) for b in students.keys() - own)
        rows |= {(s, i + 1, b, -score) for i, (score, b) in enumerate(best[:most]) if score}
    return rows


@pytest.mark.parametrize("block, crowded", [(4_000_000, 100_000), (500, 100_000), (500, 12), (500, 1)])
def test_recommendations_however_the_work_is_dealt(spark, block, crowded):
    rng = random.Random(5)
    taken = [(s, c) for s in range(-20, 60) for c in rng.sample(COURSES, rng.choice([1, 2, 3, 5, 8, 30, len(COURSES)]))
             if c != 0 or s % 2]
    found = course_recommendations(*tables(spark, taken + taken[:50]), most=3, block=block, crowded=crowded)
    assert sorted(map(tuple, found.collect())) == sorted(expected(taken, 3))


def test_pairs_of_courses_are_not_stored(spark):
    """A few students with many courses each: what is kept grows with the enrolments."""
    def stored():
        folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
        return {p: p.stat().st_size for p in folder.rglob("part-*")}

    taken = [(s, c) for s in range(20) for c in range(600) if (s + c) % 7]
    before = stored()
    found = course_recommendations(*tables(spark, taken))
    assert found.count() == 20 * 5
    assert sum(size for p, size in stored().items() if p not in before) < 40 * len(taken)
