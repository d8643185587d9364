"""Course recommendations from which courses the same students take.

Two courses are as similar as the students who have both are many, among those who
have at least one.  A student is recommended the courses most similar to one of
theirs.

The pairs of courses outgrow the enrolments, so they are never stored or shuffled.
Courses are dealt into blocks, and each block gets the course lists of the students
who have one of its courses.  From these it counts how similar every course is to its
own, and returns a few new courses for each student.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.plans.enrolment import known_ids
from cadenza.sources.tables import AcademyTables

#: Courses recommended to each student.
RECOMMENDED = 5
#: About as many entries of course lists as a block reads.
BLOCK = 4_000_000
#: A course with more students is counted by all tasks, and its students are dealt
#: into parts of about this size.
CROWDED = 100_000
#: Offers that one task ranks, at most about.
OFFERED = 500_000

OFFERS = pa.schema([("student_id", pa.int64()), ("course_id", pa.int64()), ("score", pa.float64())])
OFFERS_DDL = "student_id long, course_id long, score double"


def taken_courses(student_course: DataFrame, student: DataFrame, course: DataFrame) -> DataFrame:
    """(student_id, courses): the distinct known courses of each known student, sorted."""
    return (student_course.select("student_id", "course_id")
            .join(known_ids(course, alias="course_id"), "course_id", "left_semi")
            .join(known_ids(student, alias="student_id"), "student_id", "left_semi")
            .groupBy("student_id").agg(F.sort_array(F.collect_set("course_id")).alias("courses")))


def _steps(courses: str) -> Column:
    """Sorted ids as text, each as what differs from the one before: short in long lists."""
    return F.array_join(F.transform(courses, lambda x, i: x.bitwiseXOR(
        F.coalesce(F.get(courses, i - 1), F.lit(0).cast("long"))).cast("string")), " ")


def _course_lists(taken: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The course ids of all students, one list after the other, and the lists' lengths."""
    length = taken["length"].to_numpy().astype(np.int64)
    total = np.bitwise_xor.accumulate(np.fromstring(" ".join(taken["steps"].to_pylist()), np.int64, sep=" "))
    before = np.concatenate([[0], total])[np.cumsum(length) - length]
    return total ^ np.repeat(before, length), length


def _new_courses(students: np.ndarray, length: np.ndarray, place: np.ndarray, best: np.ndarray,
                 score: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(students, courses, scores): for each student the first ``most`` courses of
    ``best`` they don't have.  ``place`` says where in ``best`` the courses stand that
    they have, ``length`` of them each, -1 for those not in it."""
    row = np.repeat(np.arange(len(students)), length)
    # Places behind these have enough free ones before them.
    near = (place >= 0) & (place < length[row] + most - 1)
    row, place = np.divmod(np.sort(row[near] * len(best) + place[near]), max(len(best), 1))
    n = np.bincount(row, minlength=len(students))
    free_before = place - (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n))
    for i in range(most):
        free = i + np.bincount(row[free_before <= i], minlength=len(students))
        found = free < len(best)
        yield students[found], best[free[found]], score[free[found]]


def _table(offers: list[tuple[np.ndarray, ...]]) -> pa.Table:
    if not offers:
        return OFFERS.empty_table()
    return pa.Table.from_arrays([pa.array(np.concatenate(x)) for x in zip(*offers)], schema=OFFERS)


def _offers_of_block(blocks: int, crowded: int, most: int) -> Callable[..., pa.Table]:
    def offers(key: tuple, taken: pa.Table, sizes: pa.Table) -> pa.Table:
        sizes = sizes.sort_by("course_id")
        ids, size = sizes["course_id"].to_numpy(), sizes["n"].to_numpy()
        students = taken["student_id"].to_numpy()
        courses, length = _course_lists(taken)
        course = pd.Index(ids).get_indexer(courses)
        own = np.flatnonzero((courses % blocks == key[0].as_py()) & (size[course] <= crowded))
        own = own[np.argsort(course[own], kind="stable")]
        start = np.cumsum(length) - length
        place, found = np.full(len(ids), -1), []
        for entries in np.split(own, np.flatnonzero(np.diff(course[own])) + 1) if len(own) else []:
            this = course[entries[0]]
            rows = np.searchsorted(start, entries, side="right") - 1
            n = length[rows]
            others = course[np.arange(n.sum()) + np.repeat(start[rows] - np.cumsum(n) + n, n)]
            both = np.bincount(others, minlength=len(ids))
            both[this] = 0
            best = np.flatnonzero(both)
            score = both[best] / (size[this] + size[best] - both[best])
            order = np.argsort(-score, kind="stable")  # equal scores: smaller id first
            best, score = best[order], score[order]
            place[best] = np.arange(len(best))
            found += _new_courses(students[rows], n, place[others], ids[best], score, most)
            place[best] = -1
        return _table(found)
    return offers


def _offers_of_crowded(most: int) -> Callable[..., pa.Table]:
    def offers(taken: pa.Table, similar: pa.Table) -> pa.Table:
        similar = similar.sort_by([("score", "descending"), ("other_id", "ascending")])
        best = similar["other_id"].to_numpy()
        courses, length = _course_lists(taken)
        return _table(list(_new_courses(taken["student_id"].to_numpy(), length,
                                        pd.Index(best).get_indexer(courses), best,
                                        similar["score"].to_numpy(), most)))
    return offers


def _ids(courses: list[int]) -> Column:
    return F.array(*map(F.lit, courses)).cast("array<long>")


def _each(n: Column) -> Column:
    """A row for each number from 0 to below ``n``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), n.cast("long") - 1))


def course_similarity(taken: DataFrame, sizes: DataFrame, courses: list[int]) -> DataFrame:
    """(course_id, other_id, n, score) of the given courses, with n students each, and
    all that share a student with them."""
    both = (taken.select("courses", F.explode(F.array_intersect("courses", _ids(courses))).alias("course_id"))
            .select("course_id", F.explode("courses").alias("other_id")).where("course_id != other_id")
            .groupBy("course_id", "other_id").agg(F.count("*").alias("both")))
    return (both.join(sizes, "course_id")
            .join(sizes.select(F.col("course_id").alias("other_id"), F.col("n").alias("m")), "other_id")
            .select("course_id", "other_id", "n",
                    (F.col("both") / (F.col("n") + F.col("m") - F.col("both"))).alias("score")))


def course_recommendations(student: DataFrame, course: DataFrame, student_course: DataFrame,
                           most: int = RECOMMENDED, block: int = BLOCK, crowded: int = CROWDED) -> DataFrame:
    """Up to ``most`` further courses for each student, best first.

    For each of their courses a student is offered the ``most`` new ones that are most
    similar to it; the best of all are among these.
    """
    taken = taken_courses(student_course, student, course).checkpoint()
    sizes = (taken.select(F.explode("courses").alias("course_id"))
             .groupBy("course_id").agg(F.count("*").alias("n")).checkpoint())
    length = F.size("courses").cast("double")
    entries, enrolled = taken.agg(F.sum(length * length), F.sum(length)).first()
    blocks = int((entries or 0) // block) | 1  # odd, as ids are often multiples of ten
    large = [r.course_id for r in sizes.where(F.col("n") > crowded).select("course_id").collect()]

    lists = taken.select("student_id", "courses", F.size("courses").alias("length"),
                         _steps("courses").alias("steps"))
    block_ids = F.transform(F.array_except("courses", _ids(large)),
                            lambda c: F.pmod(c, F.lit(blocks).cast("long")))
    offers = (lists.select("student_id", "length", "steps", F.explode(F.array_distinct(block_ids)).alias("block"))
              .groupBy("block").cogroup(sizes.withColumn("block", _each(F.lit(blocks))).groupBy("block"))
              .applyInArrow(_offers_of_block(blocks, crowded, most), OFFERS_DDL))
    if large:
        parts = F.ceil(F.col("n") / crowded)
        similar = course_similarity(taken, sizes, large).withColumn("part", _each(parts)).drop("n")
        dealt = (lists.select("student_id", "length", "steps",
                              F.explode(F.array_intersect("courses", _ids(large))).alias("course_id"))
                 .join(F.broadcast(sizes.where(F.col("n") > crowded)), "course_id")
                 .withColumn("part", F.pmod(F.xxhash64("student_id"), parts)).drop("n"))
        offers = offers.unionByName(
            dealt.groupBy("course_id", "part").cogroup(similar.groupBy("course_id", "part"))
            .applyInArrow(_offers_of_crowded(most), OFFERS_DDL))
    rank = F.row_number().over(Window.partitionBy("student_id").orderBy(F.desc("score"), "course_id"))
    # Dealt by student at once: both the best score of a course and the ranks need it.
    tasks = int((enrolled or 0) * most // OFFERED) + 1
    return (offers.repartition(tasks, "student_id")
            .groupBy("student_id", "course_id").agg(F.max("score").alias("score"))
            .withColumn("rank", rank).where(F.col("rank") <= most)
            .select("student_id", "rank", "course_id", "score"))


def course_recommendations_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return course_recommendations(t.student, t.course, t.student_course)
