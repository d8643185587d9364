"""Households and approximate statistics over the enrolment model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.components import connected_components, links_through
from cadenza.operators.sampling import sample_per_group
from cadenza.plans.enrolment import guardian_accounts, known_ids
from cadenza.sources.tables import AcademyTables

#: Quantiles reported for guardians' fees.
FEE_QUANTILES = (0.5, 0.9, 0.99)
#: Sample size per course and the default seed of the audit sample.
SAMPLE_SIZE = 10
SAMPLE_SEED = 20250719


def household_components(child: DataFrame, child_address: DataFrame,
                         student: DataFrame) -> DataFrame:
    """Learners grouped into households through shared addresses or guardians.

    Everyone at an address, and everyone a guardian has, is linked to the smallest
    learner id there.  A household is a connected component of these links, named by
    its smallest learner id.
    """
    learners = known_ids(child, alias="child_id")
    edges = (links_through(child_address.join(learners, "child_id", "left_semi"), "address_id", "child_id")
             .unionByName(links_through(student.join(learners, "child_id", "left_semi"), "parent_id", "child_id")))
    members = connected_components(edges, learners).select(
        F.col("node").alias("child_id"), F.col("component").alias("household_id")).checkpoint()
    sizes = members.groupBy("household_id").agg(F.count(F.lit(1)).alias("household_size")).checkpoint()
    return members.join(sizes, "household_id").select("child_id", "household_id", "household_size")


def approx_fee_quantiles(student: DataFrame, student_course: DataFrame, course: DataFrame,
                         accuracy: int = 10_000) -> DataFrame:
    """Median and upper quantiles of fees per known guardian (rank error 1/accuracy)."""
    fees = guardian_accounts(student, student_course, course).where(
        F.col("parent_id").isNotNull())
    agg = fees.agg(F.percentile_approx("fees", list(FEE_QUANTILES), accuracy).alias("_q"),
                   F.count(F.lit(1)).alias("guardians"))
    qs = F.array(*[F.lit(q) for q in FEE_QUANTILES])
    return agg.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("_q").alias("v"))).alias("_z"),
                      "guardians").select(F.col("_z.q").alias("q"),
                                          F.col("_z.v").alias("fees_estimate"), "guardians")


def approx_distinct_learners_per_course(student_course: DataFrame, course: DataFrame,
                                        rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct students per known course."""
    e = (student_course.where(F.col("student_id").isNotNull())
         .join(known_ids(course, alias="course_id"), "course_id", "left_semi"))
    return e.groupBy("course_id").agg(
        F.approx_count_distinct("student_id", rsd).cast("double").alias("students_estimate"))


def enrolment_sample_per_course(student_course: DataFrame, course: DataFrame,
                                k: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """A uniform sample of min(k, n) distinct enrolment ids from every course."""
    e = (student_course.select("course_id", "id")
         .join(known_ids(course, alias="course_id"), "course_id", "left_semi"))
    return sample_per_group(e, "course_id", "id", k, seed).select(
        "course_id", F.col("id").alias("enrolment_id"))


# --------------------------------------------------------------------------
# jobs

def household_components_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return household_components(t.child, t.child_address, t.student)


def approx_fee_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return approx_fee_quantiles(t.student, t.student_course, t.course)


def approx_distinct_learners_per_course_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return approx_distinct_learners_per_course(t.student_course, t.course)


def enrolment_sample_per_course_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return enrolment_sample_per_course(t.student_course, t.course)
