"""Waiting lists: what if a course's capacity were its places per month?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.dates import month_start
from cadenza.operators.serial import assign_serial
from cadenza.plans.enrolment import enrolments, known_ids
from cadenza.sources.tables import AcademyTables


def course_waitlist(course: DataFrame, student_course: DataFrame) -> DataFrame:
    """Enrolments that would wait for a later month, for how long, and their seat.

    Courses admit ``capacity`` enrolments a month, in order of registration.  Number
    all places of a course through the months: month m has the places m * c to
    m * c + c - 1.  Each enrolment takes the first place that is in its month or
    later and after that of the one before it.  So the one at position i gets place
    i + max(m_j * c - j) over all positions j up to i.  Of each month only the first
    position matters for the maximum, so it runs over a table of courses and months.

    Without capacity nobody is ever admitted: all are listed, with no seat.
    """
    queued = (enrolments(student_course).where(F.col("registered_at").isNotNull())
              .join(known_ids(course, alias="course_id"), "course_id", "left_semi"))
    placed = (assign_serial(queued, ["registered_at", "id", "student_id", "modality", "language"],
                            partition_by=["course_id"], serial_col="position", start=1)
              .select("course_id", "position", F.col("id").alias("enrolment_id"),
                      month_start("registered_at").alias("month")).checkpoint())
    capacity = course.select(F.col("id").alias("course_id"),
                             F.greatest("capacity", F.lit(0)).cast("long").alias("c"))
    number = 12 * F.year("month").cast("long") + F.month("month")
    upto = Window.partitionBy("course_id").orderBy("month")
    months = (placed.groupBy("course_id", "month").agg(F.min("position").alias("first"))
              .join(capacity, "course_id").withColumn("number", number)
              .withColumn("ahead", F.max(F.col("number") * F.col("c") - F.col("first")).over(upto)))
    place = F.col("position") + F.col("ahead")
    open_ = F.col("c") > 0
    waited = (placed.join(months, ["course_id", "month"])
              .withColumn("months_waited", F.when(open_, F.floor(F.try_divide(place, "c")) - F.col("number")))
              .withColumn("seat", F.when(open_, F.try_mod(place, F.col("c")) + 1)))
    return (waited.where("months_waited > 0 OR months_waited IS NULL")
            .select("course_id", "position", "enrolment_id", "month", "months_waited", "seat"))


def course_waitlist_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return course_waitlist(t.course, t.student_course)
