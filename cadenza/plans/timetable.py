"""The weekly timetable: conflicts of teachers, load by time, free times.

A *meeting* is a distinct (course_id, weekday, starts_at, ends_at) of
``course_meeting``, whatever its id.  Rows with a null among these, or that end
before they last a minute, are no meetings.  Times are minutes after midnight.

Meetings that touch do not overlap: each must start before the other ends.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.plans.enrolment import known_ids
from cadenza.sources.tables import AcademyTables

#: Minutes of the slots in which overlapping meetings are looked for.
SLOT = 60
#: An extra lesson lasts an hour and starts on a quarter hour from 15:00 to 20:00.
EXTRA_MINUTES = 60
EXTRA_STARTS = tuple(range(900, 1201, 15))


def meetings(course_meeting: DataFrame) -> DataFrame:
    """(course_id, weekday, starts_at, ends_at) of every meeting, once."""
    return (course_meeting.select("course_id", "weekday", "starts_at", "ends_at").dropna()
            .where("ends_at > starts_at").distinct())


def attendance(people: DataFrame, person: str) -> DataFrame:
    """(person, course_id): who attends which course, once."""
    return people.select(F.col(person).alias("person"), "course_id").dropna().distinct()


def teacher_overlap(teacher_course: DataFrame, users: DataFrame, course: DataFrame,
                    course_meeting: DataFrame) -> DataFrame:
    """Pairs of overlapping meetings that one teacher should attend, of two
    different courses.

    An interval join by hour: a meeting is looked for in every hour it touches, and
    a pair counts in the hour in which the later of the two starts.  So a teacher's
    meetings are only compared with those around them.
    """
    taught = (attendance(teacher_course, "teacher_id")
              .join(known_ids(users, alias="person"), "person", "left_semi")
              .join(known_ids(course, alias="course_id"), "course_id", "left_semi"))
    slots = F.sequence(F.floor(F.col("starts_at") / SLOT), F.floor((F.col("ends_at") - 1) / SLOT))
    attended = taught.join(meetings(course_meeting), "course_id").withColumn("slot", F.explode(slots))

    def side(name: str) -> DataFrame:
        return attended.select("person", "weekday", "slot", F.col("course_id").alias(f"course_{name}"),
                               F.col("starts_at").alias(f"starts_{name}"), F.col("ends_at").alias(f"ends_{name}"))
    pairs = side("a").join(side("b"), ["person", "weekday", "slot"]).where(
        (F.col("course_a") < F.col("course_b"))
        & (F.col("starts_a") < F.col("ends_b")) & (F.col("starts_b") < F.col("ends_a"))
        & (F.col("slot") == F.floor(F.greatest("starts_a", "starts_b") / SLOT)))
    return pairs.select(F.col("person").alias("teacher_id"), "weekday", "course_a", "starts_a", "ends_a",
                        "course_b", "starts_b", "ends_b")


def _changes(intervals: DataFrame, counter: str) -> DataFrame:
    """+1 where an interval starts and -1 where it ends, summed by time."""
    both = F.array(F.struct(F.col("starts_at").alias("at"), F.lit(1).alias("by")),
                   F.struct(F.col("ends_at").alias("at"), F.lit(-1).alias("by")))
    return (intervals.select("weekday", F.inline(both)).groupBy("weekday", "at")
            .agg(F.sum("by").alias(counter)))


def timetable_load(course: DataFrame, course_meeting: DataFrame, student_course: DataFrame) -> DataFrame:
    """How many meetings run and how many students are in class, for every span of
    the week between two times at which a meeting starts or ends.

    A sweep over the times of each weekday.  Students with several meetings at once
    count once: each of their meetings only adds the part that no earlier one of
    theirs covers.  What is swept is one row per weekday and time, whatever the
    number of students.
    """
    held = meetings(course_meeting).join(known_ids(course, alias="course_id"), "course_id", "left_semi")
    attended = (attendance(student_course, "student_id").join(held, "course_id")
                .select("person", "weekday", "starts_at", "ends_at").distinct())
    earlier = (Window.partitionBy("person", "weekday").orderBy("starts_at", "ends_at")
               .rowsBetween(Window.unboundedPreceding, -1))
    new = (attended.withColumn("starts_at", F.greatest("starts_at", F.max("ends_at").over(earlier)))
           .where("ends_at > starts_at"))
    changes = _changes(held, "lessons").join(_changes(new, "students"), ["weekday", "at"], "left")
    upto = Window.partitionBy("weekday").orderBy("at")
    spans = changes.select(
        "weekday", F.col("at").alias("starts_at"), F.lead("at").over(upto).alias("ends_at"),
        F.sum("lessons").over(upto).alias("lessons"),
        F.sum(F.coalesce("students", F.lit(0))).over(upto).alias("students"))
    return spans.where("lessons > 0")


def _busy(starts_at: Column, ends_at: Column) -> Column:
    """One bit for each of ``EXTRA_STARTS``, set if a meeting overlaps a lesson then."""
    return reduce(lambda a, b: a.bitwiseOR(b), (
        F.when((starts_at < s + EXTRA_MINUTES) & (ends_at > s), 1 << k).otherwise(0)
        for k, s in enumerate(EXTRA_STARTS)))


def extra_lesson_times(course: DataFrame, course_meeting: DataFrame, student_course: DataFrame,
                       teacher_course: DataFrame) -> DataFrame:
    """For every course and weekday, the start after school at which all its
    teachers are free and the fewest of its students are busy.

    Everybody's busy starts of a weekday are one number, a bit for each start.
    These are combined over the courses a person attends, and then counted bit by
    bit over the people of a course.
    """
    courses = known_ids(course, alias="course_id")
    busy = (meetings(course_meeting).join(courses, "course_id", "left_semi")
            .groupBy("course_id", "weekday").agg(F.bit_or(_busy(F.col("starts_at"), F.col("ends_at"))).alias("busy")))

    def busy_people(people: DataFrame) -> DataFrame:
        """(course_id, weekday, busy): one row per person of the course."""
        days = people.join(busy, "course_id").groupBy("person", "weekday").agg(F.bit_or("busy").alias("busy"))
        return people.join(days, "person").select("course_id", "weekday", "busy")

    students = attendance(student_course, "student_id")
    counted = busy_people(students).groupBy("course_id", "weekday").agg(F.array(*(
        F.sum(F.shiftright("busy", k).bitwiseAND(1)) for k in range(len(EXTRA_STARTS)))).alias("busy_students"))
    taken = (busy_people(attendance(teacher_course, "teacher_id"))
             .groupBy("course_id", "weekday").agg(F.bit_or("busy").alias("taken")))
    sizes = students.groupBy("course_id").agg(F.count("*").alias("students"))
    days = (courses.withColumn("weekday", F.explode(F.sequence(F.lit(1), F.lit(7))))
            .join(sizes, "course_id", "left").join(counted, ["course_id", "weekday"], "left")
            .join(taken, ["course_id", "weekday"], "left"))
    starts = F.array(*(F.when(F.shiftright(F.coalesce("taken", F.lit(0)), k).bitwiseAND(1) == 0, F.struct(
        F.coalesce(F.get("busy_students", F.lit(k)), F.lit(0)).alias("busy_students"), F.lit(s).alias("starts_at")))
        for k, s in enumerate(EXTRA_STARTS)))
    best = days.withColumn("best", F.array_min(starts)).where("best IS NOT NULL")
    return best.select("course_id", "weekday", "best.starts_at",
                       F.coalesce("students", F.lit(0)).alias("students"), "best.busy_students")


# --------------------------------------------------------------------------
# jobs

def teacher_overlap_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return teacher_overlap(t.teacher_course, t.users, t.course, t.course_meeting)


def timetable_load_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return timetable_load(t.course, t.course_meeting, t.student_course)


def extra_lesson_times_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return extra_lesson_times(t.course, t.course_meeting, t.student_course, t.teacher_course)
