"""Reports over the enrolment model: rosters, occupancy, fees, ages, teachers.

Each report is a function of DataFrames, plus a ``*_job(spark, root)`` that
reads the staged tables under ``root`` and runs it.

Conventions shared by the reports:

* An *enrolment* is a distinct ``student_course`` row: exact repeats of a row
  count once, but two rows with different values (even under one id) count
  twice.
* Lookups are left joins, because every reference is nullable and may dangle.
  Parent tables whose ids may repeat are first reduced to one row per id.
* Money is summed exactly (``cadenza.functions.money``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.dates import completed_years, month_start, strict_date
from cadenza.functions.money import as_double, money_sum, money_times
from cadenza.operators.dedup import min_non_null_per_key, smallest_per_key
from cadenza.operators.serial import assign_serial
from cadenza.operators.variants import label_variants
from cadenza.sources.tables import AcademyTables

#: Reference date of the age reports.
AGE_REFERENCE_DATE = _dt.date(2025, 7, 19)
#: Reference date of the dormant-student report.
DORMANT_AS_OF = _dt.date(2025, 12, 31)
#: The last complete month from which demand is forecast.
FORECAST_AS_OF = _dt.date(2025, 12, 31)
#: Age of majority: exactly 18 is adult.
ADULT_AGE = 18
#: Course names carry an inclusive age band such as "5-7 años".
AGE_BAND_PATTERN = r"([0-9]+)-([0-9]+) años"


# --------------------------------------------------------------------------
# building blocks

def enrolments(student_course: DataFrame) -> DataFrame:
    """Distinct enrolment rows (exact repeats once)."""
    return student_course.dropDuplicates()


def known_ids(df: DataFrame, column: str = "id", alias: str = "id") -> DataFrame:
    """Distinct non-null values of a key column."""
    return df.select(F.col(column).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def enrolled_per_course(student_course: DataFrame) -> DataFrame:
    """(course_id, enrolled): distinct enrolment rows per course id."""
    return (enrolments(student_course).where(F.col("course_id").isNotNull())
            .groupBy("course_id").agg(F.count(F.lit(1)).alias("enrolled")))


def learner_names(child: DataFrame) -> DataFrame:
    """(child_id, learner_name): smallest non-null name per child id."""
    return min_non_null_per_key(child.withColumnRenamed("id", "child_id"),
                                "child_id", "name", "learner_name")


def guardian_names(users: DataFrame) -> DataFrame:
    """(parent_id, guardian_name): smallest non-null 'name last_name' per user id."""
    full = F.when(F.col("name").isNotNull() & F.col("last_name").isNotNull(),
                  F.concat_ws(" ", "name", "last_name"))
    return min_non_null_per_key(users.withColumnRenamed("id", "parent_id"),
                                "parent_id", full, "guardian_name")


def birth_dates(child: DataFrame) -> DataFrame:
    """(child_id, birth_date): smallest valid birth date per child id."""
    return min_non_null_per_key(child.withColumnRenamed("id", "child_id"),
                                "child_id", strict_date("birth_date"), "birth_date")


def student_learner(student: DataFrame) -> DataFrame:
    """(student_id, child_id): the smallest child id per student id."""
    return min_non_null_per_key(student.withColumnRenamed("id", "student_id"),
                                "student_id", "child_id", "child_id")


def enrolment_ages(student_course: DataFrame, student: DataFrame,
                   child: DataFrame) -> DataFrame:
    """Distinct enrolments with ``age_years``: the learner's completed years on
    ``registered_at`` (learner = smallest child id of the student id; birth date
    = smallest valid one of that child id)."""
    learners = student_learner(student).join(birth_dates(child), "child_id", "left")
    e = enrolments(student_course)
    joined = e.join(learners, "student_id", "left")
    return joined.withColumn("age_years", completed_years(F.col("birth_date"),
                                                          F.col("registered_at")))


def course_bands(course: DataFrame) -> DataFrame:
    """(course_id, name, band_lo, band_hi) from the first band in the name."""
    matched = F.regexp_extract("name", AGE_BAND_PATTERN, 0) != ""
    lo = F.regexp_extract("name", AGE_BAND_PATTERN, 1).try_cast("int")
    hi = F.regexp_extract("name", AGE_BAND_PATTERN, 2).try_cast("int")
    return course.select(F.col("id").alias("course_id"), "name",
                         F.when(matched, lo).alias("band_lo"),
                         F.when(matched, hi).alias("band_hi"))


# --------------------------------------------------------------------------
# reports

def user_roles(users: DataFrame, roles: DataFrame) -> DataFrame:
    """Every users row with its role name; the password never leaves."""
    r = roles.select(F.col("id").alias("role_id"), "role")
    return (users.select("id", "name", "last_name", "phone", "email", "role_id")
            .join(r, "role_id", "left")
            .select("id", "name", "last_name", "phone", "email", "role_id", "role"))


def role_distribution(users: DataFrame, roles: DataFrame) -> DataFrame:
    """Accounts per role name, with a NULL role for missing or unknown role ids."""
    return (user_roles(users, roles).groupBy("role")
            .agg(F.count_distinct("id").alias("users"), F.count(F.lit(1)).alias("rows")))


def course_teachers(course: DataFrame, teacher_course: DataFrame,
                    users: DataFrame) -> DataFrame:
    """One row per course with its sorted distinct known teachers."""
    pairs = (teacher_course.select("course_id", "teacher_id")
             .where(F.col("course_id").isNotNull() & F.col("teacher_id").isNotNull())
             .join(known_ids(users, alias="teacher_id"), "teacher_id", "left_semi")
             .distinct())
    per_course = pairs.groupBy("course_id").agg(
        F.sort_array(F.collect_list("teacher_id")).alias("teacher_ids"))
    out = course.select(F.col("id").alias("course_id"), F.col("name").alias("course_name"))
    out = out.join(per_course, "course_id", "left")
    ids = F.coalesce("teacher_ids", F.array().cast("array<bigint>"))
    return out.select("course_id", "course_name", ids.alias("teacher_ids"),
                      F.size(ids).cast("int").alias("n_teachers"))


def course_occupancy(course: DataFrame, student_course: DataFrame) -> DataFrame:
    """Per course: enrolled, capacity, excess over capacity and exact fees."""
    counts = enrolled_per_course(student_course)
    c = course.select(F.col("id").alias("course_id"), "name", "capacity", "cost")
    joined = c.join(counts, "course_id", "left")
    enrolled = F.coalesce("enrolled", F.lit(0)).cast("long")
    return joined.select(
        "course_id", "name", "capacity", "cost", enrolled.alias("enrolled"),
        F.greatest(enrolled - F.col("capacity"), F.lit(0)).cast("long").alias("over_by"),
        as_double(money_times(enrolled, F.col("cost"))).alias("fees"))


def top_courses_by_fees(course: DataFrame, student_course: DataFrame,
                        n: int = 10) -> DataFrame:
    """The ``n`` courses with the most fees (ties by course id)."""
    top = (course_occupancy(course, student_course)
           .orderBy(F.col("fees").desc(), F.col("course_id").asc()).limit(n))
    w = Window.orderBy(F.col("fees").desc(), F.col("course_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "course_id", "name",
                      "enrolled", "capacity", "over_by", "fees")


def teacherless_courses(course: DataFrame, teacher_course: DataFrame, users: DataFrame,
                        student_course: DataFrame) -> DataFrame:
    """Courses with enrolments but no known teacher."""
    teachers = course_teachers(course, teacher_course, users).where("n_teachers = 0")
    occ = course_occupancy(course, student_course).where("enrolled > 0")
    return (occ.join(teachers.select("course_id"), "course_id", "left_semi")
            .select("course_id", "name", "enrolled"))


def teacher_load(teacher_course: DataFrame, users: DataFrame, course: DataFrame,
                 student_course: DataFrame) -> DataFrame:
    """Per known teacher: known courses taught and enrolments in them."""
    assigned = (teacher_course.select("teacher_id", "course_id")
                .where(F.col("teacher_id").isNotNull())
                .join(known_ids(users, alias="teacher_id"), "teacher_id", "left_semi"))
    teachers = assigned.select("teacher_id").distinct()
    courses = (assigned.where(F.col("course_id").isNotNull())
               .join(known_ids(course, alias="course_id"), "course_id", "left_semi")
               .distinct())
    counts = enrolled_per_course(student_course)
    per_teacher = (courses.join(counts, "course_id", "left")
                   .groupBy("teacher_id")
                   .agg(F.count(F.lit(1)).alias("courses"),
                        F.sum(F.coalesce("enrolled", F.lit(0))).alias("enrolments")))
    out = teachers.join(per_teacher, "teacher_id", "left")
    return out.select("teacher_id",
                      F.coalesce("courses", F.lit(0)).cast("long").alias("courses"),
                      F.coalesce("enrolments", F.lit(0)).cast("long").alias("enrolments"))


def learner_address_pairs(child: DataFrame, child_address: DataFrame,
                          address: DataFrame) -> DataFrame:
    """Distinct (child_id, address_id) links whose both sides exist."""
    return (child_address.select("child_id", "address_id")
            .where(F.col("child_id").isNotNull() & F.col("address_id").isNotNull())
            .join(known_ids(child, alias="child_id"), "child_id", "left_semi")
            .join(known_ids(address, alias="address_id"), "address_id", "left_semi")
            .distinct())


def learner_addresses(child: DataFrame, child_address: DataFrame,
                      address: DataFrame) -> DataFrame:
    """Each learner-address pair with the learners at that address and its city."""
    pairs = learner_address_pairs(child, child_address, address)
    counts = pairs.groupBy("address_id").agg(F.count(F.lit(1)).alias("learners_at_address"))
    cities = min_non_null_per_key(address.withColumnRenamed("id", "address_id"),
                                  "address_id", "city", "city")
    return (pairs.join(counts, "address_id").join(cities, "address_id", "left")
            .select("child_id", "address_id", "learners_at_address", "city"))


def address_occupancy_top(child: DataFrame, child_address: DataFrame,
                          address: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` addresses with the most distinct learners."""
    pairs = learner_address_pairs(child, child_address, address)
    counts = pairs.groupBy("address_id").agg(F.count(F.lit(1)).alias("learners"))
    top = counts.orderBy(F.col("learners").desc(), F.col("address_id").asc()).limit(n)
    w = Window.orderBy(F.col("learners").desc(), F.col("address_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "address_id",
                      "learners")


def student_guardians(student: DataFrame, child: DataFrame, users: DataFrame) -> DataFrame:
    """Each distinct student row with learner and guardian names and ``is_self``."""
    s = student.dropDuplicates().withColumnRenamed("id", "student_id")
    out = (s.join(learner_names(child), "child_id", "left")
           .join(guardian_names(users), "parent_id", "left"))
    is_self = F.coalesce(F.col("learner_name") == F.col("guardian_name"), F.lit(False))
    return out.select("student_id", "child_id", "learner_name", "parent_id",
                      "guardian_name", is_self.alias("is_self"), "register_date", "state")


def enrollment_roster(student_course: DataFrame, student: DataFrame, child: DataFrame,
                      users: DataFrame, course: DataFrame) -> DataFrame:
    """One row per enrolment with learner, guardian, state and course name."""
    picked = smallest_per_key(
        student.withColumnRenamed("id", "student_id").where(F.col("student_id").isNotNull()),
        "student_id", ["child_id", "parent_id", "register_date", "state"],
        ["child_id", "parent_id", "state"])
    info = (picked.join(learner_names(child), "child_id", "left")
            .join(guardian_names(users), "parent_id", "left")
            .select("student_id", "learner_name", "parent_id", "guardian_name", "state"))
    names = course.select(F.col("id").alias("course_id"),
                                            F.col("name").alias("course_name"))
    e = enrolments(student_course)
    return (e.join(info, "student_id", "left").join(names, "course_id", "left")
            .select(F.col("id").alias("enrolment_id"), "student_id", "learner_name",
                    "parent_id", "guardian_name", "state", "course_id", "course_name",
                    "modality", "language", "registered_at"))


def seat_order(course: DataFrame, student_course: DataFrame) -> DataFrame:
    """Seats 1..n per course in registration order; flags seats past capacity."""
    c = course.select(F.col("id").alias("course_id"), "capacity")
    e = (enrolments(student_course)
         .join(known_ids(course, alias="course_id"), "course_id", "left_semi"))
    seated = assign_serial(e, ["registered_at", "id", "student_id", "modality", "language"],
                           partition_by=["course_id"], serial_col="seat")
    return (seated.join(c, "course_id")
            .select("course_id", "seat", F.col("id").alias("enrolment_id"), "student_id",
                    "registered_at", (F.col("seat") > F.col("capacity")).alias("over_capacity")))


def guardian_accounts(student: DataFrame, student_course: DataFrame,
                      course: DataFrame) -> DataFrame:
    """Per guardian (NULL included): students, enrolments and exact fees."""
    guardians = student.select(F.col("id").alias("student_id"), "parent_id").distinct()
    costs = course.select(F.col("id").alias("course_id"), "cost")
    e = enrolments(student_course).select("student_id", "course_id")
    e = e.join(guardians.where(F.col("student_id").isNotNull()), "student_id", "left")
    e = e.join(costs, "course_id", "left")
    billed = e.groupBy("parent_id").agg(F.count(F.lit(1)).alias("enrolments"),
                                        money_sum("cost").alias("fees"))
    students = guardians.groupBy(F.col("parent_id").alias("_sp")).agg(
        F.count_distinct("student_id").alias("students"))
    billed = billed.withColumnRenamed("parent_id", "_bp")
    out = students.join(billed, F.col("_sp").eqNullSafe(F.col("_bp")), "full")
    return out.select(F.coalesce("_sp", "_bp").alias("parent_id"),
                      F.coalesce("students", F.lit(0)).cast("long").alias("students"),
                      F.coalesce("enrolments", F.lit(0)).cast("long").alias("enrolments"),
                      as_double(F.coalesce("fees", F.lit(0))).alias("fees"))


def learner_ages(child: DataFrame, at: _dt.date = AGE_REFERENCE_DATE) -> DataFrame:
    """Completed years of every child row at ``at`` and whether a minor."""
    bd = strict_date("birth_date")
    age = completed_years(bd, F.lit(at))
    return child.select("id", bd.alias("birth_date"), age.alias("age_years"),
                        (age < ADULT_AGE).alias("is_minor"))


def course_age_bands(course: DataFrame) -> DataFrame:
    """The inclusive age band written in each course name."""
    return course_bands(course)


def age_band_fit(student_course: DataFrame, student: DataFrame, child: DataFrame,
                 course: DataFrame) -> DataFrame:
    """Each enrolment's age at registration against its course's band."""
    bands = course_bands(course).select("course_id", "band_lo", "band_hi")
    aged = (enrolment_ages(student_course, student, child)
            .join(known_ids(course, alias="course_id"), "course_id", "left_semi")
            .join(bands, "course_id", "left"))
    # Fitting bands per distinct age: both sides are small (distinct ages and
    # distinct bands), so the range join never touches the enrolments.
    distinct_bands = (bands.where(F.col("band_lo").isNotNull())
                      .select("band_lo", "band_hi").distinct())
    ages = aged.select("age_years").where(F.col("age_years").isNotNull()).distinct()
    fitting = (ages.join(distinct_bands,
                         (F.col("age_years") >= F.col("band_lo"))
                         & (F.col("age_years") <= F.col("band_hi")))
               .groupBy("age_years")
               .agg(F.sort_array(F.collect_set(F.concat_ws("-", "band_lo", "band_hi")))
                    .alias("fitting_bands")))
    out = aged.join(fitting, "age_years", "left")
    fit = (F.when(F.col("band_lo").isNull(), "unbanded")
           .when(F.col("age_years").isNull(), "unknown")
           .when(F.col("age_years") < F.col("band_lo"), "below")
           .when(F.col("age_years") > F.col("band_hi"), "above")
           .otherwise("within"))
    return out.select(F.col("id").alias("enrolment_id"), "course_id", "age_years",
                      "band_lo", "band_hi", fit.alias("fit"),
                      F.coalesce("fitting_bands", F.array().cast("array<string>"))
                      .alias("fitting_bands"))


def age_at_enrolment_histogram(student_course: DataFrame, student: DataFrame,
                               child: DataFrame) -> DataFrame:
    """Enrolments per learner age at registration (NULL age included)."""
    aged = enrolment_ages(student_course, student, child)
    return (aged.groupBy("age_years").agg(F.count(F.lit(1)).alias("enrolments"))
            .select("age_years", "enrolments",
                    (F.col("age_years") < ADULT_AGE).alias("minors")))


def minors_without_guardian(student: DataFrame, child: DataFrame,
                            users: DataFrame) -> DataFrame:
    """Distinct registrations of minors whose guardian is NULL or unknown."""
    s = student.dropDuplicates().withColumnRenamed("id", "student_id")
    s = s.join(known_ids(users, alias="parent_id"), "parent_id", "left_anti")
    s = s.join(birth_dates(child), "child_id", "left")
    age = completed_years(F.col("birth_date"), F.col("register_date"))
    s = s.withColumn("age_years", age)
    return (s.where(F.col("age_years") < ADULT_AGE)
            .select("student_id", "child_id", "age_years", "parent_id"))


def enrollment_gaps(child: DataFrame, student: DataFrame,
                    student_course: DataFrame) -> DataFrame:
    """Learners never registered, and students with no enrolment."""
    never = (known_ids(child)
             .join(known_ids(student, "child_id"), "id", "left_anti")
             .select(F.lit("never_registered").alias("kind"), "id"))
    idle = (known_ids(student)
            .join(known_ids(student_course, "student_id"), "id", "left_anti")
            .select(F.lit("no_course").alias("kind"), "id"))
    return never.unionByName(idle)


def first_enrolment_per_student(student_course: DataFrame) -> DataFrame:
    """Each student's earliest enrolment (NULL dates last, then id, course)."""
    e = student_course.where(F.col("student_id").isNotNull())
    picked = smallest_per_key(e, "student_id", ["registered_at", "id", "course_id"],
                              ["id", "course_id", "registered_at"])
    return picked.select("student_id", F.col("id").alias("enrolment_id"), "course_id",
                         "registered_at")


def student_course_history(student_course: DataFrame) -> DataFrame:
    """Each student's courses in registration order with first and last dates."""
    e = enrolments(student_course).where(F.col("student_id").isNotNull())
    item = F.struct(F.col("registered_at").isNull().alias("a"), F.col("registered_at").alias("b"),
                    F.col("id").isNull().alias("c"), F.col("id").alias("d"),
                    F.col("course_id").isNull().alias("e"), F.col("course_id").alias("f"))
    agg = e.groupBy("student_id").agg(
        F.sort_array(F.collect_list(item)).alias("_items"),
        F.min("registered_at").alias("first_date"), F.max("registered_at").alias("last_date"),
        F.count(F.lit(1)).alias("enrolments"))
    return agg.select("student_id", F.transform("_items", lambda x: x["f"]).alias("course_ids"),
                      "first_date", "last_date", "enrolments")


def repeat_enrolments(student_course: DataFrame) -> DataFrame:
    """Student-course pairs enrolled under two or more distinct ids."""
    e = (student_course.where(F.col("student_id").isNotNull() & F.col("course_id").isNotNull())
         .select("student_id", "course_id", "id").distinct())
    agg = e.groupBy("student_id", "course_id").agg(
        F.count("id").alias("enrolments"), F.sort_array(F.collect_list("id")).alias("enrolment_ids"))
    return agg.where("enrolments >= 2")


def sibling_groups(student: DataFrame) -> DataFrame:
    """Guardians with two or more distinct registered learners."""
    pairs = (student.select("parent_id", "child_id")
             .where(F.col("parent_id").isNotNull() & F.col("child_id").isNotNull()).distinct())
    agg = pairs.groupBy("parent_id").agg(F.sort_array(F.collect_list("child_id")).alias("child_ids"),
                                         F.count(F.lit(1)).alias("n_children"))
    return agg.where("n_children >= 2")


def registration_cohorts(student: DataFrame, student_course: DataFrame) -> DataFrame:
    """Per monthly registration cohort: students enrolling within 30 and 90 days."""
    first = (student.where(F.col("id").isNotNull() & F.col("register_date").isNotNull())
             .groupBy(F.col("id").alias("student_id"))
             .agg(F.min("register_date").alias("register_date")))
    # One row per student and enrolment date bounds the work per student by the
    # number of distinct dates, however many enrolments a student has.
    dates = (student_course.select("student_id", "registered_at")
             .where(F.col("student_id").isNotNull() & F.col("registered_at").isNotNull())
             .distinct())
    lag = F.date_diff(F.col("registered_at"), F.col("register_date"))
    conv = (dates.join(first, "student_id")
            .where((lag >= 0) & (lag <= 90))
            .groupBy("student_id")
            .agg(F.min(lag).alias("days")))
    s = first.join(conv, "student_id", "left")
    agg = s.groupBy(month_start("register_date").alias("cohort")).agg(
        F.count(F.lit(1)).alias("students"),
        F.count(F.when(F.col("days") <= 30, 1)).alias("enrolled_30"),
        F.count(F.when(F.col("days") <= 90, 1)).alias("enrolled_90"))
    return agg.select("cohort", "students", "enrolled_30", "enrolled_90",
                      (F.col("enrolled_90") / F.col("students")).alias("share_90"))


def dormant_students(student: DataFrame, student_course: DataFrame,
                     as_of: _dt.date = DORMANT_AS_OF) -> DataFrame:
    """Students with no enrolment registered in the year up to ``as_of``."""
    d = F.col("registered_at")
    lo = F.date_sub(F.lit(as_of), 365)
    activity = (student_course.where(F.col("student_id").isNotNull())
                .groupBy("student_id")
                .agg(F.max(F.when(d <= F.lit(as_of), d)).alias("last_enrolment"),
                     F.max(F.when((d >= lo) & (d <= F.lit(as_of)), 1)).alias("_recent")))
    s = known_ids(student, alias="student_id").join(activity, "student_id", "left")
    return s.where(F.col("_recent").isNull()).select("student_id", "last_enrolment")


def course_revenue_by_month(student_course: DataFrame, course: DataFrame) -> DataFrame:
    """Enrolments and exact fees per course and month of registration."""
    c = course.select(F.col("id").alias("course_id"), "cost")
    e = enrolments(student_course).where(F.col("registered_at").isNotNull())
    counts = (e.groupBy("course_id", month_start("registered_at").alias("month"))
              .agg(F.count(F.lit(1)).alias("enrolments")))
    return (counts.join(c, "course_id")
            .select("course_id", "month", "enrolments",
                    as_double(money_times(F.col("enrolments"), F.col("cost"))).alias("fees")))


def monthly_enrolments_running(student_course: DataFrame) -> DataFrame:
    """Monthly enrolments (zero-filled) with running total and 3-month mean."""
    e = enrolments(student_course).where(F.col("registered_at").isNotNull())
    counts = e.groupBy(month_start("registered_at").alias("month")).agg(
        F.count(F.lit(1)).alias("enrolments"))
    span = counts.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month")))
                         .alias("month"))
    filled = months.join(counts, "month", "left").select(
        "month", F.coalesce("enrolments", F.lit(0)).cast("long").alias("enrolments"))
    # One row per calendar month: a small table, so an unpartitioned window is fine.
    run = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    last3 = Window.orderBy("month").rowsBetween(-2, 0)
    return filled.select("month", "enrolments",
                         F.sum("enrolments").over(run).cast("long").alias("running_total"),
                         (F.sum("enrolments").over(last3) / 3.0).alias("moving_avg_3"))


def _canonical_map(student_course: DataFrame, column: str) -> DataFrame:
    return label_variants(student_course, column).select(
        F.col("value").alias(column), F.col("canonical").alias(f"_{column}_canon"))


def _with_canonical(e: DataFrame, student_course: DataFrame, column: str) -> DataFrame:
    # The map is an aggregate of the whole table: counting it up front would
    # cost a scan of its own, so its size is left to adaptive execution, which
    # broadcasts it once the aggregate is materialised and measured.
    m = _canonical_map(student_course, column)
    return e.join(m, column, "left").withColumn(column, F.col(f"_{column}_canon")) \
            .drop(f"_{column}_canon")


def enrolment_cube(student_course: DataFrame, course: DataFrame) -> DataFrame:
    """Enrolments and fees over every subset of month, modality and language.

    Enrolments are first reduced to one row per (month, raw modality, raw
    language) with partial sums, so the label mapping and the cube's eightfold
    expansion work on that small table rather than on every enrolment.
    """
    costs = course.select(F.col("id").alias("course_id"), "cost")
    e = enrolments(student_course).join(costs, "course_id", "left")
    fine = e.groupBy(F.date_format("registered_at", "yyyy-MM").alias("month"),
                     "modality", "language").agg(F.count(F.lit(1)).alias("_n"),
                                                 money_sum("cost").alias("_fees"))
    fine = _with_canonical(fine, student_course, "modality")
    fine = _with_canonical(fine, student_course, "language")
    cube = fine.cube("month", "modality", "language").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("_n").cast("long").alias("enrolments"), F.sum("_fees").alias("fees"))
    return cube.select("month", "modality", "language", "grouping_id", "enrolments",
                       as_double(F.col("fees")).alias("fees"))


def fees_rollup(student_course: DataFrame, course: DataFrame) -> DataFrame:
    """Fees and enrolments per (modality, course), per modality, and overall.

    Pre-aggregated per (raw modality, course) before the label mapping and the
    rollup, as in ``enrolment_cube``.
    """
    costs = course.select(F.col("id").alias("course_id"), "cost")
    e = enrolments(student_course).join(costs, "course_id")
    fine = e.groupBy("modality", "course_id").agg(F.count(F.lit(1)).alias("_n"),
                                                  money_sum("cost").alias("_fees"))
    fine = _with_canonical(fine, student_course, "modality")
    r = fine.rollup("modality", "course_id").agg(
        F.grouping_id().alias("_g"), F.sum("_n").cast("long").alias("enrolments"),
        F.sum("_fees").alias("fees"))
    level = F.when(F.col("_g") == 0, "course").when(F.col("_g") == 1, "modality") \
             .otherwise("total")
    return r.select(level.alias("level"), "modality", "course_id", "enrolments",
                    as_double(F.col("fees")).alias("fees"))


def duplicate_learners(child: DataFrame) -> DataFrame:
    """Learners entered under two or more ids with one normalised name and birth date."""
    from cadenza.functions.text import normalise_name
    c = child.select("id", normalise_name("name").alias("name_key"),
                     strict_date("birth_date").alias("birth_date"))
    c = c.where(F.col("name_key").isNotNull() & F.col("birth_date").isNotNull()
                & F.col("id").isNotNull()).distinct()
    agg = c.groupBy("name_key", "birth_date").agg(
        F.sort_array(F.collect_list("id")).alias("child_ids"), F.count(F.lit(1)).alias("n"))
    return agg.where("n >= 2")


def users_export_masked(users: DataFrame, roles: DataFrame) -> DataFrame:
    """Distinct accounts with masked contact details and no password."""
    u = user_roles(users.dropDuplicates(), roles)
    email = F.col("email")
    last_at = F.char_length(email) - F.locate("@", F.reverse(email)) + 1
    has_at = F.locate("@", F.reverse(email)) > 0
    masked = F.when(has_at & (last_at > 1),
                    F.concat(F.substring(email, 1, 1), F.lit("***"),
                             F.expr("substring(email, char_length(email) - "
                                    "locate('@', reverse(email)) + 1)")))
    phone = F.col("phone")
    last4 = F.when(F.char_length(phone) >= 4,
                   F.concat(F.lit("***"), F.expr("substring(phone, -4)")))
    return u.select("id", "name", "last_name", "role", masked.alias("email_masked"),
                    last4.alias("phone_last4"))


def enrolment_demand_forecast(student_course: DataFrame, course: DataFrame,
                              history_months: int = 12,
                              as_of: _dt.date = FORECAST_AS_OF) -> DataFrame:
    """Enrolments per course in the month after ``as_of``, from a least-squares
    trend.

    For every known course, monthly enrolment counts over the last
    ``history_months`` months up to that of ``as_of`` (months without enrolments
    count 0) are fitted with a straight line; the forecast is the line one month
    further on, floored at zero.  Later enrolments are left out.  Months are numbered x = -(h-1)..0, so the
    sums over x are constants and only the sums of y and x*y come from the
    data: the fit is one partial-aggregating ``groupBy``.
    """
    e = (enrolments(student_course).where(F.col("registered_at").isNotNull())
         .join(known_ids(course, alias="course_id"), "course_id", "left_semi"))
    monthly = e.groupBy("course_id", month_start("registered_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n"))
    last_month = F.lit(as_of.replace(day=1))
    x = F.months_between("month", last_month).cast("double")
    recent = monthly.where((x > -history_months) & (x <= 0))
    sums = recent.groupBy("course_id").agg(
        F.sum("n").cast("double").alias("sy"),
        F.sum(x * F.col("n")).alias("sxy"),
        F.sum(F.when(x >= -2, F.col("n")).otherwise(0)).alias("last3"))
    k = float(history_months)
    xs = [-float(i) for i in range(history_months)]
    sx, sxx = sum(xs), sum(v * v for v in xs)
    out = known_ids(course, alias="course_id").join(sums, "course_id", "left")
    sy = F.coalesce("sy", F.lit(0.0))
    sxy = F.coalesce("sxy", F.lit(0.0))
    slope = (F.lit(k) * sxy - F.lit(sx) * sy) / F.lit(k * sxx - sx * sx)
    intercept = (sy - slope * F.lit(sx)) / F.lit(k)
    forecast = F.greatest(intercept + slope, F.lit(0.0))
    return out.select("course_id", F.add_months(last_month, 1).alias("month"),
                      F.round(forecast, 2).alias("forecast"),
                      F.round(slope, 4).alias("trend_per_month"),
                      F.round(F.coalesce("last3", F.lit(0)) / 3.0, 2).alias("recent_avg_3"))


# --------------------------------------------------------------------------
# jobs: (spark, root) -> DataFrame

def user_roles_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return user_roles(t.users, t.roles)


def role_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return role_distribution(t.users, t.roles)


def course_teachers_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return course_teachers(t.course, t.teacher_course, t.users)


def course_occupancy_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return course_occupancy(t.course, t.student_course)


def top_courses_by_fees_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return top_courses_by_fees(t.course, t.student_course)


def teacherless_courses_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return teacherless_courses(t.course, t.teacher_course, t.users, t.student_course)


def teacher_load_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return teacher_load(t.teacher_course, t.users, t.course, t.student_course)


def learner_addresses_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return learner_addresses(t.child, t.child_address, t.address)


def address_occupancy_top_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return address_occupancy_top(t.child, t.child_address, t.address)


def student_guardians_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return student_guardians(t.student, t.child, t.users)


def enrollment_roster_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return enrollment_roster(t.student_course, t.student, t.child, t.users, t.course)


def seat_order_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return seat_order(t.course, t.student_course)


def guardian_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return guardian_accounts(t.student, t.student_course, t.course)


def learner_ages_job(spark: SparkSession, root: str) -> DataFrame:
    return learner_ages(AcademyTables(spark, root).child)


def course_age_bands_job(spark: SparkSession, root: str) -> DataFrame:
    return course_age_bands(AcademyTables(spark, root).course)


def age_band_fit_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return age_band_fit(t.student_course, t.student, t.child, t.course)


def age_at_enrolment_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return age_at_enrolment_histogram(t.student_course, t.student, t.child)


def minors_without_guardian_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return minors_without_guardian(t.student, t.child, t.users)


def enrollment_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return enrollment_gaps(t.child, t.student, t.student_course)


def first_enrolment_per_student_job(spark: SparkSession, root: str) -> DataFrame:
    return first_enrolment_per_student(AcademyTables(spark, root).student_course)


def student_course_history_job(spark: SparkSession, root: str) -> DataFrame:
    return student_course_history(AcademyTables(spark, root).student_course)


def repeat_enrolments_job(spark: SparkSession, root: str) -> DataFrame:
    return repeat_enrolments(AcademyTables(spark, root).student_course)


def sibling_groups_job(spark: SparkSession, root: str) -> DataFrame:
    return sibling_groups(AcademyTables(spark, root).student)


def registration_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return registration_cohorts(t.student, t.student_course)


def dormant_students_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return dormant_students(t.student, t.student_course)


def course_revenue_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return course_revenue_by_month(t.student_course, t.course)


def monthly_enrolments_running_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_enrolments_running(AcademyTables(spark, root).student_course)


def enrolment_cube_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return enrolment_cube(t.student_course, t.course)


def fees_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return fees_rollup(t.student_course, t.course)


def duplicate_learners_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_learners(AcademyTables(spark, root).child)


def language_variants_job(spark: SparkSession, root: str) -> DataFrame:
    """Enrolment language spellings grouped by case and accents, with each
    group's commonest spelling."""
    return label_variants(AcademyTables(spark, root).student_course, "language")


def modality_variants_job(spark: SparkSession, root: str) -> DataFrame:
    """Enrolment modality spellings grouped by case and accents, with each
    group's commonest spelling."""
    return label_variants(AcademyTables(spark, root).student_course, "modality")


def city_variants_job(spark: SparkSession, root: str) -> DataFrame:
    """Address city spellings grouped by case and accents, with each group's
    commonest spelling."""
    return label_variants(AcademyTables(spark, root).address, "city")


def enrolment_demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return enrolment_demand_forecast(t.student_course, t.course)


def users_export_masked_job(spark: SparkSession, root: str, out: str | None = None
                            ) -> DataFrame:
    """Write the masked account export and return it."""
    from cadenza.session import work_path
    t = AcademyTables(spark, root)
    path = out or work_path(spark, "users_export_masked")
    users_export_masked(t.users, t.roles).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def guardian_monthly_fees(student: DataFrame, student_course: DataFrame,
                          course: DataFrame) -> DataFrame:
    """Per known guardian and month of registration: enrolments and exact fees.

    The billing run's input: enrolments are distinct rows with a registration
    date and a known course; a student's guardians are the distinct non-null
    parent ids of its rows (each is billed in full, as in guardian_accounts).
    """
    guardians = (student.select(F.col("id").alias("student_id"), "parent_id")
                 .where(F.col("student_id").isNotNull() & F.col("parent_id").isNotNull())
                 .distinct())
    costs = course.select(F.col("id").alias("course_id"), "cost")
    e = (enrolments(student_course).where(F.col("registered_at").isNotNull())
         .select("student_id", "course_id", month_start("registered_at").alias("month"))
         .join(costs, "course_id"))
    billed = e.join(guardians, "student_id")
    agg = billed.groupBy("parent_id", "month").agg(
        F.count(F.lit(1)).alias("enrolments"), money_sum("cost").alias("fees"))
    return agg.select("parent_id", "month", "enrolments", as_double(F.col("fees")).alias("fees"))


def guardian_monthly_fees_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return guardian_monthly_fees(t.student, t.student_course, t.course)


def enrolment_retention(student_course: DataFrame) -> DataFrame:
    """Monthly cohort retention: of the students whose first enrolment fell in a
    month, how many enrolled again ``months_since`` months later.

    Cohort = month of a student's earliest dated enrolment; a student is
    active in a month when any of their dated enrolments is registered in it.
    One row per cohort and offset with at least one active student (offset 0
    is the cohort itself): cohort, months_since, students (active), cohort_size,
    share.  Work per student is bounded by their distinct active months.
    """
    active = (student_course.where(F.col("student_id").isNotNull()
                                   & F.col("registered_at").isNotNull())
              .select("student_id", month_start("registered_at").alias("month")).distinct())
    first = active.groupBy("student_id").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = F.months_between("month", "cohort").cast("int")
    counts = (active.join(first, "student_id")
              .groupBy("cohort", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("students")))
    return (counts.join(sizes, "cohort")
            .select("cohort", "months_since", "students", "cohort_size",
                    (F.col("students") / F.col("cohort_size")).alias("share")))


def enrolment_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return enrolment_retention(AcademyTables(spark, root).student_course)
