"""Learner figures for outside study, in groups too large to tell anybody apart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.plans.enrolment import birth_dates, enrolments, known_ids
from cadenza.sources.tables import AcademyTables

#: Fewest learners that share a published combination.
LEAST_LEARNERS = 10


def learner_profiles(child: DataFrame, child_address: DataFrame, address: DataFrame, student: DataFrame,
                     student_course: DataFrame) -> DataFrame:
    """(child_id, birth_date, city, enrolments) of every learner: the earliest real
    birth date, the first of the cities they live in, and how often they enrolled."""
    homes = child_address.select("child_id", F.col("address_id").alias("id")).dropna().distinct()
    cities = address.select("id", F.lower(F.trim("city")).alias("city")).dropna()
    city = homes.join(cities, "id").groupBy("child_id").agg(F.min("city").alias("city"))
    per_student = (enrolments(student_course).groupBy("student_id").agg(F.count("*").alias("n")))
    enrolled = (student.select(F.col("id").alias("student_id"), "child_id").dropna().distinct()
                .join(per_student, "student_id").groupBy("child_id").agg(F.sum("n").alias("enrolments")))
    return (known_ids(child, alias="child_id").join(birth_dates(child), "child_id", "left")
            .join(city, "child_id", "left").join(enrolled, "child_id", "left")
            .select("child_id", "birth_date", "city", F.coalesce("enrolments", F.lit(0)).alias("enrolments")))


def learner_release(child: DataFrame, child_address: DataFrame, address: DataFrame, student: DataFrame,
                    student_course: DataFrame, least: int = LEAST_LEARNERS) -> DataFrame:
    """Learners and their enrolments by birth and city, as finely as ``least``
    learners for every published combination allow.

    Groups are made by month of birth and city.  Those too small are joined by year
    and city, what is still too small by year alone, and the rest as one; fewer
    learners than ``least`` that remain are left out.  Learners are counted by month
    and city once; every further level only adds up these counts.
    """
    born = F.date_format("birth_date", "yyyy-MM")
    counts = (learner_profiles(child, child_address, address, student, student_course)
              .groupBy(born.alias("born"), "city")
              .agg(F.count("*").alias("learners"), F.sum("enrolments").alias("enrolments")).checkpoint())
    year, nothing = F.substring("born", 1, 4), F.lit(None).cast("string")
    published = []
    for born_level, city_level in ((F.col("born"), F.col("city")), (year, F.col("city")), (year, nothing),
                                   (nothing, nothing)):
        groups = (counts.groupBy(born_level.alias("born"), city_level.alias("city"))
                  .agg(F.sum("learners").alias("learners"), F.sum("enrolments").alias("enrolments")).checkpoint())
        published.append(groups.where(F.col("learners") >= least))
        counts = groups.where(F.col("learners") < least)
    # Unknown births or cities may be published at several levels.
    return (reduce(DataFrame.unionByName, published).groupBy("born", "city")
            .agg(F.sum("learners").alias("learners"), F.sum("enrolments").alias("enrolments")))


def learner_release_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return learner_release(t.child, t.child_address, t.address, t.student, t.student_course)
