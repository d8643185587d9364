"""How likely students are to enrol again soon, from when they enrolled before."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.plans.enrolment import enrolments
from cadenza.sources.tables import AcademyTables

#: The day on which the likelihood is asked for, and the days it looks ahead.
AS_OF = _dt.date(2025, 7, 19)
HORIZON = 90
#: Enrolments of so many last days count on their own.
RECENT_DAYS = (30, 90, 180)


def enrolment_habits(enrolled: DataFrame, at: _dt.date) -> DataFrame:
    """(student_id, features): what a student's enrolments up to ``at`` tell: days
    since the last and the first one, their number, the usual days between them,
    how many are recent, and how long the pause is by the student's own measure."""
    day = F.lit(at)
    recent = [F.count(F.when(F.col("registered_at") > F.date_sub(day, n), 1)).alias(f"last_{n}") for n in RECENT_DAYS]
    habits = enrolled.where(F.col("registered_at") <= day).groupBy("student_id").agg(
        F.count("*").alias("n"), F.date_diff(day, F.max("registered_at")).alias("pause"),
        F.date_diff(day, F.min("registered_at")).alias("since"), *recent)
    # Half a month on top, so that one or two enrolments give a gap as well.
    habits = habits.withColumn("gap", (F.col("since") - F.col("pause") + 15) / F.col("n")).withColumn(
        "relative_pause", F.col("pause") / F.col("gap"))
    names = ["pause", "since", "n", "gap", "relative_pause", *(f"last_{n}" for n in RECENT_DAYS)]
    scaled = habits.select("student_id", *(F.log1p(c).alias(c) for c in names))
    return VectorAssembler(inputCols=names, outputCol="features").transform(scaled).select("student_id", "features")


def reenrolment_likelihood(student_course: DataFrame, as_of: _dt.date = AS_OF,
                           horizon: int = HORIZON) -> DataFrame:
    """For every student enrolled by ``as_of``: the likelihood of another enrolment
    in the ``horizon`` days after it.

    A logistic regression learns from the students as they were ``horizon`` days
    before ``as_of``, and from who enrolled again since.  Later rows are not read, so
    they change no likelihood.  Where there is nothing to learn from yet, each
    student gets the same 0.5.
    """
    known = (enrolments(student_course).select("student_id", "registered_at").dropna()
             .where(F.col("registered_at") <= F.lit(as_of)).checkpoint())
    before = as_of - _dt.timedelta(days=horizon)
    again = known.where(F.col("registered_at") > F.lit(before)).select("student_id", F.lit(1.0).alias("again")).distinct()
    past = (enrolment_habits(known, before).join(again, "student_id", "left")
            .select("features", F.coalesce("again", F.lit(0.0)).alias("again")).checkpoint())
    now = enrolment_habits(known, as_of)
    if past.isEmpty():
        return now.select("student_id", F.lit(0.5).alias("likelihood"))
    model = LogisticRegression(labelCol="again", regParam=1e-4, maxIter=100).fit(past)
    # A single outcome so far leaves one class, whose likelihood is then certain.
    chance = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return model.transform(now).select("student_id", chance.alias("likelihood"))


def reenrolment_likelihood_job(spark: SparkSession, root: str) -> DataFrame:
    return reenrolment_likelihood(AcademyTables(spark, root).student_course)
