"""One record per learner: merging those entered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.dates import strict_date
from cadenza.functions.text import normalise_name
from cadenza.operators.components import connected_components, links_through
from cadenza.plans.enrolment import known_ids
from cadenza.session import work_path
from cadenza.sources.tables import AcademyTables


def same_learners(child: DataFrame) -> DataFrame:
    """(child_id, kept_id) for every learner id: the smallest id of those that are
    one learner.

    Two ids are one learner when rows of theirs have the same name (white space and
    case aside) and the same birth date, directly or through further ids.  Rows
    without a name or a real birth date match nothing.
    """
    person = F.when(F.col("name").isNotNull() & strict_date("birth_date").isNotNull(),
                    F.struct("birth_date", normalise_name("name").alias("name")))
    links = links_through(child.select("id", person.alias("person")), "person", "id")
    found = connected_components(links, known_ids(child))
    return found.select(F.col("node").alias("child_id"), F.col("component").alias("kept_id"))


def _with_kept_id(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with their child_id replaced by the id that is kept."""
    return (rows.join(merged, "child_id", "left")
            .withColumn("child_id", F.coalesce("kept_id", "child_id")).select(*rows.columns))


def merge_learners(child: DataFrame, student: DataFrame, child_address: DataFrame, target: str) -> DataFrame:
    """Keep one id for each learner and move what refers to the others.

    Writes three tables to ``target``: ``child`` without the rows of merged ids, and
    ``student`` and ``child_address`` naming kept ids only.  References to unknown
    learners stay as they are.

    Returns one row per learner: the kept ``child_id``, its other ids, and the ids
    of its registrations and addresses, each sorted and without repeats.
    """
    spark = child.sparkSession
    ids = same_learners(child).checkpoint()
    merged = ids.where("child_id <> kept_id").checkpoint()
    (child.join(merged, child["id"] == merged["child_id"], "left_anti")
     .write.mode("errorifexists").parquet(f"{target}/child"))
    for name, rows in (("student", student), ("child_address", child_address)):
        _with_kept_id(rows, merged).write.mode("errorifexists").parquet(f"{target}/{name}")

    def listed(rows: DataFrame, column: str, name: str) -> DataFrame:
        return (rows.select("child_id", column).dropna().distinct().groupBy("child_id")
                .agg(F.sort_array(F.collect_list(column)).alias(name)))
    parts = [
        listed(merged.select(F.col("kept_id").alias("child_id"), F.col("child_id").alias("id")), "id", "merged_ids"),
        listed(spark.read.parquet(f"{target}/student"), "id", "student_ids"),
        listed(spark.read.parquet(f"{target}/child_address"), "address_id", "address_ids")]
    out = ids.where("child_id = kept_id").select("child_id")
    for part in parts:
        out = out.join(part, "child_id", "left")
    none = F.array().cast("array<bigint>")
    return out.select("child_id", *(F.coalesce(c, none).alias(c) for c in out.columns[1:]))


def merge_learners_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    t = AcademyTables(spark, root)
    return merge_learners(t.child, t.student, t.child_address, target or work_path(spark, "merge_learners"))
