"""Integrity reports over the staged academy tables.

Each report applies some of the schema's rules (``cadenza.operators.integrity``)
to every table that declares them.  Reports never copy an offending value: a
violation names its table, rule, column and source row only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import integrity as rules
from cadenza.sources.tables import AcademyTables
from cadenza.specs import ACADEMY, STUDENT_COURSE, row_key
from cadenza.session import work_path

#: A stored password counts as hashed when it is a bcrypt string: '$2' and one
#: of a, b, y, then '$', a two-digit cost, '$', and 53 characters of ./A-Za-z0-9.
BCRYPT_PATTERN = r"^\$2[aby]\$[0-9]{2}\$[./A-Za-z0-9]{53}\z"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _input_parents(t: AcademyTables) -> dict[str, DataFrame]:
    """Every parent table's input ids (any input row counts as a parent)."""
    return {name: t[name].select("id") for name, spec in ACADEMY.items() if spec.key}


def _check_all(t: AcademyTables, wanted: tuple[str, ...], tables=None) -> DataFrame:
    parents = _input_parents(t) if "missing_parent" in wanted else None
    frames = [rules.check(t[name], ACADEMY[name], wanted, parents)
              for name in (tables or ACADEMY)]
    return _union(frames)


def required_violations(t: AcademyTables) -> DataFrame:
    """NULLs in required columns: one row per row and column."""
    return _check_all(t, ("not_null",))


def length_violations(t: AcademyTables) -> DataFrame:
    """Text over its character limit once trailing spaces are removed."""
    return _check_all(t, ("too_long",),
                      [n for n, s in ACADEMY.items() if s.limits])


def primary_key_violations(t: AcademyTables, existing: dict[str, DataFrame] | None = None
                           ) -> DataFrame:
    """NULL ids and ids shared by several rows (or with ``existing`` stored ids);
    every row of a repeated group is reported."""
    frames = []
    for name, spec in ACADEMY.items():
        if not spec.key:
            continue
        stored = (existing or {}).get(name)
        frames.append(rules.check(t[name], spec, ("null_key", "duplicate_key"),
                                  existing=stored))
    return _union(frames)


def unique_violations(t: AcademyTables) -> DataFrame:
    """Rows whose declared-unique value occurs in another row (exact compare)."""
    return _check_all(t, ("duplicate_unique",), [n for n, s in ACADEMY.items() if s.unique])


def foreign_key_violations(t: AcademyTables) -> DataFrame:
    """Non-null references naming no parent row."""
    return _check_all(t, ("missing_parent",),
                      [n for n, s in ACADEMY.items() if s.references])


def type_violations(t: AcademyTables) -> DataFrame:
    """Non-null raw values that do not convert to their declared type."""
    v = _check_all(t, ("bad_type",), [n for n, s in ACADEMY.items() if s.staged_text])
    return v.select("table_name", "column_name", "rule", "row_key")


def integrity_summary(t: AcademyTables) -> DataFrame:
    """Violations and violating rows per table and rule."""
    parents = _input_parents(t)
    return _union([rules.summary(rules.annotate(t[name], spec, parents), spec)
                   for name, spec in ACADEMY.items()])


def enrolment_rules(student_course: DataFrame, student: DataFrame,
                    course: DataFrame) -> DataFrame:
    """Every enrolment row with ``rules`` (sorted names of the rules it breaks)."""
    wanted = ("not_null", "too_long", "null_key", "duplicate_key", "missing_parent")
    parents = {"student": student.select("id"), "course": course.select("id")}
    return rules.with_rules(rules.annotate(student_course, STUDENT_COURSE, parents,
                                           rules=wanted))


def validate_enrolments(student_course: DataFrame, student: DataFrame, course: DataFrame,
                        accepted_path: str, quarantine_path: str) -> DataFrame:
    """Write accepted rows to ``accepted_path`` and rejected rows with their rules
    to ``quarantine_path``; return (id, accepted, rules) for every input row."""
    checked = enrolment_rules(student_course, student, course).checkpoint(eager=True)
    ok = F.size("rules") == 0
    checked.where(ok).drop("rules").write.mode("errorifexists").parquet(accepted_path)
    checked.where(~ok).write.mode("errorifexists").parquet(quarantine_path)
    spark = student_course.sparkSession
    accepted = spark.read.parquet(accepted_path).select(
        "id", F.lit(True).alias("accepted"), F.array().cast("array<string>").alias("rules"))
    rejected = spark.read.parquet(quarantine_path).select(
        "id", F.lit(False).alias("accepted"), "rules")
    return accepted.unionByName(rejected)


def duplicate_rows(t: AcademyTables) -> DataFrame:
    """Whole rows arriving more than once, per table, with their number of copies."""
    frames = []
    for name, spec in ACADEMY.items():
        df = t[name]
        counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        frames.append(counts.where("copies > 1").select(
            F.lit(name).alias("table_name"), row_key(spec).alias("row_key"), "copies"))
    return _union(frames)


def email_case_collisions(users: DataFrame) -> DataFrame:
    """Emails that differ only in case or surrounding white space."""
    folded = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    u = (users.where(F.col("email").isNotNull())
         .select(folded.alias("email_folded"), "email", "id").distinct())
    agg = u.groupBy("email_folded").agg(
        F.sort_array(F.collect_set("email")).alias("spellings"),
        F.sort_array(F.collect_set("id")).alias("user_ids"))
    return agg.where(F.size("spellings") >= 2)


def plaintext_password_audit(users: DataFrame) -> DataFrame:
    """Counts of hashed, plain-text and missing passwords; no value leaves."""
    pw = F.col("password")
    hashed = pw.rlike(BCRYPT_PATTERN)
    plain = pw.isNotNull() & ~hashed
    return users.agg(
        F.count(F.lit(1)).alias("user_rows"),
        F.count(F.when(hashed, 1)).alias("hashed"),
        F.count(F.when(plain, 1)).alias("plain"),
        F.count(F.when(pw.isNull(), 1)).alias("missing"),
        F.count_distinct(F.when(plain, F.col("id"))).alias("distinct_users_plain"))


# --------------------------------------------------------------------------
# jobs

def required_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return required_violations(AcademyTables(spark, root))


def length_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return length_violations(AcademyTables(spark, root))


def primary_key_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return primary_key_violations(AcademyTables(spark, root))


def unique_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return unique_violations(AcademyTables(spark, root))


def foreign_key_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return foreign_key_violations(AcademyTables(spark, root))


def type_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return type_violations(AcademyTables(spark, root))


def integrity_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return integrity_summary(AcademyTables(spark, root))


def validate_enrolments_job(spark: SparkSession, root: str,
                            out: str | None = None) -> DataFrame:
    t = AcademyTables(spark, root)
    base = out or work_path(spark, "validate_enrolments")
    return validate_enrolments(t.student_course, t.student, t.course,
                               f"{base}/student_course", f"{base}/quarantine")


def duplicate_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_rows(AcademyTables(spark, root))


def email_case_collisions_job(spark: SparkSession, root: str) -> DataFrame:
    return email_case_collisions(AcademyTables(spark, root).users)


def plaintext_password_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return plaintext_password_audit(AcademyTables(spark, root).users)
