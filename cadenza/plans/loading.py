"""Loading: declared types, defaults, serial ids, batch appends and the full load.

The store the academy's schema describes coerces values on insert, fills
omitted columns with their defaults, numbers rows with serial ids, and rejects
a whole statement when one row breaks a rule.  These jobs do the same to
DataFrames and Parquet tables:

* ``conform_child_dates``, ``trim_to_limits``, ``apply_defaults``: per-row
  coercions, pure column expressions;
* ``assign_enrolment_ids``, ``number_teacher_assignments``: consecutive ids in a
  total order, independent of partitioning (``cadenza.operators.serial``);
* ``append_batch``: validate a batch against stored rows, then append it in one
  write job or not at all;
* ``load_academy``: validate and load the nine tables parents first, with a
  quarantine, a completion marker and a safe rerun;
* ``load_user_batches``: accounts role by role, each batch checked against those
  stored before it;
* ``load_text_files``: typed tables from text files, with a report of every value
  that does not convert;
* ``incremental_enrolment_load``: monthly batches with continuing serials,
  resumable after a failure.

Every batch is materialised (checkpointed) before it is validated, so the rows
written are exactly the rows checked even if the source changes meanwhile.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.dates import strict_date
from cadenza.functions.text import cut_to_limit, parse_text
from cadenza.operators import integrity as rules
from cadenza.operators.serial import assign_serial
from cadenza.session import work_path
from cadenza.sources import fs
from cadenza.sources.tables import AcademyTables, read_text_table
from cadenza.specs import ACADEMY, ADDRESS, LOAD_ORDER, STUDENT_COURSE, USERS, TableSpec

#: Load date used for omitted defaults by the enrolment load.
DEFAULT_LOAD_DATE = _dt.date(2025, 7, 19)
#: Order in which enrolments receive serial ids.
ENROLMENT_ORDER = ["registered_at", "student_id", "course_id", "id", "modality", "language"]
COMPLETION_MARKER = "_load_complete"
#: Roles whose accounts load together, in this order; all others follow.
USER_BATCHES = (("admin", "sup"), ("maestro",), ("padre",), ("estudiante",))


# --------------------------------------------------------------------------
# per-row coercions

def conform_child_dates(child: DataFrame) -> DataFrame:
    """Every child row with its raw text date, the parsed date and validity."""
    bd = strict_date("birth_date")
    valid = F.when(F.col("birth_date").isNotNull(), bd.isNotNull())
    return child.select("id", "name", F.col("birth_date").alias("birth_date_text"),
                        bd.alias("birth_date"), valid.alias("valid"))


def trim_to_limits(df: DataFrame, spec: TableSpec = ADDRESS) -> DataFrame:
    """Cut text that fits its limit once trailing spaces go down to the limit."""
    return df.select(*[cut_to_limit(c, spec.limits[c]).alias(c) if c in spec.limits
                       else F.col(c) for c in spec.column_names])


def conform_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Declared types (text dates parsed strictly) and text cut to limits."""
    cols = []
    for c, t in spec.columns:
        col = F.col(c)
        if c in spec.staged_text:
            col = parse_text(col, t)
        if c in spec.limits:
            col = cut_to_limit(col, spec.limits[c])
        cols.append(col.cast(t).alias(c))
    return df.select(*cols)


def conform_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns present in ``df`` by name, coerced to their
    declared types (omitted columns are left to ``apply_defaults``).  A
    non-null value that does not convert becomes NULL here; the ``bad_type`` rule
    reports those of columns staged as text."""
    cols = []
    for c, t in spec.columns:
        if c not in df.columns:
            continue
        col = parse_text(c, t) if c in spec.staged_text else F.col(c).try_cast(t)
        cols.append(col.alias(c))
    return df.select(*cols)


def append_rows(df: DataFrame, spec: TableSpec, path: str,
                parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Append a batch to ``path`` only when every row passes every rule;
    raises with the per-rule counts otherwise, leaving ``path`` unchanged."""
    result = append_batch(df, spec, path, parents or {}, rules.ALL_RULES).first()
    if result.status != "appended":
        raise ValueError(f"batch rejected: {result.violating_rows} of "
                         f"{result.rows_in_batch} rows break a rule")
    return df.sparkSession.read.parquet(path)


def apply_defaults(df: DataFrame, spec: TableSpec, as_of: _dt.date) -> DataFrame:
    """Add omitted columns: the load date where declared, else NULL.

    A column present in the source is kept as it is, NULLs included: an
    explicit NULL is never replaced by the default.
    """
    cols = []
    for c, t in spec.columns:
        if c in df.columns:
            cols.append(F.col(c))
        elif spec.defaults.get(c) == "load_date":
            cols.append(F.lit(as_of).cast(t).alias(c))
        else:
            cols.append(F.lit(None).cast(t).alias(c))
    return df.select(*cols)


def enrolment_date_defaults(source: DataFrame, as_of: _dt.date = DEFAULT_LOAD_DATE
                            ) -> DataFrame:
    """Enrolments from a source that may lack registered_at, default filled."""
    return apply_defaults(source, STUDENT_COURSE, as_of)


# --------------------------------------------------------------------------
# serial ids

def assign_enrolment_ids(student_course: DataFrame, start: int = 1) -> DataFrame:
    """Serial ids start.. over every enrolment row in ``ENROLMENT_ORDER``."""
    out = assign_serial(student_course, ENROLMENT_ORDER, start=start)
    return out.select("serial", "id", "student_id", "course_id", "registered_at")


def number_teacher_assignments(teacher_course: DataFrame) -> DataFrame:
    """Distinct non-null (teacher, course) pairs numbered 1..k by teacher, course."""
    pairs = (teacher_course.select("teacher_id", "course_id")
             .where(F.col("teacher_id").isNotNull() & F.col("course_id").isNotNull())
             .distinct())
    out = assign_serial(pairs, ["teacher_id", "course_id"], serial_col="assignment_id")
    return out.select("assignment_id", "teacher_id", "course_id")


# --------------------------------------------------------------------------
# all-or-nothing batch append

ENROLMENT_BATCH_RULES = ("not_null", "too_long", "null_key", "duplicate_key",
                         "missing_parent")


def append_batch(batch: DataFrame, spec: TableSpec, target: str,
                 parents: dict[str, DataFrame],
                 batch_rules: tuple[str, ...] = ENROLMENT_BATCH_RULES) -> DataFrame:
    """Append ``batch`` to the Parquet table ``target`` only if no row breaks a rule.

    Keys and unique columns are checked against the batch and the rows already
    stored.  The batch is materialised first, then validated, then written by
    one job, so a failed validation leaves the target untouched.  Returns one row: status,
    rows_in_batch, violating_rows, rows_written, rows_in_target.
    """
    spark = batch.sparkSession
    stored = spark.read.parquet(target) if not fs.is_empty(spark, target) else None
    frozen = batch.checkpoint(eager=True)
    checked = rules.with_rules(rules.annotate(frozen, spec, parents, stored, batch_rules))
    counts = checked.agg(F.count(F.lit(1)).alias("n"),
                         F.count(F.when(F.size("rules") > 0, 1)).alias("bad")).first()
    n, bad = int(counts["n"]), int(counts["bad"])
    if bad == 0 and n > 0:
        frozen.select(*spec.column_names).write.mode("append").parquet(target)
    written = n if bad == 0 else 0
    in_target = spark.read.parquet(target).count() if not fs.is_empty(spark, target) else 0
    return spark.createDataFrame(
        [("rejected" if bad else "appended", n, bad, written, in_target)],
        "status string, rows_in_batch bigint, violating_rows bigint, "
        "rows_written bigint, rows_in_target bigint")


# --------------------------------------------------------------------------
# full load

def load_levels(specs: dict[str, TableSpec] = ACADEMY) -> list[list[str]]:
    """The tables in load order (``specs`` lists parents before children),
    grouped so that each group's parents all belong to earlier groups."""
    levels: list[list[str]] = []
    placed: dict[str, int] = {}
    for name, spec in specs.items():
        level = max((placed[r.parent] + 1 for r in spec.references if r.parent in placed),
                    default=0)
        placed[name] = level
        while len(levels) <= level:
            levels.append([])
        levels[level].append(name)
    return levels


SUMMARY_SCHEMA = ("table_name string, rows_read bigint, rows_accepted bigint, "
                  "rows_rejected bigint")


def checked_rows(rows: DataFrame, spec: TableSpec, parents: dict[str, DataFrame],
                 stored: DataFrame | None = None) -> DataFrame:
    """The rows with the rules they break, saved; secret columns are left out, so
    that they are only ever written to the table itself."""
    return rules.with_rules(rules.annotate(rows, spec, parents, stored)).drop(*spec.secret).checkpoint(eager=True)


def accepted_rows(rows: DataFrame, checked: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows that break no rule, with their secret columns.  The keys of accepted
    rows are unique, so they find these again."""
    accepted = checked.where(F.size("rules") == 0)
    if not spec.secret:
        return accepted.drop("rules")
    return rows.join(accepted.select(spec.key), spec.key, "left_semi")


def load_dataset(tables, specs: dict[str, TableSpec], target: str) -> DataFrame:
    """Validate and load related tables into ``target``; returns a count per table.

    ``tables`` maps each name of ``specs`` (listed parents first) to its staged
    DataFrame.  Parents load first, and a reference must name an *accepted*
    parent row.  Accepted rows are written with declared types to
    ``target/<table>``; rejected rows, with their sorted rule names and
    without secret columns (passwords), to ``target/_quarantine/<table>``.
    The per-table summary and then the completion marker are written last.
    A completed target is not touched again (its summary is returned); a
    non-empty target without a marker is refused, since it holds an
    interrupted or foreign load.
    """
    first = tables[next(iter(specs))]
    spark = first.sparkSession
    marker = f"{target}/{COMPLETION_MARKER}"
    if fs.exists(spark, marker):
        return spark.read.parquet(f"{target}/_summary")
    if not fs.is_empty(spark, target):
        raise RuntimeError(f"refusing to load into non-empty target without a "
                           f"completion marker: {target}")
    accepted_ids: dict[str, DataFrame] = {}
    counts: dict[str, tuple] = {}

    def load_one(name: str) -> tuple:
        spec = specs[name]
        parents = {p: accepted_ids[p] for p in (r.parent for r in spec.references)
                   if p in accepted_ids}
        checked = checked_rows(tables[name], spec, parents)
        ok = F.size("rules") == 0
        conform_types(accepted_rows(tables[name], checked, spec), spec).write.mode("errorifexists") \
            .parquet(f"{target}/{name}")
        checked.where(~ok).write.mode("errorifexists").parquet(f"{target}/_quarantine/{name}")
        c = checked.agg(F.count(F.lit(1)).alias("read"),
                        F.count(F.when(~ok, 1)).alias("rejected")).first()
        read, rejected = int(c["read"]), int(c["rejected"])
        return name, read, read - rejected, rejected

    # Tables whose parents are all loaded run together as concurrent Spark
    # jobs; each level waits for the one before it.
    with ThreadPoolExecutor(max_workers=4) as pool:
        for level in load_levels(specs):
            for row in pool.map(load_one, level):
                counts[row[0]] = row
                key = specs[row[0]].key
                if key:
                    accepted_ids[row[0]] = spark.read.parquet(f"{target}/{row[0]}").select(key)
    summary = [counts[name] for name in specs]
    spark.createDataFrame(summary, SUMMARY_SCHEMA).coalesce(1).write \
        .mode("errorifexists").parquet(f"{target}/_summary")
    spark.createDataFrame([(_dt.datetime.now(_dt.timezone.utc).isoformat(),)],
                          "completed_at string").write.parquet(marker)
    return spark.read.parquet(f"{target}/_summary")


def load_academy(t: AcademyTables, target: str) -> DataFrame:
    """Initial load of the nine academy tables (see ``load_dataset``)."""
    return load_dataset({name: t[name] for name in LOAD_ORDER},
                        {name: ACADEMY[name] for name in LOAD_ORDER}, target)


# --------------------------------------------------------------------------
# user accounts in batches

def load_user_batches(users: DataFrame, roles: DataFrame, target: str,
                      batches: tuple[tuple[str, ...], ...] = USER_BATCHES) -> DataFrame:
    """Load user accounts role by role, each batch checked against those before it.

    Batch n holds the accounts whose role is in the n-th group of ``batches``; a
    last one holds all others, those without a known role included.  An account is
    stored only if it breaks no rule; its id and email must be new both in its batch
    and among the accounts stored so far.  So stored ids and emails are unique, and
    a rejected row never blocks a later one.

    Accepted rows go to ``target/accounts``, the others with their rules, but without
    passwords, to ``target/quarantine``.  Returns (batch, id, accepted, rules), one
    row per row of ``users``.
    """
    spark = users.sparkSession
    named = F.create_map(*(x for n, group in enumerate(batches, 1) for role in group for x in (F.lit(role), F.lit(n))))
    of_role = roles.select(F.col("id").alias("role_id"), F.element_at(named, F.col("role")).alias("batch"))
    numbered = users.join(of_role.dropna().dropDuplicates(["role_id"]), "role_id", "left").withColumn(
        "batch", F.coalesce("batch", F.lit(len(batches) + 1)))
    folders: list[str] = []
    for n in range(1, len(batches) + 2):
        rows = numbered.where(F.col("batch") == n).select(*USERS.column_names)
        stored = spark.read.parquet(*folders) if folders else None
        checked = checked_rows(rows, USERS, {"roles": roles.select("id")}, stored)
        folders.append(f"{target}/accounts/batch={n}")
        accepted_rows(rows, checked, USERS).write.mode("errorifexists").parquet(folders[-1])
        checked.where(F.size("rules") > 0).write.mode("errorifexists").parquet(f"{target}/quarantine/batch={n}")
    accounts = spark.read.parquet(f"{target}/accounts").withColumn("rules", F.array().cast("array<string>"))
    rejected = spark.read.parquet(f"{target}/quarantine")
    columns = ["batch", "id", (F.size("rules") == 0).alias("accepted"), "rules"]
    return accounts.select(*columns).unionByName(rejected.select(*columns))


# --------------------------------------------------------------------------
# text files

def load_text_files(spark: SparkSession, source: str, target: str,
                    specs: dict[str, TableSpec]) -> DataFrame:
    """Load tables that arrive as text files (``source/<table>``, see
    ``read_text_table``) into typed tables.

    A row whose values all convert to their declared types is written to
    ``target/<table>``; any other goes to ``target/_quarantine/<table>`` as text,
    with the rules it breaks.  Returns one row per value that does not convert:
    (table_name, column_name, rule, row_key).  No value is stored as null for want
    of a type, and none is copied into the report.
    """
    found = []
    for name, spec in specs.items():
        text = spec.all_text()
        checked = rules.annotate(read_text_table(spark, f"{source}/{name}", spec), text,
                                 rules=("bad_type",)).checkpoint(eager=True)
        rows = rules.with_rules(checked)
        ok = F.size("rules") == 0
        rows.where(ok).select(*(parse_text(c, t).alias(c) for c, t in spec.columns)) \
            .write.mode("errorifexists").parquet(f"{target}/{name}")
        rows.where(~ok).drop(*spec.secret).write.mode("errorifexists").parquet(f"{target}/_quarantine/{name}")
        found.append(rules.violation_rows(checked, text))
    return reduce(DataFrame.unionByName, found).select("table_name", "column_name", "rule", "row_key")


# --------------------------------------------------------------------------
# incremental monthly load

def incremental_enrolment_load(student_course: DataFrame, target: str,
                               max_batches: int | None = None) -> DataFrame:
    """Load the enrolments that ``target`` does not hold yet, in monthly batches
    (NULL dates last), continuing its serials.

    Every run compares the source with the rows loaded so far, repeats counted,
    so new months and rows that arrive late for a loaded month both become
    further batches.  Rows get serials in ``ENROLMENT_ORDER``, which starts with
    the registration date and so is also the order of the batches: one
    distributed pass numbers and stages them all, partitioned by month.

    Each batch is committed by one write job into a fresh folder, after which a
    small record (batch, rows, last serial, folder) is written to
    ``target/_state``.  Only recorded folders make up the result: a batch
    written but not recorded (a crash between the two writes) is loaded again
    by the next run, and nothing is ever overwritten or deleted.
    ``max_batches`` stops early, as an interrupted run would.
    """
    spark = student_course.sparkSession
    records = [json.loads(text) for text in fs.read_texts(spark, f"{target}/_state")]
    folders = [r["path"] for r in records]
    last = max((int(r["last_serial"]) for r in records), default=0)

    new = student_course.select(*ENROLMENT_ORDER)
    if folders:
        new = new.exceptAll(spark.read.parquet(*folders).select(*ENROLMENT_ORDER))
    stage = f"{target}/staged/attempt-{uuid.uuid4().hex[:12]}"
    numbered = (assign_serial(new, ENROLMENT_ORDER, start=last + 1)
                .withColumn("batch", F.trunc("registered_at", "month")))
    numbered.write.mode("errorifexists").partitionBy("batch").parquet(stage)
    staged = spark.read.schema(numbered.schema).parquet(stage)
    # One row per batch month: a small table.
    plan = staged.groupBy("batch").agg(F.count(F.lit(1)).alias("rows"),
                                       F.min("serial").alias("first"),
                                       F.max("serial").alias("last")).collect()
    for p in sorted(plan, key=lambda r: r["first"])[:max_batches]:
        b = p["batch"]
        label = "none" if b is None else b.isoformat()
        folder = f"{target}/data/month-{label}/attempt-{uuid.uuid4().hex[:12]}"
        (staged.where(F.col("batch").eqNullSafe(F.lit(b).cast("date")))
         .write.mode("errorifexists").parquet(folder))
        record = {"batch": None if b is None else label, "rows": int(p["rows"]),
                  "last_serial": int(p["last"]), "path": folder}
        fs.write_text(spark, f"{target}/_state/month-{label}-from-{p['first']}.json",
                      json.dumps(record))
        folders.append(folder)
    if not folders:
        return spark.createDataFrame([], "batch date, serial bigint, id bigint")
    return spark.read.parquet(*folders).select("batch", "serial", "id")


# --------------------------------------------------------------------------
# jobs

def conform_child_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return conform_child_dates(AcademyTables(spark, root).child)


def trim_to_limits_job(spark: SparkSession, root: str) -> DataFrame:
    return trim_to_limits(AcademyTables(spark, root).address)


def enrolment_date_defaults_job(spark: SparkSession, root: str) -> DataFrame:
    source = AcademyTables(spark, root).student_course.drop("registered_at")
    return enrolment_date_defaults(source)


def assign_enrolment_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return assign_enrolment_ids(AcademyTables(spark, root).student_course)


def number_teacher_assignments_job(spark: SparkSession, root: str) -> DataFrame:
    return number_teacher_assignments(AcademyTables(spark, root).teacher_course)


def append_enrolment_batch_job(spark: SparkSession, root: str,
                               target: str | None = None) -> DataFrame:
    """Append the whole enrolment table as one all-or-nothing batch to a
    stored enrolment table, checked against students, courses and stored ids."""
    t = AcademyTables(spark, root)
    target = target or work_path(spark, "append_enrolment_batch")
    parents = {"student": t.student.select("id"), "course": t.course.select("id")}
    return append_batch(t.student_course, STUDENT_COURSE, target, parents)


def load_academy_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return load_academy(AcademyTables(spark, root),
                        target or work_path(spark, "load_academy"))


def incremental_enrolment_load_job(spark: SparkSession, root: str,
                                   target: str | None = None) -> DataFrame:
    return incremental_enrolment_load(AcademyTables(spark, root).student_course,
                                      target or work_path(spark, "incremental_enrolment_load"))


def load_user_batches_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    t = AcademyTables(spark, root)
    return load_user_batches(t.users, t.roles, target or work_path(spark, "load_user_batches"))
