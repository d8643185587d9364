"""Integrity rules of the academy schema, checked as distributed DataFrame jobs.

Every rule is evaluated per row as a flag column; rules that need other rows
(repeated keys, repeated unique values, references) get their flag from a join
with a per-key aggregate, never from collecting groups.  A row's violations are
an array of ``(rule, column)`` structs, from which the reports are projections:

* ``violation_rows``: one row per violation (table_name, rule, column_name,
  row_key); ``row_key`` names the source row, never the offending value;
* ``with_rules``: the row itself plus the sorted distinct rule names it breaks;
* ``summary``: violations and violating rows per table and rule.

Rule names: ``not_null``, ``too_long``, ``bad_type``, ``null_key``,
``duplicate_key``, ``duplicate_unique``, ``missing_parent``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import over_limit, parse_text
from cadenza.specs import TableSpec, row_key

ALL_RULES = ("not_null", "too_long", "bad_type", "null_key", "duplicate_key",
             "duplicate_unique", "missing_parent")

_V = "_violations"
#: Parents that stay small enough to be sent to every task, which Spark decides by their size.
CATALOGUES = ("roles", "course")


def _entry(cond: Column, rule: str, column: str) -> Column:
    return F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))


def _repeated_flag(df: DataFrame, column: str, flag: str,
                   existing: DataFrame | None = None) -> DataFrame:
    """Add boolean ``flag``: the non-null value of ``column`` occurs in another
    row of ``df`` or in ``existing`` (a one-column frame of stored values)."""
    counts = (df.select(F.col(column).alias("_k")).where(F.col("_k").isNotNull())
              .groupBy("_k").agg(F.count(F.lit(1)).alias("_n")))
    repeated = counts.where(F.col("_n") > 1).select("_k")
    if existing is not None:
        stored = existing.select(F.col(existing.columns[0]).alias("_k")) \
                         .where(F.col("_k").isNotNull())
        repeated = repeated.unionByName(stored).distinct()
    marked = repeated.select("_k", F.lit(True).alias(flag))
    return (df.join(marked, df[column] == marked["_k"], "left").drop("_k")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def _missing_flag(df: DataFrame, column: str, parent_ids: DataFrame, flag: str,
                  row: Column | None = None, small: bool = False) -> DataFrame:
    """Add boolean ``flag``: non-null ``column`` names no value of ``parent_ids``.

    ``row`` is a hash that tells rows apart, by default one of the whole row.  Unless the
    parents are ``small``, a task keeps its share of their distinct ids in memory and reads
    the rows past them; sorting the rows instead would take memory for each of them.
    """
    ids = (parent_ids.select(F.col(parent_ids.columns[0]).alias("_p"))
           .where(F.col("_p").isNotNull()).distinct()
           # Always 0, but not a constant, so that it stays part of the join key.
           .select("_p", F.lit(True).alias("_found"), (F.xxhash64("_p") * 0).alias("_zero")))
    if not small:
        ids = ids.hint("shuffle_hash")
    # Null references match nothing; the salt spreads them over all tasks.
    row = F.xxhash64(*df.columns) if row is None else row
    salt = F.when(df[column].isNull(), row).otherwise(F.lit(0))
    salted = df.withColumn("_salt", salt)
    joined = (salted.join(ids, (salted[column] == ids["_p"]) & (salted["_salt"] == ids["_zero"]), "left")
              .drop("_p", "_zero", "_salt"))
    return (joined.withColumn(flag, F.col(column).isNotNull() & F.col("_found").isNull())
            .drop("_found"))


def annotate(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame] | None = None,
             existing: DataFrame | None = None,
             rules: tuple[str, ...] = ALL_RULES) -> DataFrame:
    """Add the ``_violations`` array (structs of rule and column_name) to every row.

    ``parents`` maps a parent table name to a frame whose first column holds
    the ids a reference may name; references to tables not given are not
    checked.  ``existing`` holds rows already stored: a key or unique value found
    there is a repeat too.
    """
    def stored(column: str) -> DataFrame | None:
        if existing is not None and column in existing.columns:
            return existing.select(column)

    entries: list[Column] = []
    if "not_null" in rules:
        entries += [_entry(F.col(c).isNull(), "not_null", c) for c in spec.required]
    if "too_long" in rules:
        entries += [_entry(over_limit(c, n), "too_long", c) for c, n in spec.limits.items()]
    if "bad_type" in rules:
        entries += [_entry(F.col(c).isNotNull() & parse_text(c, dict(spec.columns)[c]).isNull(), "bad_type", c)
                    for c in spec.staged_text]
    out = df
    if spec.secret and entries:
        # Checked before the joins, which then need not carry secret columns.
        out = df.withColumn("_own", F.array(*entries))
        entries = [F.get("_own", F.lit(i)) for i in range(len(entries))]
    if spec.key and "null_key" in rules:
        entries.append(_entry(F.col(spec.key).isNull(), "null_key", spec.key))
    if spec.key and "duplicate_key" in rules:
        out = _repeated_flag(out, spec.key, "_dup_key", stored(spec.key))
        entries.append(_entry(F.col("_dup_key"), "duplicate_key", spec.key))
    if "duplicate_unique" in rules:
        for i, c in enumerate(spec.unique):
            out = _repeated_flag(out, c, f"_dup_u{i}", stored(c))
            entries.append(_entry(F.col(f"_dup_u{i}"), "duplicate_unique", c))
    if "missing_parent" in rules and parents:
        # The key tells rows apart and is needed later anyway, so the joins carry no hash.
        row = F.xxhash64(*([spec.key] if spec.key else df.columns))
        for i, ref in enumerate(spec.references):
            if ref.parent in parents:
                out = _missing_flag(out, ref.column, parents[ref.parent], f"_fk{i}", row,
                                    ref.parent in CATALOGUES)
                entries.append(_entry(F.col(f"_fk{i}"), "missing_parent", ref.column))
    arr = F.array_compact(F.array(*entries)) if entries else \
        F.array().cast("array<struct<rule:string,column_name:string>>")
    helper = [c for c in out.columns if c.startswith(("_own", "_dup_", "_fk"))]
    return out.withColumn(_V, arr).drop(*helper)


def violation_rows(annotated: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per violation: table_name, rule, column_name, row_key."""
    return (annotated.select(row_key(spec).alias("row_key"), F.explode(_V).alias("_v"))
            .select(F.lit(spec.name).alias("table_name"), F.col("_v.rule").alias("rule"),
                    F.col("_v.column_name").alias("column_name"), "row_key"))


def with_rules(annotated: DataFrame) -> DataFrame:
    """The rows with ``rules``: sorted distinct names of the rules each breaks."""
    rules = F.array_sort(F.array_distinct(F.transform(_V, lambda v: v["rule"])))
    return annotated.withColumn("rules", rules).drop(_V)


def summary(annotated: DataFrame, spec: TableSpec) -> DataFrame:
    """Per rule: violations (row-and-column pairs) and rows breaking it."""
    rules_of_row = F.array_distinct(F.transform(_V, lambda v: v["rule"]))
    per_row = annotated.select(F.explode(rules_of_row).alias("rule"), _V)
    per_row = per_row.select(
        "rule", F.size(F.filter(_V, lambda v: v["rule"] == F.col("rule"))).alias("_n"))
    return (per_row.groupBy("rule")
            .agg(F.sum("_n").cast("long").alias("violations"),
                 F.count(F.lit(1)).alias("rows"))
            .select(F.lit(spec.name).alias("table_name"), "rule", "violations", "rows"))


def check(df: DataFrame, spec: TableSpec, rules: tuple[str, ...],
          parents: dict[str, DataFrame] | None = None,
          existing: DataFrame | None = None) -> DataFrame:
    """Violation rows of the given rules for one table."""
    return violation_rows(annotate(df, spec, parents, existing, rules), spec)


# --------------------------------------------------------------------------
# one function per rule family

def check_not_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    """NULLs in required columns (an empty string passes)."""
    return check(df, spec, ("not_null",))


def check_length(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Text over its character limit once trailing spaces are removed."""
    return check(df, spec, ("too_long",))


def check_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Non-null staged text that does not convert to its declared type."""
    return check(df, spec, ("bad_type",))


def check_primary_key(df: DataFrame, spec: TableSpec,
                      existing: DataFrame | None = None) -> DataFrame:
    """NULL keys, keys repeated in ``df``, and keys already in ``existing``."""
    return check(df, spec, ("null_key", "duplicate_key"), existing=existing)


def check_unique(df: DataFrame, spec: TableSpec,
                 existing: DataFrame | None = None) -> DataFrame:
    """Non-null values of unique columns occurring in more than one row of
    ``df``, or already in ``existing``."""
    return check(df, spec, ("duplicate_unique",), existing=existing)


def check_foreign_keys(df: DataFrame, spec: TableSpec,
                       parents: dict[str, DataFrame]) -> DataFrame:
    """Non-null references naming no row of the given parent id frames."""
    return check(df, spec, ("missing_parent",), parents=parents)


def validate_batch(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame] | None = None,
                   existing: DataFrame | None = None,
                   rules: tuple[str, ...] = ALL_RULES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split a batch by every rule: (accepted rows, rejected rows with their
    ``rules``, violations per rule).  Accepted plus rejected rows equal the
    input; the caller decides whether any rejection stops the load."""
    annotated = annotate(df, spec, parents, existing, rules)
    checked = with_rules(annotated)
    ok = F.size("rules") == 0
    return (checked.where(ok).drop("rules"), checked.where(~ok),
            summary(annotated, spec))
