"""Erasing accounts on request, with everything that depends on them alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.sources.tables import AcademyTables


def _only(erased: DataFrame, kept: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` that erased rows have and no kept row has."""
    return erased.select(column).dropna().distinct().join(kept.select(column), column, "left_anti").checkpoint()


def _split(rows: DataFrame, column: str, gone: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(erased, kept) rows: those whose ``column`` is among ``gone`` and all others."""
    gone = gone.toDF("_gone")
    same = rows[column] == gone["_gone"]
    return rows.join(gone, same, "left_semi"), rows.join(gone, same, "left_anti")


def erase_accounts(t: AcademyTables, accounts: DataFrame, target: str) -> DataFrame:
    """Erase the users named by ``accounts`` (one column of ids) and what is left
    without an owner.

    With an account go its teaching assignments and the registrations it is the
    guardian of; with these go enrolments, learners and homes that no other
    registration names, and then addresses where nobody else lives.  What anybody
    else still refers to stays, so no kept row names an erased one.

    Writes the seven tables without the erased rows to ``target/<table>``.  Returns
    (table_name, id, erased_rows) for every erased id; for ``child_address`` it is
    the learner's.
    """
    accounts = accounts.dropna().distinct().checkpoint()
    parts = {"users": ("id", *_split(t.users, "id", accounts)),
             "teacher_course": ("id", *_split(t.teacher_course, "teacher_id", accounts))}
    erased, kept = _split(t.student, "parent_id", accounts)
    students, learners = _only(erased, kept, "id"), _only(erased, kept, "child_id")
    parts["student"] = ("id", erased, kept)
    parts["student_course"] = ("id", *_split(t.student_course, "student_id", students))
    parts["child"] = ("id", *_split(t.child, "id", learners))
    erased, kept = _split(t.child_address, "child_id", learners)
    parts["child_address"] = ("child_id", erased, kept)
    parts["address"] = ("id", *_split(t.address, "id", _only(erased, kept, "address_id")))
    report = []
    for name, (key, erased, kept) in parts.items():
        kept.write.mode("errorifexists").parquet(f"{target}/{name}")
        report.append(erased.groupBy(F.col(key).alias("id")).agg(F.count("*").alias("erased_rows"))
                      .select(F.lit(name).alias("table_name"), "id", "erased_rows"))
    return reduce(DataFrame.unionByName, report)
