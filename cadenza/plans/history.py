"""Every past state of the user accounts, from successive full exports.

An export lists all accounts of a day.  ``apply_export`` compares it with the
versions that are still valid: an account that changed gets a new version, one that
is missing ends its own.  Ended versions are never read again for that, so an update
costs as much as the accounts of a day, however long the history is.

Each update writes to folders of its own, and a small record written last makes them
count.  An update that breaks off leaves no record and is simply applied again.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.sources import fs

#: What a version holds of an account; passwords are no part of it.
VALUES = ["name", "last_name", "phone", "email", "role_id"]
_HISTORY = ["id", "valid_from", "valid_to", *VALUES]


def _records(spark: SparkSession, target: str) -> list[dict]:
    return sorted((json.loads(text) for text in fs.read_texts(spark, f"{target}/_exports")), key=lambda r: r["at"])


def apply_export(export: DataFrame, at: _dt.date, target: str) -> None:
    """Bring the history in ``target`` up to the full ``export`` of the day ``at``.

    Repeated rows count once.  An id with several different rows goes to a quarantine
    with all of them, and has no history from then on, nor before.  A day that was
    applied already changes nothing; an earlier day than the last one is refused.
    """
    spark, day = export.sparkSession, at.isoformat()
    records = _records(spark, target)
    if any(r["at"] == day for r in records):
        return
    if records and day < records[-1]["at"]:
        raise ValueError(f"the history is at {records[-1]['at']} already")
    rows = export.select("id", *VALUES).distinct().checkpoint()
    doubled = rows.groupBy("id").count().where("count > 1").select("id")
    folder = f"{target}/{day}/attempt-{uuid.uuid4().hex[:12]}"
    rows.join(doubled, "id", "left_semi").write.parquet(f"{folder}/quarantine")
    new = rows.join(doubled, "id", "left_anti").select("id", F.struct(*VALUES).alias("new"))
    if records:
        valid = spark.read.parquet(f"{records[-1]['folder']}/valid")
    else:
        valid = spark.createDataFrame([], new.schema).select(
            "id", F.lit(None).cast("date").alias("valid_from"), "new.*")
    valid = valid.select("id", "valid_from", F.struct(*VALUES).alias("old"))
    both = valid.join(new, "id", "full").withColumn(
        "same", F.col("old").eqNullSafe(F.col("new"))).checkpoint()
    (both.where("valid_from IS NOT NULL AND NOT same")
     .select("id", "valid_from", F.lit(at).alias("valid_to"), "old.*").write.parquet(f"{folder}/ended"))
    since = F.when(F.col("same"), F.col("valid_from")).otherwise(F.lit(at))
    (both.where("new IS NOT NULL").select("id", since.alias("valid_from"), "new.*")
     .write.parquet(f"{folder}/valid"))
    fs.write_text(spark, f"{target}/_exports/{day}.json", json.dumps({"at": day, "folder": folder}))


def account_history(spark: SparkSession, target: str) -> DataFrame:
    """(id, valid_from, valid_to, account columns): one row per version.
    ``valid_to`` is the day of the export that ended it, null while it is valid."""
    folders = [r["folder"] for r in _records(spark, target)]
    ended = spark.read.parquet(*(f"{f}/ended" for f in folders))
    valid = spark.read.parquet(f"{folders[-1]}/valid").withColumn("valid_to", F.lit(None).cast("date"))
    doubled = spark.read.parquet(*(f"{f}/quarantine" for f in folders)).select("id")
    return ended.select(*_HISTORY).unionByName(valid.select(*_HISTORY)).join(doubled, "id", "left_anti")
