"""Group free-text labels that differ only in case or accents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import fold_label


def label_variants(df: DataFrame, column: str) -> DataFrame:
    """One row per distinct non-null raw value of ``column``.

    Columns: value, group_key (lower-cased, á é í ó ú ü folded), canonical (the
    group's most frequent raw value; ties go to the smallest in code point
    order), value_rows and group_rows.  Repeated rows count each time.

    The heavy step is a partial-aggregating count per raw value; everything
    after it works on the small table of distinct values.
    """
    counts = (df.select(F.col(column).alias("value")).where(F.col("value").isNotNull())
              .groupBy("value").agg(F.count(F.lit(1)).alias("value_rows"))
              .withColumn("group_key", fold_label("value")))
    best = F.min(F.struct((-F.col("value_rows")).alias("n"), F.col("value").alias("v")))
    groups = counts.groupBy("group_key").agg(
        F.sum("value_rows").alias("group_rows"), best.alias("_best"))
    return (counts.join(groups, "group_key")
            .select("value", "group_key", F.col("_best.v").alias("canonical"),
                    "value_rows", "group_rows"))
