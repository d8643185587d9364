"""Helpers for the recurring "smallest per key" and "distinct rows" patterns.

All of these are aggregations, so Spark combines them map-side before the
shuffle: a key holding a third of all rows still reaches the reducer as one
partial row per map task, never as one huge group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last_key(*cols: str | Column) -> list[Column]:
    """Struct fields that sort NULLs after values, for use in ``min(struct(...))``."""
    out = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        out.extend([col.isNull(), col])
    return out


def smallest_per_key(df: DataFrame, key: str, order: list[str | Column],
                     keep: list[str]) -> DataFrame:
    """One row per ``key``: the values of ``keep`` from the row smallest by
    ``order`` (NULLs last).  Implemented as a partial-aggregating ``min`` of a
    struct, not a window, so hot keys never gather in one task."""
    fields = nulls_last_key(*order)
    packed = F.struct(*[f.alias(f"_o{i}") for i, f in enumerate(fields)],
                      *[F.col(k).alias(k) for k in keep])
    picked = df.groupBy(key).agg(F.min(packed).alias("_p"))
    return picked.select(key, *[F.col(f"_p.{k}").alias(k) for k in keep])


def min_non_null_per_key(df: DataFrame, key: str, value: Column | str,
                         alias: str) -> DataFrame:
    """Smallest non-null value per key (``min`` skips NULLs)."""
    v = F.col(value) if isinstance(value, str) else value
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(v).alias(alias))
