"""Consecutive serial ids in a stated total order, at any scale.

A global ``row_number()`` window runs in a single task, and
``monotonically_increasing_id`` alone leaves gaps.  Instead:

1. range-partition the rows on the order keys and sort each partition, so each
   partition holds one contiguous slice of the order;
2. number rows inside their partition (the low bits of
   ``monotonically_increasing_id`` are exactly the position in the sorted
   partition) and checkpoint, which fixes the numbering and cuts the lineage;
3. count rows per partition (and per group within it), turn the counts into
   offsets with a window over that small table, and add the offsets back.

The count table has one row per partition and group boundary, so it stays
small whatever the data size, and no group is ever gathered into one task.
Because the order is total, the ids do not depend on how the input was split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def _asc_nulls_last(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.asc_nulls_last()


def assign_serial(df: DataFrame, order_by: list[str | Column], start: int | Column = 1,
                  partition_by: list[str] | None = None, serial_col: str = "serial",
                  num_buckets: int | None = None) -> DataFrame:
    """Add ``serial_col``: ``start`` + position - 1 in ascending ``order_by``
    (NULLs last), counted over the whole frame or within each ``partition_by``
    group.  Rows tied on every order key must be interchangeable.

    ``start`` may be a column (e.g. a per-group starting value).
    """
    spark = df.sparkSession
    checkpoint_root(spark)  # fail early when no shared folder is configured
    groups = list(partition_by or [])
    keys = [_asc_nulls_last(g) for g in groups] + [_asc_nulls_last(c) for c in order_by]
    n = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *keys)
                .sortWithinPartitions(*keys)
                .withColumn("_pos", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    ranged = ranged.select("*", F.shiftright("_pos", 33).alias("_bucket"),
                           (F.col("_pos").bitwiseAND(F.lit(_LOW_BITS))).alias("_local"))

    block = ["_bucket", *groups]
    counts = ranged.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("_local").alias("_first"))
    w = Window.orderBy("_bucket") if not groups else \
        Window.partitionBy(*groups).orderBy("_bucket")
    w = w.rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*block, "_first",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    # One row per partition and group boundary, materialised once.
    offsets = offsets.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(block)],
                             "_first", "_before").checkpoint(eager=True)
    small = offsets
    cond = [ranged[c].eqNullSafe(small[f"_k{i}"]) for i, c in enumerate(block)]
    joined = ranged.join(small, on=cond, how="inner")
    serial = (start_col + F.col("_before") + F.col("_local") - F.col("_first")).cast("long")
    return joined.withColumn(serial_col, serial).drop(
        "_pos", "_bucket", "_local", "_first", "_before",
        *[f"_k{i}" for i in range(len(block))])
