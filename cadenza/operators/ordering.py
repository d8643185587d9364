"""Order-dependent scans that stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import checkpoint_root


def prior_max(df: DataFrame, order_key: str, value: str, out: str = "prior_max",
              num_buckets: int | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows with a smaller ``order_key``.

    ``order_key`` must be unique (de-duplicate first).  Rows are
    range-partitioned on the key into ``num_buckets`` contiguous slices whose
    sizes come from sampling, so no slice grows with how sparse or dense the
    keys are; the partitioning is checkpointed to fix it.  A running maximum
    runs inside each slice, and the maxima of all earlier slices come from a
    table with one row per slice, small by construction and broadcast.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, order_key)
                .withColumn("_slice", F.spark_partition_id())
                .checkpoint(eager=True))
    per_slice = ranged.groupBy("_slice").agg(F.max(value).alias("_slice_max"))
    # At most ``n`` rows: an unpartitioned running max and a broadcast are safe.
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = per_slice.select("_slice", F.max("_slice_max").over(earlier).alias("_before"))
    inner = Window.partitionBy("_slice").orderBy(order_key) \
                  .rowsBetween(Window.unboundedPreceding, -1)
    scanned = ranged.withColumn("_in_slice", F.max(value).over(inner))
    joined = scanned.join(F.broadcast(before), "_slice", "left")
    return (joined.withColumn(out, F.greatest("_in_slice", "_before"))
            .drop("_slice", "_in_slice", "_before"))
