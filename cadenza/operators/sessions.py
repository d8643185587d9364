"""Sessionisation by inactivity gaps without gathering a user into one task.

A per-user window over raw events puts a user who makes a third of all
requests into a single task.  Instead events are first reduced to one row per
user and gap-sized time bucket (min, max, count), which bounds the rows per
user by elapsed time, not by traffic.  Two events in one bucket are less than
a gap apart, so a session can only start at a bucket's first event: exactly
when the previous active bucket's last event is more than a gap earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, user: str, ts: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per user: (user, session_start, session_end, events).

    A new session starts with a user's first event or an event more than
    ``gap_seconds`` (strictly) after the previous one; equal timestamps stay
    together.
    """
    gap_us = gap_seconds * 1_000_000
    us = F.unix_micros(F.col(ts))
    buckets = (events.select(F.col(user).alias("_u"), us.alias("_us"))
               .groupBy("_u", F.floor(F.col("_us") / gap_us).alias("_b"))
               .agg(F.min("_us").alias("_lo"), F.max("_us").alias("_hi"),
                    F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("_u").orderBy("_b")
    prev_hi = F.lag("_hi").over(w)
    starts = buckets.withColumn(
        "_start", F.when(prev_hi.isNull() | (F.col("_lo") - prev_hi > gap_us), F.col("_lo")))
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    labelled = starts.withColumn("_session", F.last("_start", ignorenulls=True).over(upto))
    return (labelled.groupBy("_u", "_session")
            .agg(F.max("_hi").alias("_end"), F.sum("_n").alias("events"))
            .select(F.col("_u").alias(user),
                    F.timestamp_micros("_session").alias("session_start"),
                    F.timestamp_micros("_end").alias("session_end"),
                    F.col("events").cast("long").alias("events")))
