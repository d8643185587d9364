"""Fixed-size uniform samples per group, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(df: DataFrame, group: str, item: str, k: int, seed: int,
                     salts: int = 64) -> DataFrame:
    """Exactly min(k, n) distinct items of every group of n distinct items.

    Each (group, item) gets a pseudo-random key from a 64-bit hash of the seed,
    group and item; the k smallest keys win, so every k-subset is equally likely
    over seeds and the same seed and input give the same sample.  The k smallest
    are found in two steps: first within (group, salt) slices, so a hot group is
    spread over ``salts`` tasks, then among the at most ``salts * k`` survivors
    of each group.
    """
    pairs = df.select(group, item).where(F.col(item).isNotNull()).distinct()
    keyed = pairs.withColumn("_r", F.xxhash64(F.lit(seed), F.col(group), F.col(item)))
    keyed = keyed.withColumn("_salt", F.pmod(F.col("_r"), F.lit(salts)))
    order = [F.col("_r"), F.col(item)]
    w1 = Window.partitionBy(group, "_salt").orderBy(*order)
    survivors = keyed.withColumn("_n", F.row_number().over(w1)).where(F.col("_n") <= k)
    w2 = Window.partitionBy(group).orderBy(*order)
    picked = survivors.withColumn("_n", F.row_number().over(w2)).where(F.col("_n") <= k)
    return picked.select(group, item)
