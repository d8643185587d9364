"""Parallel reads from the academy's operational PostgreSQL database.

Connection settings come from the environment, as the web application reads
them: DB_HOST, DB_PORT, DB_NAME, DB_USER, DB_PASSWORD.  Each table is read by
``numPartitions`` tasks, each opening its own connection and reading one
contiguous range of the partition column; the PostgreSQL JDBC driver must be
on the cluster's classpath.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.specs import ACADEMY


def connection_from_env(env=os.environ) -> tuple[str, dict[str, str]]:
    """(JDBC url, properties) built from the DB_* environment variables."""
    host = env.get("DB_HOST", "localhost")
    port = env.get("DB_PORT", "5432")
    name = env.get("DB_NAME", "postgres")
    props = {"user": env.get("DB_USER", ""), "password": env.get("DB_PASSWORD", ""),
             "driver": "org.postgresql.Driver"}
    return f"jdbc:postgresql://{host}:{port}/{name}", props


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, bounds: tuple[int, int] | None = None,
              num_partitions: int = 8, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``partition_column``.

    Bounds default to the column's min and max, fetched with one pushed-down
    query.  Rows outside the bounds are still read (by the first and last
    ranges), so the bounds only shape the split.
    """
    props = dict(properties, fetchsize=str(fetch_size))
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if bounds is None:
        probe = (f"(select min({partition_column}) as lo, max({partition_column}) as hi "
                 f"from {table}) bounds")
        row = spark.read.jdbc(url, probe, properties=props).first()
        if row is None or row["lo"] is None:
            return spark.read.jdbc(url, table, properties=props)
        bounds = (int(row["lo"]), int(row["hi"]))
    lo, hi = bounds
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lo,
                           upperBound=max(hi, lo + 1), numPartitions=num_partitions,
                           properties=props)


def copy_from_database(spark: SparkSession, out: str, tables: list[str] | None = None,
                       num_partitions: int = 8, env=os.environ) -> dict[str, int]:
    """Copy academy tables to Parquet under ``out`` (one folder per table) with
    their declared column types; returns the rows written per table."""
    url, props = connection_from_env(env)
    written = {}
    for name in tables or list(ACADEMY):
        spec = ACADEMY[name]
        source = "role" if name == "roles" else name
        df = read_jdbc(spark, url, source, props,
                       partition_column=spec.key, num_partitions=num_partitions)
        df = df.select(*[F.col(c).cast(t) for c, t in spec.columns])
        df.write.mode("errorifexists").parquet(f"{out.rstrip('/')}/{name}")
        written[name] = spark.read.parquet(f"{out.rstrip('/')}/{name}").count()
    return written
