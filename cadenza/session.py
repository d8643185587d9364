"""Session construction and the shared work folder.

Jobs that must materialise intermediate results (checkpoints, written tables,
stream checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be shared by all executors (HDFS,
object storage, a network file system).  The library never invents a
machine-local folder: callers that run without a configured checkpoint folder
(tests, local experiments) set one explicitly first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are tuned for.  Adaptive execution re-plans joins at run
#: time (broadcasting sides that turn out small, splitting skewed partitions)
#: and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


#: Additional settings for large clusters (hundreds of executors, tens of TB).
#: Shuffles start with many partitions and adaptive execution coalesces them
#: towards the advisory size, so partitions stay well under executor memory
#: at any input size; scans split files into 256 MiB tasks; skewed join
#: partitions above 5x the median (and 512 MiB) are split; streaming state
#: lives in RocksDB instead of executor heaps.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
}


def build_session(master: str | None = None, app_name: str = "cadenza",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create (or return) a session with the recommended settings; ``cluster``
    adds ``CLUSTER_CONF``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if cluster:
        settings.update(CLUSTER_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Reads the SparkContext's checkpoint directory, then the
    ``spark.checkpoint.dir`` setting.  Raises when neither is set.
    """
    found = None
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        found = None
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            try:
                spark.sparkContext.setCheckpointDir(found)
            except Exception:
                pass
    if not found:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir (a folder shared by "
            "all executors) before running jobs that materialise results")
    return found.rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A path under the shared checkpoint folder for one job's output.

    With ``unique`` a fresh run id is appended so concurrent or repeated runs
    never overwrite each other.
    """
    path = "/".join([checkpoint_root(spark), "cadenza", *parts])
    if unique:
        path += "/run-" + uuid.uuid4().hex[:12]
    return path
