"""Structured Streaming jobs over the request log and the enrolment feed.

Every job reads its source as a stream with a declared schema, keeps a
checkpoint, and writes to an output folder; restarting with the same
checkpoint and output resumes after the last committed micro-batch, with no
row lost or written twice:

* append-only outputs use the file sink, whose commit log makes each batch
  exactly-once;
* outputs that are updated (running counts) or routed to two tables are
  written by ``foreachBatch``, one new folder per micro-batch attempt (a
  replayed batch gets another folder with the same rows, and readers keep
  one attempt per batch id), and read back as the latest version of each key.

The ``*_job(spark, root)`` functions run the stream to completion on what is
available (``availableNow``) and return the output as a batch DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadenza.operators import integrity as rules
from cadenza.plans.access import AUDIT_COLUMNS, decide, route_requirements
from cadenza.session import work_path
from cadenza.sources.fs import finished_folders, is_folder
from cadenza.sources.tables import read_table
from cadenza.specs import REQUESTS_SCHEMA, STAGED_SCHEMAS, STUDENT_COURSE

#: Event-time bound on how late a request row may arrive (the log promises at
#: most three days; the margin keeps rows exactly three days late).
LATENESS = "3 days 1 hour"
#: Tumbling window of the denial alerts.
DENIAL_WINDOW = "15 minutes"


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None,
                folder: str | None = None) -> DataFrame:
    """Stream table ``name``: the part files in the folder
    ``<root>/<name>.parquet``, or the one file of that name (picked among the
    other tables by a file-name filter), or every Parquet file arriving in
    ``folder`` when one is given."""
    reader = spark.readStream.schema(STAGED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if folder is None and is_folder(spark, f"{root}/{name}.parquet"):
        folder = f"{root}/{name}.parquet"
    if folder:
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _paths(spark: SparkSession, name: str, out: str | None, checkpoint: str | None):
    base = work_path(spark, name) if (out is None or checkpoint is None) else None
    return out or f"{base}/output", checkpoint or f"{base}/checkpoint"


def _batch_writer(path: str):
    """foreachBatch body writing each micro-batch to a new attempt folder.

    A micro-batch replayed after a failure is written again to another
    attempt folder; readers keep one attempt per batch id (all attempts of a
    batch hold the same rows), so nothing is overwritten or deleted.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(_attempt_folder(path, batch_id))
    return write


def _attempt_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}/attempt=a{uuid.uuid4().hex[:12]}"


def _read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Every micro-batch under ``path``, from one attempt whose write finished;
    keeps a ``batch_id`` column."""
    attempts = finished_folders(spark, f"{path}/batch_id=*/attempt=*")
    chosen = {folder.rsplit("/", 1)[0]: folder for folder in attempts}
    return spark.read.option("basePath", path).parquet(*chosen.values()).drop("attempt")


def _latest(path: str, spark: SparkSession, keys: list[str]) -> DataFrame:
    """Latest version per key of a per-batch changelog written by foreachBatch."""
    log = _read_batches(spark, path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (log.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .drop("_rn", "batch_id"))


# --------------------------------------------------------------------------
# request log

def start_audit_stream(requests: DataFrame, route_policy: DataFrame, out: str,
                       checkpoint: str, secret=None, trigger=None) -> StreamingQuery:
    """Append each arriving request's audit decision to ``out``.

    Stateless: each row is decided alone, joined with the static policy.
    """
    decided = decide(requests, route_policy, secret).select(*AUDIT_COLUMNS)
    writer = (decided.writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def audit_access_stream_job(spark: SparkSession, root: str, out: str | None = None,
                            checkpoint: str | None = None,
                            max_files_per_trigger: int | None = None,
                            folder: str | None = None) -> DataFrame:
    """The audit decision for each request as the log streams in; equals the
    batch audit, also across a stop and restart."""
    out, checkpoint = _paths(spark, "audit_access_stream", out, checkpoint)
    policy = read_table(spark, root, "route_policy")
    stream = read_stream(spark, root, "requests", max_files_per_trigger, folder)
    _run(start_audit_stream(stream, policy, out, checkpoint))
    return spark.read.parquet(out).select(*AUDIT_COLUMNS)


def start_dedup_stream(requests: DataFrame, out: str, checkpoint: str,
                       trigger=None) -> StreamingQuery:
    """Append the first sighting of each request id to ``out``.

    Copies of a request are identical, timestamp included, so the state key
    (request_id, ts) expires once the watermark passes the timestamp: state is
    bounded by the lateness allowance, not by the log's length.
    """
    firsts = (requests.withWatermark("ts", LATENESS)
              .dropDuplicates(["request_id", "ts"]))
    writer = (firsts.writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def dedup_requests_stream_job(spark: SparkSession, root: str, out: str | None = None,
                              checkpoint: str | None = None,
                              max_files_per_trigger: int | None = None,
                              folder: str | None = None) -> DataFrame:
    """The request log de-duplicated as it streams in: each request id is
    written once, even when a copy arrives late."""
    out, checkpoint = _paths(spark, "dedup_requests_stream", out, checkpoint)
    stream = read_stream(spark, root, "requests", max_files_per_trigger, folder)
    _run(start_dedup_stream(stream, out, checkpoint))
    return spark.read.schema(REQUESTS_SCHEMA).parquet(out)


def start_denial_windows(requests: DataFrame, route_policy: DataFrame, out: str,
                         checkpoint: str, secret=None, trigger=None) -> StreamingQuery:
    """Running refused/total counts per route and 15-minute window.

    Rows are de-duplicated within the lateness allowance, decided, and counted
    into tumbling event-time windows; the watermark lets late rows (up to the
    allowance) update their own window and bounds the state kept.
    """
    firsts = (requests.withWatermark("ts", LATENESS)
              .dropDuplicates(["request_id", "ts"]))
    decided = decide(firsts, route_policy, secret)
    status = F.col("status")
    counts = (decided.groupBy(F.window("ts", DENIAL_WINDOW).alias("w"), "method", "path")
              .agg(F.count(F.when(status.isin(401, 403), 1)).alias("denied"),
                   F.count(F.when(status == 401, 1)).alias("unauthenticated"),
                   F.count(F.when(status == 403, 1)).alias("forbidden"),
                   F.count(F.lit(1)).alias("total"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "method", "path", "denied", "unauthenticated", "forbidden", "total"))
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(out)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def denial_windows(spark: SparkSession, out: str) -> DataFrame:
    """Current denial counts from the changelog, windows with a refusal only."""
    latest = _latest(out, spark, ["window_start", "method", "path"])
    return latest.where(F.col("denied") > 0).select(
        "window_start", "window_end", "method", "path", "denied", "unauthenticated",
        "forbidden", "total")


def denial_windows_stream_job(spark: SparkSession, root: str, out: str | None = None,
                              checkpoint: str | None = None,
                              max_files_per_trigger: int | None = None,
                              folder: str | None = None) -> DataFrame:
    """Refused requests per route in 15-minute event-time windows, kept
    current as the log streams in, for alerting on bursts of 401 and 403."""
    out, checkpoint = _paths(spark, "denial_windows_stream", out, checkpoint)
    policy = route_requirements(read_table(spark, root, "route_policy"))
    stream = read_stream(spark, root, "requests", max_files_per_trigger, folder)
    _run(start_denial_windows(stream, policy, out, checkpoint))
    return denial_windows(spark, out)


# --------------------------------------------------------------------------
# enrolment feed

def start_course_occupancy(student_course: DataFrame, out: str, checkpoint: str,
                           trigger=None) -> StreamingQuery:
    """Running distinct-enrolment counts per course.

    An exact repeat counts once however late it arrives, so the de-duplication
    state holds every distinct row seen (kept in the state store, not in
    memory of one task: it is partitioned by the row's hash).
    """
    counts = (student_course.dropDuplicates()
              .where(F.col("course_id").isNotNull())
              .groupBy("course_id").agg(F.count(F.lit(1)).alias("enrolled")))
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(out)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def course_occupancy_board(spark: SparkSession, course: DataFrame, out: str) -> DataFrame:
    """Every course with its current enrolled count and excess over capacity."""
    if finished_folders(spark, f"{out}/batch_id=*/attempt=*"):
        latest = _latest(out, spark, ["course_id"])
    else:
        latest = spark.createDataFrame([], "course_id bigint, enrolled bigint")
    c = course.select(F.col("id").alias("course_id"), "capacity")
    enrolled = F.coalesce("enrolled", F.lit(0)).cast("long")
    return (c.join(latest, "course_id", "left")
            .select("course_id", "capacity", enrolled.alias("enrolled"),
                    F.greatest(enrolled - F.col("capacity"), F.lit(0)).cast("long")
                    .alias("over_by")))


def stream_course_occupancy_job(spark: SparkSession, root: str, out: str | None = None,
                                checkpoint: str | None = None,
                                max_files_per_trigger: int | None = None,
                                folder: str | None = None) -> DataFrame:
    """Per-course enrolment counts kept current as enrolments stream in, for a
    live occupancy board."""
    out, checkpoint = _paths(spark, "stream_course_occupancy", out, checkpoint)
    stream = read_stream(spark, root, "student_course", max_files_per_trigger, folder)
    _run(start_course_occupancy(stream, out, checkpoint))
    return course_occupancy_board(spark, read_table(spark, root, "course"), out)


#: Rules a streamed enrolment can be checked against alone (a repeated id
#: needs the whole table and is left to the batch check).
STREAM_RULES = ("not_null", "too_long", "null_key", "missing_parent")


def start_enrolment_validation(student_course: DataFrame, student: DataFrame,
                               course: DataFrame, out: str, checkpoint: str,
                               trigger=None) -> StreamingQuery:
    """Route each arriving enrolment to ``out/accepted`` or ``out/quarantine``."""
    parents = {"student": student.select("id"), "course": course.select("id")}
    checked = rules.with_rules(rules.annotate(student_course, STUDENT_COURSE, parents,
                                              rules=STREAM_RULES))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ok = F.size("rules") == 0
        batch.where(ok).drop("rules").write.mode("errorifexists").parquet(
            _attempt_folder(f"{out}/accepted", batch_id))
        batch.where(~ok).write.mode("errorifexists").parquet(
            _attempt_folder(f"{out}/quarantine", batch_id))
        batch.unpersist()

    writer = (checked.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def validated_enrolments(spark: SparkSession, out: str) -> DataFrame:
    """(id, accepted, rules) of every routed row."""
    acc = _read_batches(spark, f"{out}/accepted").select(
        "id", F.lit(True).alias("accepted"), F.array().cast("array<string>").alias("rules"))
    rej = _read_batches(spark, f"{out}/quarantine").select(
        "id", F.lit(False).alias("accepted"), "rules")
    return acc.unionByName(rej)


def stream_enrolment_validation_job(spark: SparkSession, root: str, out: str | None = None,
                                    checkpoint: str | None = None,
                                    max_files_per_trigger: int | None = None,
                                    folder: str | None = None) -> DataFrame:
    """Enrolments validated as they stream in, good rows routed to the
    enrolment table and bad rows, with their rules, to a quarantine."""
    out, checkpoint = _paths(spark, "stream_enrolment_validation", out, checkpoint)
    stream = read_stream(spark, root, "student_course", max_files_per_trigger, folder)
    _run(start_enrolment_validation(stream, read_table(spark, root, "student"),
                                    read_table(spark, root, "course"), out, checkpoint))
    return validated_enrolments(spark, out)
