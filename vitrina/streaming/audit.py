"""Continuous audit-log append.

Requests are de-duplicated on ``request_id`` in streaming state (a repeated delivery
yields one row, also across restarts), validated and normalised like batch events.
Each micro-batch is written to a new folder and only then attached to the log table
as partition ``batch_id = N``; a replayed batch whose partition already exists is
skipped, so no event is lost or written twice. Ids are ``base + N * 2**32 + rank``,
where ``base`` is the largest log id when the stream was first started (kept as a
table property) and ``rank`` numbers the batch's requests by request id: unique,
above every earlier id and increasing in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrina.audit import classify_requests, job_clock, max_log_id, normalise, rejection_reason
from vitrina.operators.sequence import number_rows
from vitrina.specs import LOGS, Column, TableSpec
from vitrina.streaming.sources import state_partitions
from vitrina.warehouse import Warehouse

BATCH_SHIFT = 32
BASE_PROPERTY = "vitrina.log_id_base"
STREAM_LOG = TableSpec("logs", LOGS.columns + (Column("batch_id", "bigint"),), partition_by="batch_id")
STREAM_KEYS = TableSpec(
    "logs_requests", (Column("request_id", "bigint"),) + LOGS.columns + (Column("batch_id", "bigint"),), partition_by="batch_id"
)
REJECTS = TableSpec(
    "logs_rejects",
    (
        Column("request_id", "bigint"),
        Column("requested_at", "timestamp_ntz"),
        Column("log_type", "string"),
        Column("log_msg", "string"),
        Column("log_location", "string"),
        Column("reasons", "string"),
        Column("batch_id", "bigint"),
    ),
    partition_by="batch_id",
)


def prepare_log(wh: Warehouse, existing: DataFrame) -> int:
    """Create the tables that are missing, the log with the existing rows as batch -1.

    Returns the id base, which is kept with the log from the moment the log exists.
    """
    for spec in (STREAM_KEYS, REJECTS):
        wh.ensure(spec)
    if not wh.exists(STREAM_LOG.name):
        path = wh.new_path(STREAM_LOG.name)
        existing.select(*LOGS.names).withColumn("batch_id", F.lit(-1).cast("bigint")).write.partitionBy(
            "batch_id"
        ).parquet(path)
        wh.publish(STREAM_LOG, path, properties={BASE_PROPERTY: str(max_log_id(existing))})
    return int(wh.properties(STREAM_LOG.name)[BASE_PROPERTY])


def start_audit_stream(
    wh: Warehouse,
    requests: DataFrame,
    existing: DataFrame,
    checkpoint: str,
    partitions: int,
    user: str | None = None,
    clock=job_clock,
    once: bool = True,
    dedup_delay: str | None = None,
) -> StreamingQuery:
    """Start the stream. By default every request id ever seen is kept in state, so a
    repeat is dropped however late it comes; with ``dedup_delay`` (e.g. ``"7 days"``)
    the state keeps only ids whose ``requested_at`` is within that delay of the
    latest event, bounding it for streams that run indefinitely. ``partitions`` is the
    number of state partitions for the life of the stream."""
    base = prepare_log(wh, existing)
    spark = wh.spark
    who = user if user is not None else spark.sparkContext.sparkUser()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if wh.has_partition(STREAM_LOG, str(batch_id)):
            return
        batch = batch.persist()
        try:
            _write(batch, batch_id)
        finally:
            batch.unpersist()

    def _write(batch: DataFrame, batch_id: int) -> None:
        accepted = batch.where(F.col("reasons").isNull()).drop("reasons")
        numbered = number_rows(accepted, "request_id", "_rank")
        rows = normalise(numbered, clock(), who, carry=("request_id", "_rank"))
        rows = rows.withColumn("log_id", F.lit(base) + F.lit(batch_id << BATCH_SHIFT) + F.col("_rank"))
        folder = wh.new_path(STREAM_LOG.name)
        rows.select("request_id", *LOGS.names).write.mode("errorifexists").parquet(folder)
        rejected_folder = wh.new_path(REJECTS.name)
        batch.where(F.col("reasons").isNotNull()).write.mode("errorifexists").parquet(rejected_folder)
        for spec, location in ((REJECTS, rejected_folder), (STREAM_KEYS, folder), (STREAM_LOG, folder)):
            wh.add_partitions(spec, {str(batch_id): location}, wh.stored(spec.name))

    if dedup_delay:
        timed = requests.withColumn("_event_time", F.col("requested_at").cast("timestamp"))
        unique = (
            timed.withWatermark("_event_time", dedup_delay)
            .dropDuplicatesWithinWatermark(["request_id"])
            .drop("_event_time")
        )
        classified = unique.withColumn("reasons", rejection_reason(F.col("log_type"), F.col("log_location")))
    else:
        classified = classify_requests(requests)
    writer = (
        classified
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    with state_partitions(spark, partitions):
        return writer.start()


def streamed_rows(wh: Warehouse) -> DataFrame:
    """Log rows written by the stream, with the request each came from."""
    return wh.table(STREAM_KEYS.name).where(F.col("batch_id") >= 0).select("request_id", *LOGS.names)
