"""The audit log: validated, normalised events appended with sequential ids.

Event rules: the type is upper-cased (not trimmed) and must then be exactly
``INFO`` or ``ERROR``; the location is required and lower-cased; a NULL message
becomes ``empty``; ``is_error`` is true exactly for ``ERROR``. Time and user are the
job's, one value per batch, and can be injected for reproducible runs.

Ids continue after the largest stored id, numbered in event order with the
distributed numbering of ``vitrina.operators.sequence``. Log rows are appended as new
files as soon as they are written, so they stay even when the job that wrote them
later fails.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators.sequence import number_rows
from vitrina.specs import LOGS
from vitrina.warehouse import Warehouse

LOG_TYPES = ("INFO", "ERROR")
EMPTY_MESSAGE = "empty"


def job_clock() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def ntz(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def rejection_reason(log_type: Column, location: Column) -> Column:
    t = F.upper(log_type)
    checks = [
        F.when(t.isNull() | ~t.isin(*LOG_TYPES), F.lit("log_type")),
        F.when(location.isNull(), F.lit("log_location_null")),
    ]
    joined = F.concat_ws(",", *checks)
    return F.when(joined != "", joined)


def classify_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (repeated deliveries are identical), with ``reasons``."""
    return requests.dropDuplicates(["request_id"]).withColumn(
        "reasons", rejection_reason(F.col("log_type"), F.col("log_location"))
    )


def normalise(events: DataFrame, clock: dt.datetime, user: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Log columns (without ``log_id``) from accepted events, after the columns in ``carry``."""
    t = F.upper(F.col("log_type"))
    return events.select(
        *carry,
        ntz(clock).alias("log_timestamp"),
        t.alias("log_type"),
        F.coalesce(F.col("log_msg"), F.lit(EMPTY_MESSAGE)).alias("log_msg"),
        F.lower(F.col("log_location")).alias("log_location"),
        (t == "ERROR").alias("is_error"),
        F.lit(user).alias("log_user"),
    )


def max_log_id(log: DataFrame) -> int:
    got = log.agg(F.max("log_id")).first()[0]
    return int(got) if got is not None else 0


def numbered_log_rows(
    requests: DataFrame, existing: DataFrame, clock: dt.datetime | None = None, user: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """(new log rows with request_id, rejected requests with reasons)."""
    spark = requests.sparkSession
    clock = clock or job_clock()
    user = user if user is not None else spark.sparkContext.sparkUser()
    classified = classify_requests(requests)
    accepted = classified.where(F.col("reasons").isNull()).drop("reasons")
    rejected = classified.where(F.col("reasons").isNotNull())
    base = max_log_id(existing)
    numbered = number_rows(accepted, "request_id", "_rank")
    rows = normalise(numbered, clock, user, carry=("request_id", "_rank"))
    rows = rows.withColumn("log_id", F.lit(base) + F.col("_rank")).drop("_rank")
    return rows.select("request_id", *LOGS.names), rejected


class AuditLog:
    """The ``logs`` table of a warehouse, written by one job at a time.

    Entries written by the job itself are few and known on the driver, so they are
    validated there and appended as one small file per call; the largest id is read
    once and then counted forward.
    """

    def __init__(self, warehouse: Warehouse, user: str | None = None, clock=job_clock):
        self.wh = warehouse
        self.user = user
        self.clock = clock
        self._last_id: int | None = None
        warehouse.ensure(LOGS)

    @property
    def spark(self) -> SparkSession:
        return self.wh.spark

    def table(self) -> DataFrame:
        return self.wh.table(LOGS.name)

    def write(self, entries: list[tuple[str, str | None, str]]) -> None:
        """Append ``(type, message, location)`` entries in order, normalised as events."""
        rows = []
        if self._last_id is None:
            self._last_id = max_log_id(self.table())
        now = self.clock()
        user = self.user if self.user is not None else self.spark.sparkContext.sparkUser()
        for log_type, message, location in entries:
            kind = (log_type or "").upper()
            if kind not in LOG_TYPES or location is None:
                raise ValueError(f"invalid log entry: {(log_type, message, location)!r}")
            self._last_id += 1
            msg = EMPTY_MESSAGE if message is None else message
            rows.append((self._last_id, now, kind, msg, location.lower(), kind == "ERROR", user))
        self.wh.append_rows(LOGS, rows)

    def info(self, location: str, *messages: str) -> None:
        self.write([("INFO", m, location) for m in messages])
