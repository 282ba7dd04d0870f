"""Backlogs of delivered dimension files: which files a load refuses, and what prices held when.

A backlog has one row per line of every delivered file (``delivery_id``, ``file_name``,
``line_no``, ``line``); line 1 is the header. All files are checked in one pass, as rows
of one table, however many there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.audit import AuditLog, job_clock, max_log_id, normalise
from vitrina.operators.sequence import number_rows
from vitrina.plans.loads import DEFAULT_REJECT_LIMIT, load_dimension_file
from vitrina.sources.delimited import parse_records, read_lines
from vitrina.specs import DIMENSIONS, LOGS, PRICE, Column, TableSpec
from vitrina.warehouse import Warehouse

IS_RECORD = "line_no > 1"


def file_checks(backlog: DataFrame, specs: dict[str, TableSpec]) -> DataFrame:
    """Accepted and rejected records of each delivered file, also of one without records.

    ``specs`` maps file names to the shape of their table; other files are left out.
    """
    checked = [
        parse_records(backlog.where(F.col("file_name") == name), spec).select("delivery_id", "file_name", "line_no", "reasons")
        for name, spec in specs.items()
    ]
    return reduce(DataFrame.unionByName, checked).groupBy("delivery_id", "file_name").agg(
        F.count_if(F.expr(IS_RECORD) & F.col("reasons").isNull()).alias("accepted"),
        F.count_if(F.expr(IS_RECORD) & F.col("reasons").isNotNull()).alias("rejected"),
    )


OUTCOMES = TableSpec(
    "dimension_deliveries",
    (
        Column("delivery_id", "bigint"),
        Column("table_name", "string"),
        Column("accepted", "bigint"),
        Column("rejected", "bigint"),
        Column("loaded", "boolean"),
        Column("in_force", "boolean"),
    ),
)


def load_backlog(
    wh: Warehouse,
    log: AuditLog | None,
    folder: str,
    specs: dict[str, TableSpec] = DIMENSIONS,
    reject_limit: int = DEFAULT_REJECT_LIMIT,
) -> DataFrame:
    """Bring the dimension tables up to date with a backlog of files, as if loaded in turn.

    ``folder`` has the files as ``delivery_id=<n>/file_name=<table>.csv``. A file with
    ``reject_limit`` or more malformed lines is refused. As every load replaces its whole
    table, only the last accepted file of each table is loaded, all tables at once. The
    outcome of every file is kept in the table ``dimension_deliveries`` and returned.
    """
    lines = read_lines(wh.spark, folder)
    checks = file_checks(lines, {f"{name}.csv": spec for name, spec in specs.items()})
    loaded = F.col("rejected") < reject_limit
    number = F.col("delivery_id").cast("bigint")
    latest = F.max(F.when(loaded, number)).over(Window.partitionBy("file_name"))  # one row for each file
    outcomes = checks.select(
        number.alias("delivery_id"),
        F.regexp_replace("file_name", r"\.csv\z", "").alias("table_name"),
        "accepted",
        "rejected",
        loaded.alias("loaded"),
        F.coalesce(number == latest, F.lit(False)).alias("in_force"),
    )
    written = wh.write_version(OUTCOMES.name, outcomes)
    result = wh.spark.read.schema(OUTCOMES.schema).parquet(written.path)
    with wh.together():
        for row in result.where("in_force").orderBy("table_name").collect():  # one for each table
            path = f"{folder}/delivery_id={row.delivery_id}/file_name={row.table_name}.csv"
            load_dimension_file(wh, log, specs[row.table_name], path, reject_limit=reject_limit)
        wh.publish(OUTCOMES, written.path)
    return wh.table(OUTCOMES.name)


def price_history(backlog: DataFrame, file_name: str = "price.csv", reject_limit: int = DEFAULT_REJECT_LIMIT) -> DataFrame:
    """When each price was in force: one row per price and unbroken run of files listing it.

    Every accepted file replaces the whole price list before it, so a price ends at the
    first accepted file without it (``to_delivery``, NULL while in force). A file with
    ``reject_limit`` or more malformed lines counts as not delivered.
    """
    accepted = file_checks(backlog, {file_name: PRICE}).where(F.col("rejected") < reject_limit)
    files = number_rows(accepted.select("delivery_id"), "delivery_id", "turn")
    prices = parse_records(backlog.where((F.col("file_name") == file_name) & F.expr(IS_RECORD)), PRICE)
    listed = prices.where(F.col("reasons").isNull()).select("delivery_id", *PRICE.names).distinct().join(files, "delivery_id")
    # Files in a row have equal differences between their turn and the price's own count.
    turns = Window.partitionBy(*PRICE.names).orderBy("turn")
    runs = (
        listed.withColumn("run", F.col("turn") - F.row_number().over(turns))
        .groupBy(*PRICE.names, "run")
        .agg(F.min("delivery_id").alias("from_delivery"), (F.max("turn") + 1).alias("turn"))
    )
    ends = files.select("turn", F.col("delivery_id").alias("to_delivery"))
    return runs.join(ends, "turn", "left").select(*PRICE.names, "from_delivery", "to_delivery")


def refused_load_rows(
    backlog: DataFrame, existing: DataFrame, specs: dict[str, TableSpec], reject_limit: int = DEFAULT_REJECT_LIMIT
) -> DataFrame:
    """One ERROR log row, with its ``delivery_id``, per file that a load refuses.

    Ids follow the largest id of ``existing``, in order of delivery and file name.
    """
    refused = file_checks(backlog, specs).where(F.col("rejected") >= reject_limit)
    numbered = number_rows(refused.withColumn("file", F.struct("delivery_id", "file_name")), "file", "rank")
    events = numbered.select(
        "delivery_id",
        (F.col("rank") + max_log_id(existing)).alias("log_id"),
        F.lit("ERROR").alias("log_type"),
        F.concat(F.col("rejected").cast("string"), F.lit(" rows rejected")).alias("log_msg"),
        F.regexp_replace("file_name", r"\.csv\z", "").alias("log_location"),
    )
    user = backlog.sparkSession.sparkContext.sparkUser()
    return normalise(events, job_clock(), user, carry=("delivery_id", "log_id")).select("delivery_id", *LOGS.names)
