"""The quarantine of a table's loads: what they refused, kept across later loads.

Each load has a number. Its refused rows become partitions of ``<table>_rejects``, so they
stay readable after every later load, and a load that refuses nothing removes nothing. A
later load closes a reject:

* it *resolves* it by holding a valid row with the reject's key;
* it *replaces* it by refusing a row with that key again, or by replacing the part of the
  table to which the reject's date belongs.

While there are earlier rejects, every load notes in ``<table>_reject_closings`` which of
their keys it holds and what it replaced. ``reject_history`` derives each reject's state from
these notes, so nothing that was written changes. A NULL in a key matches nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.specs import SALES, Column, TableSpec
from vitrina.warehouse import Warehouse, _lit, _q

#: The columns that identify a row of a table across loads.
KEYS = {SALES.name: ("check_nm", "check_pos")}
LOADS, LAST_NAME = "vitrina.loads", "vitrina.last_load"
NO_PARTITION = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a NULL partition


@dataclass(frozen=True)
class Window:
    """What a load replaced: rows dated from ``start`` up to ``end``, or all rows without them."""

    start: dt.date | None = None
    end: dt.date | None = None


def rejects_name(table: str) -> str:
    return f"{table}_rejects"


def _closings(spec: TableSpec) -> TableSpec:
    keys = tuple(c for c in spec.columns if c.name in KEYS.get(spec.name, ()))
    notes = ("window_start date", "window_end date", "everything boolean", "closed_by int", "resolved boolean")
    return TableSpec(f"{spec.name}_reject_closings", keys + tuple(Column(*n.split()) for n in notes))


def _next_load(wh: Warehouse, spec: TableSpec, name: str | None) -> int:
    """Number the load; a named load that runs again keeps its number."""
    table = rejects_name(spec.name)
    if not wh.exists(table):
        columns = TableSpec(table, tuple(c for c in spec.columns if c.name != spec.partition_by)).ddl()
        wh.spark.sql(
            f"CREATE TABLE {_q(wh.name(table))} ({columns}, reasons string, load_no int, part_id string) USING parquet "
            f"PARTITIONED BY (load_no, part_id) LOCATION {_lit(wh.new_path(table))}"
        )
    noted = wh.properties(table)
    last = int(noted.get(LOADS, 0))
    if name and noted.get(LAST_NAME) == name:
        return last
    wh.spark.sql(
        f"ALTER TABLE {_q(wh.name(table))} SET TBLPROPERTIES ({_lit(LOADS)} = '{last + 1}', {_lit(LAST_NAME)} = {_lit(name or '')})"
    )
    return last + 1


def keep_rejects(
    wh: Warehouse, spec: TableSpec, path: str, parts: list[str], window: Window | None = None, name: str | None = None
) -> int:
    """Add a load's refused rows to the quarantine and note which earlier ones it closes.

    ``path`` holds the load's rows in folders ``is_valid=.../part_id=...``, of which ``parts``
    have refused rows. Returns the load's number.
    """
    load = _next_load(wh, spec, name)
    table = _q(wh.name(rejects_name(spec.name)))
    earlier = wh.table(rejects_name(spec.name)).where(F.col("load_no") < load)
    if load > 1 and earlier.limit(1).count():
        _note_closings(wh, spec, path, earlier, window, load)
    if parts:
        added = " ".join(
            f"PARTITION (load_no = {load}, part_id = {_lit(p)}) LOCATION {_lit(f'{path}/is_valid=false/{spec.partition_by}={p}')}"
            for p in parts
        )
        wh.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {added}")
    return load


def _note_closings(wh: Warehouse, spec: TableSpec, path: str, earlier: DataFrame, window: Window | None, load: int) -> None:
    closings = _closings(spec)
    notes = wh.spark.createDataFrame([], closings.schema)
    if window:
        replaced = (*[None] * (len(closings.columns) - 5), window.start, window.end, window.start is None, load, False)
        notes = wh.spark.createDataFrame([replaced], closings.schema)
    key = list(KEYS.get(spec.name, ()))
    if key:
        refused = earlier.select(*key).dropna().distinct()
        rows = wh.spark.read.parquet(path).select(*key, F.col("is_valid").cast("string").alias("is_valid"))
        held = rows.join(refused, key, "left_semi").groupBy(*key).agg((F.max("is_valid") == "true").alias("resolved"))
        notes = notes.unionByName(held.withColumn("closed_by", F.lit(load)), allowMissingColumns=True)
    wh.append(closings, notes)


def reject_history(wh: Warehouse, spec: TableSpec) -> DataFrame:
    """Every reject with its ``load_no``, its ``state`` (open, replaced or resolved) and ``closed_by``.

    The first later load that closes a reject counts.
    """
    rejects = wh.table(rejects_name(spec.name))
    closings = _closings(spec)
    wh.ensure(closings)
    notes = wh.table(closings.name)
    key = list(KEYS.get(spec.name, ()))

    # one row for each load and date among the rejects, against the few loads that replaced a period
    periods = notes.where(F.col("everything").isNotNull()).select("window_start", "window_end", "everything", "closed_by")
    within = F.col("everything") | ((F.col("date") >= F.col("window_start")) & (F.col("date") < F.col("window_end")))
    dated = [F.col("load_no").alias("of_load"), F.col("date").alias("of_date")] if "date" in rejects.columns else []
    if dated:
        by_period = (
            rejects.select("load_no", "date").distinct().join(periods, within & (F.col("closed_by") > F.col("load_no")))
            .groupBy(*dated).agg(F.min("closed_by").alias("replaced_by"))
        )
        same = (F.col("load_no") == F.col("of_load")) & F.col("date").eqNullSafe(F.col("of_date"))
        rejects = rejects.join(by_period, same, "left").drop("of_load", "of_date")
    else:
        rejects = rejects.withColumn("replaced_by", F.lit(None).cast("int"))
    if key:
        first = F.min(F.struct("closed_by", "resolved")).alias("by_key")
        by_key = (
            rejects.select("load_no", *key).dropna().distinct().join(notes.where(F.col("everything").isNull()), key)
            .where(F.col("closed_by") > F.col("load_no")).groupBy("load_no", *key).agg(first)
        )
        rejects = rejects.join(by_key, ["load_no", *key], "left")
    else:
        rejects = rejects.withColumn("by_key", F.lit(None).cast("struct<closed_by int, resolved boolean>"))
    closed_by = F.least("replaced_by", "by_key.closed_by")
    resolved = (F.col("by_key.closed_by") == closed_by) & F.col("by_key.resolved")
    state = F.when(closed_by.isNull(), "open").when(resolved, "resolved").otherwise("replaced")
    shown = [c.name for c in spec.columns if c.name != spec.partition_by]
    return rejects.select("load_no", *shown, "reasons", state.alias("state"), closed_by.alias("closed_by"))
