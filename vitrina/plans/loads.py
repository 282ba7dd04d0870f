"""Loads into the warehouse: whole-table replacement, month-partition replacement,
keyed upsert, partition exchange and dimension files.

Every load validates the incoming rows against the table's declared rules in the
same pass that writes them: rows are classified once and written once, partitioned
by validity and partition name, so the valid folders become the table and the
invalid ones go to its quarantine (see ``vitrina.plans.rejects``). Counts and
the names of the partitions written come from an ``Observation`` on that write, not
from a second pass. Publication happens only after the write succeeded, so a failed
load leaves the previous rows readable.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column as ColumnExpr
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vitrina.audit import AuditLog
from vitrina.functions.months import month_first_day, months_between_keys, shift_months
from vitrina.operators.layout import DEFAULT_PART, RangeSpec, route_by_list
from vitrina.operators.quality import conform, fill_omitted, rule_reasons
from vitrina.plans import key_index
from vitrina.plans.key_filter import split_by_keys
from vitrina.plans.rejects import NO_PARTITION, Window, keep_rejects
from vitrina.sources.delimited import parse_records, read_lines
from vitrina.specs import PLAN, PRICE, SALES, Column, TableSpec
from vitrina.warehouse import SMALL_TABLE, Warehouse, _lit, hashed_joins

# Declared partitions of the fact tables: the months of 2021 and a default.
FACT_YEAR_START = dt.date(2021, 1, 1)
FACT_YEAR_END = dt.date(2022, 1, 1)
PARTS_PROPERTY = "vitrina.partitions"

# List partitions of the price table by region code.
PRICE_LISTS = {"r001": ["R001"], "r002": ["R002"], "r003": ["R003"], "r004": ["R004"]}

SALES_TABLE = SALES.with_partition()
PLAN_TABLE = PLAN.with_partition()
PRICE_TABLE = PRICE.with_partition()
DEFAULT_REJECT_LIMIT = 10


class LoadRejected(RuntimeError):
    """The source held at least the allowed number of malformed rows; nothing was published."""


@dataclass
class LoadResult:
    table: str
    rows: int
    rejected: int
    partitions: list[str]


def fact_partitions() -> RangeSpec:
    return RangeSpec.monthly(FACT_YEAR_START, FACT_YEAR_END)


def declared_partitions(wh: Warehouse, table: str) -> RangeSpec:
    """The range partitions declared for the table, kept with its public name."""
    found = wh.properties(table).get(PARTS_PROPERTY)
    return RangeSpec.from_json(found) if found else fact_partitions()


def partitions_for_months(declared: RangeSpec, months: list[str]) -> list[str]:
    """Partitions that can hold rows dated in ``months``: the declared month
    partitions among them, plus the default when some month is not declared."""
    names = {n for n, _, _ in declared.ranges}
    parts = sorted(set(months) & names)
    if declared.default and any(m not in names for m in months):
        parts.append(declared.default)
    return parts


def month_rows(wh: Warehouse, table: str, months: list[str]) -> DataFrame:
    """A fact table restricted, by partition pruning, to the partitions of ``months``.

    A date filter alone cannot prune the derived month partitions, so the partition
    filter is added explicitly; the date filter of the mart still applies inside.
    """
    parts = partitions_for_months(declared_partitions(wh, table), months)
    return wh.table(table).where(F.col("part_id").isin(parts)).drop("part_id")


def declaration(parts: RangeSpec) -> dict[str, str]:
    """The table property that declares ``parts``."""
    return {PARTS_PROPERTY: parts.to_json()}


def _write_classified(wh: Warehouse, spec: TableSpec, rows: DataFrame) -> tuple[str, dict]:
    """Write rows carrying ``reasons`` and the partition column once, split by validity."""
    path = wh.new_path(spec.name)
    part = spec.partition_by
    ok = F.col("reasons").isNull()
    obs = Observation(f"load_{spec.name}")
    aggs = [F.count(F.lit(1)).alias("rows"), F.count(F.when(ok, 1)).alias("valid")]
    if part:
        aggs.append(F.collect_set(F.when(ok, F.col(part))).alias("parts"))
        aggs.append(F.collect_set(F.when(~ok, F.coalesce(F.col(part), F.lit(NO_PARTITION)))).alias("refused_parts"))
    out = wh.gathered(rows.withColumn("is_valid", ok), ["is_valid", *([part] if part else [])], spec.buckets).observe(obs, *aggs)
    wh.write_files(out, path, ["is_valid", *([part] if part else [])], "zstd", spec.bucket_by, spec.buckets)
    return path, obs.get


def _keep_rejects(wh: Warehouse, spec: TableSpec, path: str, got: dict, window: Window | None = None, name: str | None = None) -> None:
    """Add the refused rows of a write to the table's quarantine, with the tables that switch together."""
    wh.when_switched(lambda: keep_rejects(wh, spec, path, sorted(got.get("refused_parts") or []), window, name))


def replace_checked(
    wh: Warehouse, log: AuditLog | None, spec: TableSpec, rows: DataFrame, parts: RangeSpec, by: str, delivered: bool = False
) -> LoadResult:
    """Replace a whole table with the rows whose ``reasons`` are NULL; quarantine the rest.

    Rows go to the partition of ``parts`` that holds their column ``by``; those that none
    holds are quarantined for ``no_partition``. With ``delivered`` the quarantine also has
    that column of ``rows``.
    """
    location = f"load:{spec.name}"
    if log:
        log.info(location, f"start full load of {spec.name}")
    base = spec.without_partition()
    routed = rows.withColumn(spec.partition_by, parts.route(F.col(by)))
    if not parts.default:
        homeless = F.when(F.col(spec.partition_by).isNull(), F.lit("no_partition"))
        reasons = F.concat_ws(",", "reasons", homeless)
        routed = routed.withColumn("reasons", F.when(reasons != "", reasons))
    path, got = _write_classified(wh, spec, routed)
    valid, total = int(got["valid"]), int(got["rows"])
    folder = f"{path}/is_valid=true"
    if valid == 0:
        folder = wh.new_path(spec.name)
        wh.write_empty(base, folder)
    wh.publish(spec, folder, properties=declaration(parts))
    kept = TableSpec(spec.name, (*spec.columns, Column("delivered", "string")), spec.partition_by) if delivered else spec
    _keep_rejects(wh, kept, path, got, Window())
    if log:
        log.info(location, f"{spec.name} rows loaded: {valid}", f"end full load of {spec.name}")
    return LoadResult(spec.name, valid, total - valid, sorted(got.get("parts") or []))


def load_fact(
    wh: Warehouse, log: AuditLog | None, spec: TableSpec, source: DataFrame, parts: RangeSpec | None = None
) -> LoadResult:
    """Replace a fact table with the valid rows of ``source``, partitioned by their date.

    By default the table keeps its declared partitions; a new one gets the months of 2021.
    """
    if parts is None:
        parts = declared_partitions(wh, spec.name) if wh.exists(spec.name) else fact_partitions()
    base = spec.without_partition()
    rows = source.select(*base.names).withColumn("reasons", rule_reasons(base))
    return replace_checked(wh, log, spec, rows, parts, "date")


def load_sales_full(
    wh: Warehouse, log: AuditLog | None, source: DataFrame, parts: RangeSpec | None = None
) -> LoadResult:
    """Replace ``sales`` with the valid rows of the remote extract (see ``load_fact``)."""
    return load_fact(wh, log, SALES_TABLE, source, parts)


def load_plan_full(
    wh: Warehouse, log: AuditLog | None, source: DataFrame, parts: RangeSpec | None = None
) -> LoadResult:
    """Replace ``plan`` with the valid rows of the remote plan extract (see ``load_fact``)."""
    return load_fact(wh, log, PLAN_TABLE, source, parts)


def load_declared(
    wh: Warehouse,
    log: AuditLog | None,
    spec: TableSpec,
    source: DataFrame,
    parts: RangeSpec,
    by: str,
    defaults: dict[str, ColumnExpr] | None = None,
) -> LoadResult:
    """Replace a table of any declared shape with the rows of ``source`` that fit it.

    Columns that the source lacks get their default, all values are converted to the
    declared types, and rows are routed by the column ``by``. What does not fit is kept
    in ``<table>_rejects`` with the reasons and the row as delivered, in JSON.
    """
    filled = fill_omitted(source, defaults or {})
    as_json = F.to_json(F.struct(*source.columns))
    checked = conform(filled.withColumn("delivered", as_json), spec.without_partition())
    refused = F.col("reasons").isNotNull()
    if not parts.default:
        refused |= parts.route(F.col(by)).isNull()
    rows = checked.withColumn("delivered", F.when(refused, F.col("delivered")))
    return replace_checked(wh, log, spec, rows, parts, by, delivered=True)


def append_declared(wh: Warehouse, spec: TableSpec, rows: DataFrame, by: str) -> None:
    """Append rows of the declared types to a partitioned table.

    A row that no partition holds fails the whole append, which then changes nothing.
    """
    parts = declared_partitions(wh, spec.name)
    refusal = F.concat(F.lit(f"no partition of {spec.name} holds {by} = "), F.coalesce(F.col(by).cast("string"), F.lit("NULL")))
    part = F.coalesce(parts.route(F.col(by)), F.raise_error(refusal).cast("string"))
    wh.insert(spec, rows.withColumn(spec.partition_by, part))


def replace_months(
    wh: Warehouse,
    log: AuditLog | None,
    spec: TableSpec,
    source: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
) -> int:
    """Replace the month partitions from month(start) up to month(end) with the
    valid ``source`` rows dated in them; a window month without rows ends empty and
    all other partitions keep their files. Returns the table's total row count."""
    window = months_between_keys(start, end)
    if not window:
        raise ValueError("empty window of months")
    base = spec.without_partition()
    if not wh.exists(spec.name):
        wh.ensure(spec, properties=declaration(fact_partitions()))
    declared = declared_partitions(wh, spec.name)
    missing = [m for m in window if m not in declared.names()]
    if missing:
        raise ValueError(f"no declared partition for months {missing}")
    location = f"load:{spec.name}"
    if log:
        log.info(location, f"start loading months {window[0]}..{window[-1]} of {spec.name}")
    lo, hi = month_first_day(window[0]), shift_months(month_first_day(window[-1]), 1)
    rows = (
        source.select(*base.names)
        .where((F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(hi)))
        .withColumn("reasons", rule_reasons(base))
        .withColumn("part_id", declared.route(F.col("date")))
    )
    path, got = _write_classified(wh, spec, rows)
    wh.swap_partitions(spec, f"{path}/is_valid=true", list(got.get("parts") or []), window)
    _keep_rejects(wh, spec, path, got, Window(lo, hi))
    total = wh.table(spec.name).count()
    if log:
        log.info(location, f"{spec.name} rows after load: {total}", f"end loading months of {spec.name}")
    return total


def losing_partitions(table: DataFrame, keys: DataFrame, key: list[str], gaining: list[str]) -> DataFrame:
    """Partitions with a row of ``keys``, besides those in ``gaining``, which are not read."""
    others = table.where(~F.col("part_id").isin(gaining))
    return others.join(keys, key, "left_semi").select("part_id").distinct()


def upsert(
    wh: Warehouse, log: AuditLog | None, spec: TableSpec, batch: DataFrame, key: list[str], name: str | None = None
) -> int:
    """Delete table rows whose key is in the valid batch, then insert the batch.

    Only partitions that lose or gain rows are rewritten: the partitions gaining rows
    are those of the valid batch rows, others that lose rows come from a semi join of
    their keys with the batch keys; both are short lists of partition names. Keys
    compare as exact text; repeats of a key inside the batch are all inserted. If the table's
    keys are indexed (``vitrina.plans.key_index``), partitions that cannot hold a key of the
    batch are not read, and the index is brought up to date. A batch
    with a ``name`` that runs again right after itself quarantines its rejects once.
    Returns the table's total row count.
    """
    base = spec.without_partition()
    location = f"upsert:{spec.name}"
    if log:
        log.info(location, f"start upsert into {spec.name}")
    parts = declared_partitions(wh, spec.name)
    classified = batch.select(*base.names).withColumn("reasons", rule_reasons(base)).withColumn(
        "part_id", parts.route(F.col("date"))
    )
    stage_path, got = _write_classified(wh, TableSpec(f"{spec.name}_batch", spec.columns, spec.partition_by), classified)
    staged = wh.spark.read.option("basePath", stage_path).parquet(f"{stage_path}/is_valid=true") if int(got["valid"]) else None
    if staged is None:
        _keep_rejects(wh, spec, stage_path, got, name=name)
        return wh.table(spec.name).count()
    staged = staged.select(*base.names, F.col("part_id").cast("string"))
    # The batch's keys meet the other partitions, to see which lose rows, and then the rows to rewrite.
    keys = staged.select(*key)
    table = wh.table(spec.name)
    indexed = key_index.is_indexed(wh, spec, key)
    gaining = list(got.get("parts") or [])
    within = table.where(F.col("part_id").isin(key_index.partitions_with_keys(wh, spec, key, keys))) if indexed else table
    lines = table.count()
    # A small table is joined as it is; of a large one, only rows that may have one of the keys are.
    with hashed_joins(wh.spark), split_by_keys(keys, key, int(got["valid"]) if lines > SMALL_TABLE else 0) as split:
        losing = [r[0] for r in losing_partitions(split(within)[0], keys, key, gaining).collect()]
        touched = sorted({*losing, *gaining})
        possible, others = split(table.where(F.col("part_id").isin(touched)))
        kept = possible.join(keys, key, "left_anti").select(*spec.names).unionByName(others.select(*spec.names))
        new_rows = kept.unionByName(staged.select(*spec.names))
        stats = wh.write_version(
            spec.name, new_rows, spec.partition_by, bucket_by=spec.bucket_by, buckets=spec.buckets, lines=lines
        )
    wh.swap_partitions(spec, stats.path, stats.partitions, touched)
    _keep_rejects(wh, spec, stage_path, got, name=name)
    if indexed:
        wh.when_switched(lambda: key_index.index_keys(wh, spec, key))
    total = wh.table(spec.name).count()
    if log:
        log.info(location, f"{spec.name} rows after upsert: {total}", f"end upsert into {spec.name}")
    return total


def exchange_partition(wh: Warehouse, spec: TableSpec, part: str, staging: str) -> None:
    """Swap partition ``part`` of ``spec`` with the unpartitioned table ``staging``.

    Every staged row must lie inside the partition's declared range (a NULL date
    does not); otherwise nothing changes. Both tables switch after all else is ready. Should the
    process end between the two switches, the former rows are still in the newest of the
    table's ``superseded`` stored tables.
    """
    declared = declared_partitions(wh, spec.name)
    bounds = {n: (lo, hi) for n, lo, hi in declared.ranges}
    if part not in bounds:
        raise ValueError(f"partition {part} is not a declared range")
    lo, hi = bounds[part]
    outside = wh.table(staging).where(
        F.col("date").isNull() | (F.col("date") < F.lit(lo)) | (F.col("date") >= F.lit(hi))
    )
    if outside.limit(1).count():
        raise ValueError(f"staged rows outside partition {part}")
    staged_folder = wh.location(staging)
    base = TableSpec(staging, spec.without_partition().columns)
    if part in wh.partitions(spec.name):
        former = wh.location(wh.stored(spec.name), f"`{spec.partition_by}` = {_lit(part)}")
    else:
        former = wh.new_path(staging)
        wh.write_empty(base, former)
    with wh.together():
        wh.set_partitions(spec, {part: staged_folder})
        wh.publish(base, former)


def load_dimension(
    wh: Warehouse,
    log: AuditLog | None,
    spec: TableSpec,
    lines: DataFrame,
    header: bool = True,
    reject_limit: int = DEFAULT_REJECT_LIMIT,
) -> LoadResult:
    """Replace a dimension from the lines of its delivered file (``line_no``, ``line``).

    Line 1 is the header when ``header``. Lines breaking the format or a declared
    rule are counted on the write itself; with ``reject_limit`` or more of them the
    load fails before publishing, so the old rows stay.
    """
    location = f"load:{spec.name}"
    if log:
        log.info(location, f"start loading {spec.name} from file")
    body = lines.where(F.col("line_no") > 1) if header else lines
    parsed = parse_records(body.select("line_no", "line"), spec)
    table_spec = PRICE_TABLE if spec.name == "price" else spec
    if spec.name == "price":
        parsed = route_by_list(parsed, "region", PRICE_LISTS, DEFAULT_PART)
    obs = Observation(f"dim_{spec.name}")
    counted = parsed.observe(
        obs, F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("reasons").isNotNull(), 1)).alias("rejected")
    ).where(F.col("reasons").isNull())
    stats = wh.write_version(spec.name, counted.select(*table_spec.names), table_spec.partition_by)
    got = obs.get
    rejected = int(got["rejected"])
    if rejected >= reject_limit:
        if log:
            log.write([("ERROR", f"{spec.name}: {rejected} rejected lines, limit {reject_limit}", location)])
        raise LoadRejected(f"{spec.name}: {rejected} rejected lines (limit {reject_limit})")
    folder = stats.path
    if stats.rows == 0 and table_spec.partition_by is None:
        folder = wh.new_path(spec.name)
        wh.write_empty(spec, folder)
    wh.publish(table_spec, folder)
    if log:
        log.info(location, f"{spec.name} rows loaded: {stats.rows}", f"end loading {spec.name}")
    return LoadResult(spec.name, stats.rows, rejected, stats.partitions)


def load_dimension_file(
    wh: Warehouse,
    log: AuditLog | None,
    spec: TableSpec,
    path: str,
    header: bool = True,
    reject_limit: int = DEFAULT_REJECT_LIMIT,
) -> LoadResult:
    """Replace a dimension from the delimited file at ``path`` (see ``load_dimension``)."""
    return load_dimension(wh, log, spec, read_lines(wh.spark, path), header, reject_limit)


def split_default_partition(wh: Warehouse, spec: TableSpec, name: str, start: dt.date, end: dt.date) -> None:
    """Move ``[start, end)`` out of the default partition into partition ``name``.

    Only the default partition's rows are read (partition pruning) and rewritten,
    into the default and the new partition; the range is added to the declared
    partitions. A range overlapping a declared partition is refused.
    """
    table, key = spec.name, spec.partition_by
    declared = declared_partitions(wh, table)
    extended = declared.with_range(name, start, end)
    default_rows = wh.table(table).where(F.col(key) == declared.default)
    rerouted = default_rows.withColumn(key, extended.route(F.col("date")))
    stats = wh.write_version(table, rerouted, key)
    wh.swap_partitions(spec, stats.path, stats.partitions, [declared.default, name], declaration(extended))


def valid_rows_in_month(rows: DataFrame, month: str) -> DataFrame:
    """Rows dated in ``month`` that pass the sales table's rules."""
    first = month_first_day(month)
    in_month = (F.col("date") >= F.lit(first)) & (F.col("date") < F.lit(shift_months(first, 1)))
    return rows.where(in_month & rule_reasons(SALES).isNull())


def file_lines(dim_lines: DataFrame, file_name: str) -> DataFrame:
    """The lines of one delivered file from a table of (file_name, line_no, line)."""
    return dim_lines.where(F.col("file_name") == file_name).select("line_no", "line")
