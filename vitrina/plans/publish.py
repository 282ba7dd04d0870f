"""Publishing marts: a rebuilt table per month, a view over the month built last,
and INFO log rows around each build."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.audit import AuditLog
from vitrina.plans.marts import MART_COLUMNS, REPORT_COLUMNS, report_lookups
from vitrina.specs import Column, TableSpec
from vitrina.warehouse import Warehouse, _q

MART_SPEC_COLUMNS = (
    Column("region", "string"),
    Column("matdirec", "string"),
    Column("distr_chan", "string"),
    Column("plan_qty", "bigint"),
    Column("fact_qty", "bigint"),
    Column("pct_achieved", "double"),
    Column("top_material", "string"),
)

TRAILING_SPEC = TableSpec(
    "mart",
    (
        Column("region", "string"),
        Column("material", "string"),
        Column("distr_chan", "string"),
        Column("qnt", "bigint"),
        Column("chk_cnt", "bigint"),
    ),
)

REPORT_VIEW = "v_plan_fact"


def mart_spec(month: str) -> TableSpec:
    return TableSpec(f"plan_fact_{month}", MART_SPEC_COLUMNS)


def report_sql(wh: Warehouse, mart: str) -> str:
    """SQL of the reporting view over a published mart, from the report's lookups."""
    code = "CASE WHEN trim(top_material) RLIKE '^[+-]?[0-9]+\\\\z' THEN try_cast(trim(top_material) AS INT) END"
    rows = f"(SELECT *, {code} AS top_code FROM {_q(wh.name(mart))})"
    for look in report_lookups():
        shown = ", ".join(f"{c} AS {name}" for name, c in {**look.keys, **look.adds}.items())
        rows += f" JOIN (SELECT {shown} FROM {_q(wh.name(look.table))}) USING ({', '.join(look.keys)})"
    return f"SELECT {', '.join(REPORT_COLUMNS)} FROM {rows}"


def ordered_mart(mart: DataFrame) -> DataFrame:
    """Mart rows ordered by region, direction and channel (NULLs last) for storage.

    A mart has one row per plan group, so this global sort is a small range shuffle.
    """
    keys = [F.asc_nulls_last(c) for c in ("region", "matdirec", "distr_chan")]
    return mart.select(*MART_COLUMNS).orderBy(*keys)


def publish_mart(wh: Warehouse, log: AuditLog, month: str, mart: DataFrame, with_view: bool = True) -> int:
    """Replace ``plan_fact_<month>`` with ``mart``, log start/count/end, rebind the view.

    Rerunnable: a second run for the same month writes a new version and repoints the
    table, leaving the same rows.
    """
    location = f"plan_fact_mart:{month}"
    log.info(location, f"start building plan_fact_{month}")
    stats = wh.replace(mart_spec(month), ordered_mart(mart))
    log.info(location, f"plan_fact_{month} rows: {stats.rows}", f"end building plan_fact_{month}")
    if with_view:
        bind_report_view(wh, month)
    return stats.rows


def publish_marts(wh: Warehouse, log: AuditLog, months: list[str], marts_df: DataFrame) -> dict[str, int]:
    """Publish several months' marts (with a ``month`` column) from one write.

    The rows are written once, partitioned by month, and each month's folder becomes
    its own ``plan_fact_<month>`` table; a month without rows gets an empty version.
    """
    log.write([("INFO", f"start building plan_fact_{m}", f"plan_fact_mart:{m}") for m in months])
    stats = wh.write_version("plan_fact_months", marts_df.select("month", *MART_COLUMNS), "month")
    counts = {}
    per_month = {}
    if stats.rows:
        written = wh.spark.read.parquet(stats.path).groupBy(F.col("month").cast("string")).count().collect()
        per_month = {r[0]: r[1] for r in written}
    for m in months:
        spec = mart_spec(m)
        folder = f"{stats.path}/month={m}"
        if m not in stats.partitions:
            folder = wh.new_path(spec.name)
            wh.write_empty(spec, folder)
        wh.publish(spec, folder)
        counts[m] = int(per_month.get(m, 0))
    log.write(
        [
            entry
            for m in months
            for entry in (
                ("INFO", f"plan_fact_{m} rows: {counts[m]}", f"plan_fact_mart:{m}"),
                ("INFO", f"end building plan_fact_{m}", f"plan_fact_mart:{m}"),
            )
        ]
    )
    return counts


def bind_report_view(wh: Warehouse, month: str) -> None:
    for dim in ("region", "chanel", "product", "price"):
        if not wh.exists(dim):
            return
    wh.view(REPORT_VIEW, report_sql(wh, mart_spec(month).name))


def publish_trailing(wh: Warehouse, log: AuditLog, month: str, mart: DataFrame) -> int:
    location = f"sales_trailing_mart:{month}"
    log.info(location, f"start building mart for {month}")
    stats = wh.replace(TRAILING_SPEC, mart)
    log.info(location, f"mart rows: {stats.rows}", f"end building mart for {month}")
    return stats.rows

