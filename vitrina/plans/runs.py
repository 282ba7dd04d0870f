"""Whole runs of the warehouse: the monthly refresh and the multi-month backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.audit import AuditLog
from vitrina.functions.months import month_first_day, months_between_keys, shift_months
from vitrina.plans import loads, marts
from vitrina.plans.publish import REPORT_VIEW, bind_report_view, mart_spec, publish_mart, publish_marts
from vitrina.specs import DIMENSIONS
from vitrina.warehouse import Warehouse

DIMENSION_FILES = {"product": "product.csv", "price": "price.csv", "region": "region.csv", "chanel": "chanel.csv"}


def load_dimensions(wh: Warehouse, log: AuditLog, dim_lines: DataFrame) -> dict[str, int]:
    """Load all four dimensions from their delivered files; any failure stops the run."""
    counts = {}
    for name, file_name in DIMENSION_FILES.items():
        lines = loads.file_lines(dim_lines, file_name)
        counts[name] = loads.load_dimension(wh, log, DIMENSIONS[name], lines).rows
    return counts


def build_month(wh: Warehouse, log: AuditLog, month: str, with_view: bool = True) -> int:
    """Build ``plan_fact_<month>`` over the loaded sales, plan and product tables."""
    mart = marts.plan_fact_mart(
        loads.month_rows(wh, "sales", [month]), loads.month_rows(wh, "plan", [month]), wh.table("product"), month
    )
    return publish_mart(wh, log, month, mart, with_view=with_view)


def warehouse_refresh(
    wh: Warehouse, log: AuditLog, sales: DataFrame, plan: DataFrame, dim_lines: DataFrame, month: str
) -> DataFrame:
    """Reload both facts and all four dimensions, then build the month's mart and view.

    Facts are loaded first, then dimensions, and all six tables switch to their new rows
    when the last load has succeeded; a load that fails leaves every earlier table as it
    was. A rerun replaces each table again and gives the same tables.
    """
    log.info("refresh", f"start refresh for {month}")
    with wh.together():
        loads.load_sales_full(wh, log, sales)
        loads.load_plan_full(wh, log, plan)
        load_dimensions(wh, log, dim_lines)
    build_month(wh, log, month)
    log.info("refresh", f"end refresh for {month}")
    return wh.table(REPORT_VIEW)


def mart_backfill(
    wh: Warehouse,
    log: AuditLog,
    sales: DataFrame,
    plan: DataFrame,
    dim_lines: DataFrame,
    first_month: str,
    last_month: str,
) -> DataFrame:
    """Reload the dimensions, load each month of both facts by partition, then build
    the plan-fact mart of every month; returns the marts tagged with their month.

    Each fact table is read once for the whole window and written once; every month
    then becomes its own partition of the table (one partition load per table and
    month, all before any mart). As the facts are new, the marts of all months are computed
    in one pass, with the month as one more grouping key, and written once; each
    month's folder is published as ``plan_fact_<month>``. A rerun replaces whole
    partitions and marts, so nothing is duplicated. The view ends bound to the last month.
    """
    first = month_first_day(first_month)
    end = shift_months(month_first_day(last_month), 1)
    months = months_between_keys(first, end)
    log.info("backfill", f"start backfill {months[0]}..{months[-1]}")
    load_dimensions(wh, log, dim_lines)
    loads.replace_months(wh, log, loads.SALES_TABLE, sales, first, end)
    loads.replace_months(wh, log, loads.PLAN_TABLE, plan, first, end)
    built = marts.plan_fact_months(
        loads.month_rows(wh, "sales", months), loads.month_rows(wh, "plan", months), wh.table("product"), months
    )
    publish_marts(wh, log, months, built)
    bind_report_view(wh, months[-1])
    log.info("backfill", f"end backfill {months[0]}..{months[-1]}")
    tagged = [wh.table(mart_spec(m).name).select(F.lit(m).alias("month"), *marts.MART_COLUMNS) for m in months]
    out = tagged[0]
    for t in tagged[1:]:
        out = out.unionByName(t)
    return out
