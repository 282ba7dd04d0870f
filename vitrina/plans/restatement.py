"""What a late batch of receipt lines changes in plan-fact figures already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.audit import AuditLog
from vitrina.plans import loads, marts
from vitrina.plans.publish import mart_spec, publish_marts
from vitrina.warehouse import Warehouse

GROUP = ("month", "region", "matdirec", "distr_chan")
FIGURES = {"fact_qty": "fact", "pct_achieved": "pct", "top_material": "top"}


def changed_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Plan groups whose figures differ between two states of the monthly marts.

    A side that lacks the group has NULL figures. Both states meet in one aggregation,
    in which NULL keys are equal.
    """
    figures = F.struct(*FIGURES)
    sides = before.withColumn("late", F.lit(False)).unionByName(after.withColumn("late", F.lit(True)))
    both = sides.groupBy(*GROUP).agg(
        F.max("plan_qty").alias("plan_qty"),
        F.max(F.when(~F.col("late"), figures)).alias("before"),
        F.max(F.when(F.col("late"), figures)).alias("after"),
    )
    shown = [F.col(f"{side}.{c}").alias(f"{name}_{side}") for c, name in FIGURES.items() for side in ("before", "after")]
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(*GROUP, "plan_qty", *shown)


def restate(wh: Warehouse, log: AuditLog, batch: DataFrame, months: list[str]) -> DataFrame:
    """Apply ``batch`` to the loaded sales, rebuild the marts it changes, return the changes.

    A month that has no mart yet gets it as it stands before the batch; after it, only the
    marts with changed figures are published again. All others stay untouched.
    """

    def built() -> DataFrame:
        facts = (loads.month_rows(wh, t, months) for t in ("sales", "plan"))
        return marts.plan_fact_months(*facts, wh.table("product"), months).checkpoint()

    before = built()
    missing = [m for m in months if not wh.exists(mart_spec(m).name)]
    if missing:
        publish_marts(wh, log, missing, before.where(F.col("month").isin(missing)))
    loads.upsert(wh, log, loads.SALES_TABLE, batch, ["check_nm", "check_pos"])
    after = built()
    changes = changed_figures(before, after).checkpoint()
    changed = sorted(r.month for r in changes.select("month").distinct().collect())
    if changed:
        publish_marts(wh, log, changed, after.where(F.col("month").isin(changed)))
    return changes
