"""Quantities and receipt counts of any period, from summaries kept by day.

A day's summary has one row per region, product direction and channel: the quantity sold and
a sketch of the receipt numbers. Sketches of several days or groups merge into that of all
their receipts, so a receipt counts once however many lines, groups or days it has. The
table's size depends on days and groups, not on lines, and a new day only adds rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.plans.marts import join_products
from vitrina.specs import Column, TableSpec

GROUP = ("region", "matdirec", "distr_chan")
#: 2^13 registers: a standard error near 0.9 %, in up to 8 KB a group and day.
REGISTERS = 13

DAILY = TableSpec(
    "sales_daily",
    (
        Column("date", "date"),
        Column("region", "string"),
        Column("matdirec", "int"),
        Column("distr_chan", "string"),
        Column("qnt", "bigint"),
        Column("receipts", "binary"),
    ),
)


def daily_summaries(sales: DataFrame, product: DataFrame) -> DataFrame:
    """Summaries of all days on which listed products were sold."""
    lines = join_products(sales.where(F.col("date").isNotNull()), product)
    return lines.groupBy("date", "region", F.col("p_matdirec").alias("matdirec"), "distr_chan").agg(
        F.sum("quantity").alias("qnt"), F.hll_sketch_agg("check_nm", F.lit(REGISTERS)).alias("receipts")
    )


def counts_by_period(daily: DataFrame, year: int) -> DataFrame:
    """Every month, quarter and the whole of ``year``, grouped by any of region, direction and channel.

    Days are merged to months first; only those are copied to their periods and groupings.
    """
    merged = [F.sum("qnt").alias("qnt"), F.hll_union_agg("receipts").alias("receipts")]
    first = F.trunc("date", "month")
    in_year = (F.col("date") >= F.lit(f"{year}-01-01").cast("date")) & (F.col("date") < F.lit(f"{year + 1}-01-01").cast("date"))
    months = daily.where(in_year).groupBy(first.alias("first"), *GROUP).agg(*merged)
    names = F.array(
        F.date_format("first", "yyyyMM"), F.concat(F.date_format("first", "yyyy"), F.lit("Q"), F.quarter("first")), F.date_format("first", "yyyy")
    )
    grouped = [F.when(F.grouping(c) == 0, F.lit(c)) for c in GROUP]
    cube = months.withColumn("period", F.explode(names)).cube("period", *GROUP).agg(
        F.concat_ws(",", *grouped).alias("grouped_by"), F.grouping("period").alias("all_periods"), *merged
    )
    return cube.where("all_periods = 0").select("period", "grouped_by", *GROUP, "qnt", F.hll_sketch_estimate("receipts").alias("chk_cnt"))
