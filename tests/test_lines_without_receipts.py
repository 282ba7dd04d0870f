"""Many lines without a receipt number are worked on by several tasks."""

import datetime as dt

from pyspark.sql import functions as F

from vitrina.plans import marts, restatement
from vitrina.plans.loads import load_plan_full, load_sales_full
from vitrina.specs import PLAN, PRODUCT, SALES


def test_trailing_marts_spread_lines_without_a_receipt(spark):
    day = F.date_add(F.lit("2021-03-01").cast("date"), (F.col("id") % 60).cast("int"))
    lines = spark.range(6000).select(
        day.alias("date"), F.lit("R1").alias("region"), F.lit("7").alias("material"), F.lit("1").alias("distr_chan"),
        (F.col("id") % 3).cast("int").alias("quantity"), F.lit(None).cast("string").alias("check_nm"), F.lit("1").alias("check_pos"),
    )
    plan = marts.sales_trailing_by_month(lines, "202104", "202106")
    got = {r.month: (r.qnt, r.chk_cnt) for r in plan.collect()}
    want = {m: marts.sales_trailing_mart(lines, m).first() for m in ("202104", "202105", "202106")}
    assert got == {m: (r.qnt, r.chk_cnt) for m, r in want.items()}
    tasks = lines.repartition(8, F.hash("date", "quantity")).select(F.spark_partition_id().alias("t")).distinct().count()
    assert tasks > 4 and "spread" in plan._jdf.queryExecution().executedPlan().toString()


def test_restatement_leaves_unchanged_marts_untouched(spark, warehouse):
    wh, log = warehouse
    sold = [(dt.date(2021, m, 2), "R1", "7", "1", 3, f"n{m}", "1") for m in (1, 2)]
    load_sales_full(wh, log, spark.createDataFrame(sold, SALES.schema))
    load_plan_full(wh, log, spark.createDataFrame([(dt.date(2021, m, 1), "R1", "3", 5, "1") for m in (1, 2)], PLAN.schema))
    spark.createDataFrame([(7, 1, 1, "a", 3, "x")], PRODUCT.schema).write.parquet(f"{wh.root}/products")
    wh.view("product", f"SELECT * FROM parquet.`{wh.root}/products`")
    months = ["202101", "202102"]
    late = spark.createDataFrame([(dt.date(2021, 2, 2), "R1", "7", "1", 4, "n2", "1")], SALES.schema)
    assert [r.month for r in restatement.restate(wh, log, late, months).collect()] == ["202102"]
    kept = [wh.location(f"plan_fact_{m}") for m in months]
    assert restatement.restate(wh, log, late.limit(0), months).count() == 0
    assert [wh.location(f"plan_fact_{m}") for m in months] == kept
