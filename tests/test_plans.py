"""Physical plans: one scan where one suffices, filters reaching the scan, partition
pruning, and no Python evaluation anywhere."""

import re

import pytest

from vitrina import jobs
from vitrina.plans import marts

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def executed_plan(df) -> str:
    """The final adaptive plan, after running the query."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def source(spark, data_dir, name):
    return spark.read.parquet(str(data_dir / "sf0.001" / f"{name}.parquet"))


def test_plan_fact_mart_scans_sales_once_with_pushed_dates(spark, data_dir):
    mart = marts.plan_fact_mart(
        source(spark, data_dir, "receipt_lines"),
        source(spark, data_dir, "sales_plan"),
        source(spark, data_dir, "product_dict"),
        "202105",
    )
    plan = executed_plan(mart)
    sales_scans = [line for line in plan.splitlines() if "receipt_lines" in line and "FileScan" in line]
    assert len(sales_scans) == 1
    assert "GreaterThanOrEqual(date,2021-05-01)" in sales_scans[0]
    assert "LessThan(date,2021-06-01)" in sales_scans[0]
    assert "ReusedExchange" in plan


def test_trailing_mart_reads_only_needed_columns(spark, data_dir):
    plan = executed_plan(marts.sales_trailing_mart(source(spark, data_dir, "receipt_lines"), "202108"))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "LessThanOrEqual(date,2021-08-01)" in scan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert "check_pos" not in schema


def test_partition_scan_prunes_partitions(spark, data_dir):
    df = jobs.sales_partition_scan(spark, str(data_dir / "sf0.001"), "202103")
    plan = executed_plan(df)
    assert re.search(r"PartitionFilters: \[[^\]]*part_id", plan)


@pytest.mark.parametrize(
    "name",
    [
        "plan_fact_mart",
        "plan_fact_report_channel_price",
        "sales_trailing_by_month",
        "text_caesar_shift",
        "dim_csv_rejects",
        "sales_key_check",
        "delta_key_conflicts",
        "distribution_skew",
    ],
)
def test_no_python_evaluation(spark, data_dir, name):
    plan = executed_plan(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_mart_over_loaded_sales_reads_one_partition(spark, data_dir, warehouse):
    from vitrina.plans import loads

    wh, log = warehouse
    loads.load_sales_full(wh, log, source(spark, data_dir, "receipt_lines"))
    rows = loads.month_rows(wh, "sales", ["202105"])
    plan = executed_plan(rows)
    assert re.search(r"PartitionFilters: \[[^\]]*part_id[^\]]*202105", plan)
    assert loads.partitions_for_months(loads.fact_partitions(), ["202105", "202201"]) == ["202105", "def"]
