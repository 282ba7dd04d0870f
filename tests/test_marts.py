"""Mart rules on small hand-built tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrina.plans import marts

SALES = "date date, region string, material string, distr_chan string, quantity int, check_nm string, check_pos string"
PLAN = "date date, region string, matdirec string, quantity int, distr_chan string"
PRODUCT = "material int, asgrp int, brand int, matcateg string, matdirec int, txt string"
D = dt.date


def frames(spark, sales, plan, product):
    return (
        spark.createDataFrame(sales, SALES),
        spark.createDataFrame(plan, PLAN),
        spark.createDataFrame(product, PRODUCT),
    )


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


PRODUCTS = [(9, 1, 1, "A", 1, "nine"), (10, 1, 2, "B", 1, "ten"), (20, 1, 3, "C", 2, "twenty")]


def test_month_filter_and_any_year(spark):
    s, p, pr = frames(
        spark,
        [(D(2021, 5, 3), "R1", "9", "1", 5, "c1", "1"), (D(2022, 5, 3), "R1", "9", "1", 7, "c2", "1")],
        [(D(2021, 5, 1), "R1", "1", 10, "1")],
        PRODUCTS,
    )
    assert rows(marts.plan_fact_mart(s, p, pr, "202105"), "fact_qty") == [(5,)]
    assert rows(marts.plan_fact_mart(s, p, pr, "202105", any_year=True), "fact_qty") == [(12,)]


def test_unmatched_rows_and_full_reconcile(spark):
    s, p, pr = frames(
        spark,
        [
            (D(2021, 5, 3), "R1", "9", "1", 5, "c1", "1"),
            (D(2021, 5, 3), "R1", " 20 ", "2", 4, "c1", "2"),
            (D(2021, 5, 3), None, "9", "1", 1, "c9", "1"),
        ],
        [
            (D(2021, 5, 1), "R1", "03", 10, "1"),
            (D(2021, 5, 1), "R1", " 1", 8, "1"),
            (D(2021, 5, 1), "R2", "1", 6, "1"),
            (D(2021, 5, 1), None, "1", 6, "1"),
        ],
        PRODUCTS,
    )
    mart = rows(marts.plan_fact_mart(s, p, pr, "202105"), "region", "matdirec", "distr_chan", "plan_qty", "fact_qty", "top_material")
    assert mart == sorted([("R1", "03", "1", 10, 0, "9"), ("R1", " 1", "1", 8, 5, "9")], key=str)
    full = rows(
        marts.plan_fact_mart(s, p, pr, "202105", keep_unmatched=True),
        "region", "matdirec", "distr_chan", "plan_qty", "fact_qty", "top_material",
    )
    assert ("R2", "1", "1", 6, 0, marts.NO_BESTSELLER) in full
    assert ("R1", "2", "2", 0, 4, "9") in full
    assert (None, "1", "1", 6, 0, marts.NO_BESTSELLER) in full
    assert (None, "1", "1", 0, 1, marts.NO_BESTSELLER) in full
    assert len(full) == 6


def test_bestseller_ties_and_null_totals(spark):
    s, _, pr = frames(
        spark,
        [
            (D(2021, 5, 3), "R1", "10", "1", 5, "c1", "1"),
            (D(2021, 5, 3), "R1", "9", "1", 5, "c1", "2"),
            (D(2021, 5, 3), "R1", "09", "1", 5, "c1", "3"),
            (D(2021, 5, 3), "R2", "9", "1", None, "c2", "1"),
            (D(2021, 5, 3), "R2", "10", "1", -1, "c2", "2"),
            (D(2021, 5, 3), "R3", "9", "1", None, "c3", "1"),
        ],
        [],
        PRODUCTS,
    )
    got = rows(marts.region_bestseller(s, pr, "202105"), "region", "top_material", "top_qty")
    assert got == [("R1", "09", 5), ("R2", "10", -1), ("R3", "9", None)]


def test_duplicate_product_codes_join_twice(spark):
    s, p, pr = frames(
        spark,
        [(D(2021, 5, 3), "R1", "9", "1", 5, "c1", "1")],
        [(D(2021, 5, 1), "R1", "1", 10, "1")],
        PRODUCTS + [(9, 1, 7, "A", 1, "nine again")],
    )
    assert rows(marts.plan_fact_mart(s, p, pr, "202105"), "fact_qty", "pct_achieved") == [(10, 100.0)]


def test_trailing_window_is_inclusive(spark):
    s = spark.createDataFrame(
        [
            (D(2021, 4, 30), "R1", "9", "1", 1, "a", "1"),
            (D(2021, 5, 1), "R1", "9", "1", 2, "b", "1"),
            (D(2021, 8, 1), "R1", "9", "1", 4, "b", "2"),
            (D(2021, 8, 2), "R1", "9", "1", 8, "c", "1"),
            (D(2021, 6, 1), "R1", "9", "1", None, None, "1"),
        ],
        SALES,
    )
    assert rows(marts.sales_trailing_mart(s, "202108"), "qnt", "chk_cnt") == [(6, 1)]


def test_trailing_by_month_equals_single_months(spark, data_dir):
    s = spark.read.parquet(str(data_dir / "sf0.001" / "receipt_lines.parquet"))
    every = marts.sales_trailing_by_month(s, "202101", "202112")
    for month in ("202101", "202106", "202112"):
        one = marts.sales_trailing_mart(s, month)
        assert rows(every.where(F.col("month") == month).drop("month"), "*") == rows(one, "*")


def test_months_in_one_pass_equal_single_builds(spark, data_dir):
    d = data_dir / "sf0.001"
    s, p, pr = (spark.read.parquet(str(d / f"{n}.parquet")) for n in ("receipt_lines", "sales_plan", "product_dict"))
    many = marts.plan_fact_months(s, p, pr, ["202102", "202105", "202107"])
    for month in ("202102", "202105", "202107"):
        one = marts.plan_fact_mart(s, p, pr, month)
        assert rows(many.where(F.col("month") == month).drop("month"), "*") == rows(one, "*")


def test_any_year_takes_one_month(spark):
    s, p, pr = frames(spark, [], [], PRODUCTS)
    with pytest.raises(ValueError):
        marts.plan_fact_months(s, p, pr, ["202101", "202102"], any_year=True)


def test_approximate_receipt_counts_stay_within_bounds(spark, data_dir):
    s = spark.read.parquet(str(data_dir / "sf0.01" / "receipt_lines.parquet"))
    keys = ["region", "material", "distr_chan"]
    a = marts.sales_trailing_mart(s, "202108", approx=True).alias("a")
    e = marts.sales_trailing_mart(s, "202108").alias("e")
    cond = [F.col(f"a.{k}").eqNullSafe(F.col(f"e.{k}")) for k in keys]
    got = a.join(e, cond, "full_outer").select(
        F.col("a.chk_cnt").alias("x"), F.col("e.chk_cnt").alias("y"), F.col("a.qnt").eqNullSafe(F.col("e.qnt")).alias("q")
    ).collect()
    assert all(r.x is not None and r.y is not None and r.q for r in got)
    assert all(abs(r.x - r.y) <= max(0.15 * r.y, 2) for r in got)
    assert sum(abs(r.x - r.y) <= 0.05 * r.y for r in got) >= 0.99 * len(got)
