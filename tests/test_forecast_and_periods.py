"""Forecasts and period counts: hand-worked rows, and their errors on delivered tables."""

import datetime as dt

import pytest

from compare import duck_connection
from vitrina import jobs
from vitrina.plans import analysis, periods
from vitrina.specs import PRODUCT, SALES

EXACT = """
WITH lines AS (
  SELECT strftime(date, '%Y%m') AS m, date, region, matdirec, distr_chan, quantity, check_nm
  FROM receipt_lines l JOIN product_dict p
    ON TRY_CAST(CASE WHEN regexp_full_match(trim(l.material, ' '), '[+-]?[0-9]+') THEN trim(l.material, ' ') END AS INT) = p.material
  WHERE year(date) = 2021
), copies AS (
  SELECT unnest([m, '2021Q' || quarter(date), '2021']) AS period, * FROM lines
)
SELECT period, concat_ws(',', CASE WHEN grouping(region) = 0 THEN 'region' END, CASE WHEN grouping(matdirec) = 0 THEN 'matdirec' END,
    CASE WHEN grouping(distr_chan) = 0 THEN 'distr_chan' END), region, matdirec, distr_chan, sum(quantity), count(DISTINCT check_nm)
FROM copies GROUP BY GROUPING SETS ((period), (period, region), (period, matdirec), (period, distr_chan), (period, region, matdirec),
    (period, region, distr_chan), (period, matdirec, distr_chan), (period, region, matdirec, distr_chan))
"""


def lines(spark, rows):
    return spark.createDataFrame([(d and dt.date.fromisoformat(d), "R1", m, "1", q, n, "1") for d, m, q, n in rows], SALES.schema)


@pytest.fixture()
def products(spark):
    return spark.createDataFrame([(7, 1, 1, "a", 3, "x"), (8, 1, 1, "a", None, "y")], PRODUCT.schema)


def test_forecast_is_the_median_of_earlier_months(spark, products):
    sold = [("2021-01-05", "7", 10, "a"), ("2021-02-05", " 7", 900, "b"), ("2021-04-09", "7", 20, "c"), ("2021-05-01", "7", 5, "d")]
    sold += [("2021-05-02", "8", None, "e"), (None, "7", 99, "f"), ("2021-06-30", "7", 1000, "g")]
    got = analysis.sales_forecast(lines(spark, sold), products, "202105", "202106")
    assert sorted((r.month, r.matdirec, r.forecast, r.actual) for r in got.fillna(0, ["matdirec"]).collect()) == [
        ("202105", 3, 15.0, 5),  # of 10, 900, 0 and 20
        ("202106", 0, 0.0, 0),
        ("202106", 3, 10.0, 1000),  # of 10, 900, 0, 20 and 5
    ]


@pytest.mark.parametrize("part", ["sf0.001", "odd", "sf0.01"])
def test_forecast_beats_the_month_before(spark, data_dir, part):
    rows = {(r.month, r.region, r.matdirec, r.distr_chan): r for r in jobs.sales_forecast(spark, str(data_dir / part), "202106").collect()}
    error = naive = 0
    for (month, *group), r in rows.items():
        if month > "202106":
            before = rows.get((f"{int(month) - 1}", *group))
            error += abs(r.forecast - r.actual)
            naive += abs((before.actual if before else 0) - r.actual)
    assert error <= 0.85 * naive


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
def test_period_counts_are_near_the_exact_ones(spark, data_dir, part):
    folder = str(data_dir / part)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in jobs.receipt_counts_by_period(spark, folder).collect()}
    want = {r[:5]: r[5:] for r in duck_connection(folder).execute(EXACT).fetchall()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] for k in want)
    errors = [(abs(got[k][1] - want[k][1]), want[k][1]) for k in want]
    assert all(e <= max(2, 0.15 * n) for e, n in errors)
    assert sum(e <= 0.05 * n for e, n in errors) >= 0.99 * len(errors)


def test_receipts_of_several_days_and_groups_count_once(spark, products):
    sold = [("2021-01-05", "7", 1, "a"), ("2021-01-06", "7", 1, "a"), ("2021-01-06", "8", 2, "a"), ("2021-02-01", "7", None, None)]
    daily = periods.daily_summaries(lines(spark, sold), products)
    got = {(r.period, r.grouped_by, r.matdirec): (r.qnt, r.chk_cnt) for r in periods.counts_by_period(daily, 2021).collect()}
    assert got["2021", "", None] == (4, 1) and got["202101", "matdirec", 3] == (2, 1)
    assert got["202101", "matdirec", None] == (2, 1) and got["202102", "", None] == (None, 0)
