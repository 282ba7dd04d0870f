"""Hand-worked cases: price history, refused loads, restated figures, text with line breaks."""

import pytest

from vitrina.plans import deliveries, marts, restatement
from vitrina.session import fresh_dir
from vitrina.sources.delimited import read_exported, write_records
from vitrina.specs import LOGS, PRICE

BACKLOG = "delivery_id long, file_name string, line_no int, line string"
HEADER = "material;region;distr_chan;price"


def backlog(spark, files, name="price.csv"):
    rows = [(d, name, n, line) for d, lines in files.items() for n, line in enumerate([HEADER, *lines], 1)]
    return spark.createDataFrame(rows, BACKLOG)


def test_price_that_drops_out_and_returns_has_two_runs(spark):
    broken = ["not;a;price"] * 10  # made up for the test: enough malformed lines to refuse the file
    files = {2: ["1;R1;1;5", "1;R1;1;5", "2;R1;1;"], 3: broken, 5: ["1;R1;1;5"], 7: [], 9: ["1;R1;1;5", "2;R1;1;"]}
    got = deliveries.price_history(backlog(spark, files)).collect()
    assert sorted(map(tuple, got), key=lambda r: (r[0], r[4])) == [
        (1, "R1", "1", 5, 2, 7),
        (1, "R1", "1", 5, 9, None),
        (2, "R1", "1", None, 2, 5),
        (2, "R1", "1", None, 9, None),
    ]


def test_refused_loads_are_numbered_after_the_log(spark):
    files = {4: ["x"] * 12, 1: ["x"] * 10, 2: ["x"] * 9, 3: ["1;R1;1;5"] * 20}
    empty = spark.createDataFrame([], LOGS.schema)
    rows = deliveries.refused_load_rows(backlog(spark, files), empty, {"price.csv": PRICE}).collect()
    got = sorted((r.delivery_id, r.log_id, r.log_type, r.log_msg, r.log_location, r.is_error) for r in rows)
    assert got == [(1, 1, "ERROR", "10 rows rejected", "price", True), (4, 2, "ERROR", "12 rows rejected", "price", True)]


def test_only_changed_figures_are_reported(spark):
    schema = "month string, region string, matdirec string, distr_chan string, plan_qty long, fact_qty long, pct_achieved double, top_material string"
    same, gone = ("202101", None, "1", "1", 10, 5, 50.0, "a"), ("202101", "R1", "1", "1", 10, 5, 50.0, "a")
    old, new = ("202102", "R1", None, "1", 0, 5, None, "a"), ("202102", "R1", None, "1", 0, 6, None, "b")
    got = restatement.changed_figures(spark.createDataFrame([same, gone, old], schema), spark.createDataFrame([same, new], schema))
    assert sorted(map(tuple, got.collect())) == [
        ("202101", "R1", "1", "1", 10, 5, None, 50.0, None, "a", None),
        ("202102", "R1", None, "1", 0, 5, 6, None, None, "a", "b"),
    ]


def test_line_breaks_survive_export(spark):
    rows = [(1, "a\nb", "c\rd", 5), (2, "e\r\n", "", None), (None, None, ' "q";', -3), (None, None, None, None)]
    path = fresh_dir(spark, "test-export")
    write_records(spark.createDataFrame(rows, PRICE.schema), PRICE, path)
    assert sorted(map(tuple, read_exported(spark, path, PRICE).collect()), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("by_channel, prices", [(False, [7, 8]), (True, [8])])
def test_report_looks_up_names_and_prices(spark, by_channel, prices):
    mart = spark.createDataFrame(
        [("R1", "1", "2", 10, 5, 50.0, " 09"), ("R2", "1", "2", 10, 5, 50.0, "9")],
        "region string, matdirec string, distr_chan string, plan_qty long, fact_qty long, pct_achieved double, top_material string",
    )
    got = marts.plan_fact_report(
        mart,
        spark.createDataFrame([("R1", "North")], "region string, txt string"),
        spark.createDataFrame([("2", "Shop")], "distr_chan string, txtsh string"),
        spark.createDataFrame([(9, 3, "Soap")], "material int, brand int, txt string"),
        spark.createDataFrame([(9, "R1", "1", 7), (9, "R1", "2", 8), (9, "R2", "2", 9)], PRICE.schema),
        price_by_channel=by_channel,
    )
    assert sorted(map(tuple, got.collect())) == [("R1", "North", "1", "2", "Shop", 50.0, " 09", 3, "Soap", p) for p in prices]


def test_receipt_values(spark):
    sales = spark.sql(
        """SELECT date'2021-05-01' date, * FROM VALUES ('R1', ' 9', '1', 2, 'a', '1'), ('R1', '9', '1', 1, 'b', '1'),
        ('R1', '9', '1', NULL, 'c', '1'), ('R1', '9', '1', 1, NULL, '1'), (NULL, '9', '1', 1, 'd', '1')
        AS t(region, material, distr_chan, quantity, check_nm, check_pos)"""
    )
    price = spark.createDataFrame([(9, "R1", "1", 5), (9, "R1", "1", 4), (9, "R1", "1", None)], PRICE.schema)
    got = sorted(map(tuple, marts.receipt_value_mart(sales, price, "202108").collect()), key=str)
    assert got == [("R1", "1", 20, 2, 10.0, 1), (None, "1", None, 0, None, 1)]
