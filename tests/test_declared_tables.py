"""Tables of declared shape, dimension files by path, and the serving layer."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import diff, duck_connection
from vitrina import jobs
from vitrina.operators.layout import RangeSpec
from vitrina.plans import loads, serving
from vitrina.plans.deliveries import load_backlog
from vitrina.specs import DIMENSIONS, PRICE, REGION, Column, TableSpec

PAID = TableSpec(
    "paid",
    (Column("id", "int", not_null=True), Column("day", "date"), Column("amount", "decimal(6,2)"), Column("note", "string", max_len=3)),
).with_partition()
MONTHS = RangeSpec.monthly(dt.date(2022, 1, 1), dt.date(2022, 3, 1), default=None)


def test_declared_load_converts_fills_and_refuses(spark, warehouse):
    wh, log = warehouse
    source = spark.createDataFrame(
        [("1", "2022-01-31", 1.005), ("2", "2022-02-01", None), ("3", "2022-03-01", 1.0), ("4", None, 1.0), ("x", "2022-01-01", 12345.0), (None, "2022-01-01", 0.0)],
        "id string, day string, amount double",
    )
    result = loads.load_declared(wh, log, PAID, source, MONTHS, "day", {"note": F.lit("new")})
    assert (result.rows, result.rejected) == (2, 4)
    assert sorted(map(tuple, wh.table("paid").collect())) == [
        (1, dt.date(2022, 1, 31), Decimal("1.01"), "new", "202201"),
        (2, dt.date(2022, 2, 1), None, "new", "202202"),
    ]
    refused = {r.delivered: r.reasons for r in wh.table("paid_rejects").collect()}
    assert refused == {
        '{"id":"3","day":"2022-03-01","amount":1.0}': "no_partition",
        '{"id":"4","amount":1.0}': "no_partition",
        '{"id":"x","day":"2022-01-01","amount":12345.0}': "id:type,amount:type",
        '{"day":"2022-01-01","amount":0.0}': "id:null",
    }


def test_append_adds_all_rows_or_none(spark, warehouse):
    wh, log = warehouse
    rows = spark.createDataFrame([(1, dt.date(2022, 1, 5), Decimal(1), "a")], "id int, day date, amount decimal(6,2), note string")
    loads.load_declared(wh, log, PAID, rows, MONTHS, "day")
    loads.append_declared(wh, PAID, rows.withColumn("day", F.lit(dt.date(2022, 2, 5))).unionByName(rows), "day")
    assert sorted(r.part_id for r in wh.table("paid").collect()) == ["202201", "202201", "202202"]
    homeless = rows.unionByName(rows.withColumn("day", F.lit(dt.date(2021, 12, 31))))
    with pytest.raises(Exception, match="no partition of paid holds day = 2021-12-31"):
        loads.append_declared(wh, PAID, homeless, "day")
    assert wh.table("paid").count() == 3


def test_facts_of_any_declared_year(spark, warehouse):
    wh, log = warehouse
    lines = "date date, region string, material string, distr_chan string, quantity int, check_nm string, check_pos string"
    sales = spark.createDataFrame([(dt.date(2022, m, 3), "R1", "9", "1", 1, "a", str(m)) for m in (1, 2, 3)], lines)
    loads.load_sales_full(wh, log, sales, RangeSpec.monthly(dt.date(2022, 1, 1), dt.date(2023, 1, 1)))
    loads.load_sales_full(wh, log, sales)  # keeps the declared months
    loads.replace_months(wh, log, loads.SALES_TABLE, sales.limit(0), "202202", "202203")
    assert sorted(r.part_id for r in wh.table("sales").collect()) == ["202201", "202203"]


def test_orders_match_sql(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        source = str(data_dir / folder)
        got = jobs.declared_table_load(spark, source)
        assert got.select("load_user").distinct().count() == 1
        want = duck_connection(source).execute(
            f"""SELECT o_orderkey, CAST(o_orderdate AS DATE), CAST(o_totalprice AS DECIMAL(10,2)), strftime(o_orderdate, '%Y%m')
            FROM read_parquet('{source}/orders.parquet')
            WHERE o_orderdate >= DATE '1995-01-01' AND o_orderdate < DATE '2002-01-01'
            AND (o_totalprice IS NULL OR isfinite(o_totalprice) AND abs(o_totalprice) < 99999999.995)"""
        )
        assert not diff([tuple(r) for r in got.drop("load_user").collect()], want.fetchall())


def write_file(folder, number: int, table: str, text: str) -> None:
    place = folder / f"delivery_id={number}" / f"file_name={table}.csv"
    place.mkdir(parents=True)
    (place / "part-0.txt").write_text(text, newline="")


def test_backlog_keeps_the_last_accepted_file(spark, warehouse, tmp_path):
    wh, log = warehouse
    write_file(tmp_path, 1, "region", "region;txt\nR001;old\n")
    write_file(tmp_path, 2, "region", "region;txt\r\nR001;North\r\nTOOLONG;x\r\nregion;txt\r\n")
    write_file(tmp_path, 10, "region", "region;txt\n" + "TOOLONG;x\n" * 10)
    write_file(tmp_path, 3, "price", "material;region;distr_chan;price\n")
    got = load_backlog(wh, log, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == [
        (1, "region", 1, 0, True, False),
        (2, "region", 1, 2, True, True),
        (3, "price", 0, 0, True, True),
        (10, "region", 0, 10, False, False),
    ]
    assert [tuple(r) for r in wh.table("region").collect()] == [("R001", "North")]
    assert wh.table("price").count() == 0


def test_dimension_from_a_path_read_in_parts(spark, warehouse, tmp_path):
    wh, log = warehouse
    (tmp_path / "price.csv").write_text("material;region;distr_chan;price\n" + "".join(f"{i};R001;1;{i}\n" for i in range(20_000)))
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "20000b")
    try:
        result = loads.load_dimension_file(wh, log, PRICE, str(tmp_path / "price.csv"))
    finally:
        spark.conf.set(size, before)
    assert (result.rows, result.rejected) == (20_000, 0)
    (tmp_path / "region.csv").write_text("R001;x\nR002;y\n")
    assert loads.load_dimension_file(wh, log, REGION, str(tmp_path / "region.csv"), header=False).rows == 2


def test_serving_layer_changes_together(spark, warehouse, data_dir):
    wh, _ = warehouse
    mart = spark.createDataFrame(
        [("R1", "1", "1", 10, 5, Decimal("50.0"), "9"), ("R0", None, "1", 0, 0, None, None)],
        "region string, matdirec string, distr_chan string, plan_qty bigint, fact_qty bigint, pct_achieved decimal(38,1), top_material string",
    )
    copies = {"mart": mart} | {n: spark.read.parquet(str(data_dir / "sf0.001" / f"{n}_dict.parquet")) for n in DIMENSIONS}
    counts = serving.publish_serving_layer(wh, copies, serving.SERVING_LAYER)
    assert counts == {name: rows.count() for name, rows in copies.items()}
    expected = [("R0", None, "1", 0, 0, None, None), ("R1", "1", "1", 10, 5, "50.0", "9")]
    assert sorted(map(tuple, wh.table("serving_mart").collect())) == expected
    bad = copies | {"mart": mart.limit(0), "chanel": spark.createDataFrame([("one", "x")], "distr_chan string, txtsh string")}
    with pytest.raises(Exception, match="distr_chan is no int: one"):
        serving.publish_serving_layer(wh, bad, serving.SERVING_LAYER)
    assert sorted(map(tuple, wh.table("serving_mart").collect())) == expected


def test_refreshed_serving_layer_equals_the_mart(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        got = jobs.serving_layer_refresh(spark, str(data_dir / folder))
        mart = jobs.plan_fact_mart(spark, str(data_dir / folder), "202102")
        as_text = lambda v: None if v is None else f"{v:.1f}".replace("-0.0", "0.0")
        want = [tuple(as_text(v) if c == "pct_achieved" else v for c, v in r.asDict().items()) for r in mart.collect()]
        assert not diff([tuple(r) for r in got.collect()], want)
