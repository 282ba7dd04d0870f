"""The key index: partitions it rules out hold none of the keys, whatever loads came between."""

import datetime as dt

from pyspark.sql import functions as F

from vitrina import jobs
from vitrina.plans import loads
from vitrina.plans.key_index import index_keys, partitions_with_keys

KEY = ["check_nm", "check_pos"]
DDL = "date date, region string, material string, distr_chan string, quantity int, check_nm string, check_pos string"


def lines(spark, rows):
    return spark.createDataFrame([(dt.date(2021, m, 5), "R1", "9", "1", q, nm, pos) for m, q, nm, pos in rows], DDL)


def many(spark, month, first, n):
    """``n`` receipts of one line, numbered from ``first``."""
    number = F.col("id").cast("string").alias("check_nm")
    date = F.lit(dt.date(2021, month, 5)).alias("date")
    texts = [F.lit(v).alias(c) for c, v in (("region", "R1"), ("material", "9"), ("distr_chan", "1"))]
    return spark.range(first, first + n).select(date, *texts, F.lit(1).alias("quantity"), number, F.lit("1").alias("check_pos"))


def content(wh):
    return sorted(tuple(r) for r in wh.table("sales").collect())


def reach(wh, batch):
    return partitions_with_keys(wh, loads.SALES_TABLE, KEY, batch.select(*KEY))


def test_every_held_key_is_found_and_few_others(spark, warehouse):
    wh, log = warehouse
    loads.load_sales_full(wh, log, many(spark, 1, 0, 20_000).union(many(spark, 2, 20_000, 300)).union(many(spark, 3, 30_000, 1)))
    assert index_keys(wh, loads.SALES_TABLE, KEY) == ["202101", "202102", "202103"]
    assert index_keys(wh, loads.SALES_TABLE, KEY) == []
    for number, month in ((0, "202101"), (9_999, "202101"), (19_999, "202101"), (20_000, "202102"), (20_299, "202102"), (30_000, "202103")):
        assert reach(wh, many(spark, 5, number, 1)) == [month]
    assert reach(wh, many(spark, 5, 100_000, 2_000)) == []
    assert reach(wh, lines(spark, [(5, 1, None, "1"), (5, 1, "7", None)])) == []


def test_changed_partitions_are_read_until_indexed_again(spark, warehouse):
    wh, log = warehouse
    loads.load_sales_full(wh, log, lines(spark, [(1, 1, "a", "1"), (2, 1, "b", "1"), (3, 1, "c", "1")]))
    index_keys(wh, loads.SALES_TABLE, KEY)
    absent = lines(spark, [(5, 1, "z", "1")])
    assert reach(wh, absent) == []
    loads.replace_months(wh, log, loads.SALES_TABLE, lines(spark, [(2, 1, "z", "1")]), "20210201", "20210301")
    assert reach(wh, absent) == ["202102"]
    wh.insert(loads.SALES_TABLE, lines(spark, [(3, 1, "z", "1")]).withColumn("part_id", F.lit("202103")))
    assert reach(wh, absent) == ["202102", "202103"]
    assert index_keys(wh, loads.SALES_TABLE, KEY) == ["202102", "202103"]
    assert reach(wh, absent) == ["202102", "202103"]  # both hold it now
    assert reach(wh, lines(spark, [(5, 1, "b", "1")])) == []


def test_indexed_upserts_equal_plain_ones(spark, warehouse, data_dir):
    d = data_dir / "odd"
    sales = spark.read.parquet(str(d / "receipt_lines.parquet"))
    delta = spark.read.parquet(str(d / "receipt_line_delta.parquet"))
    moved = lines(spark, [(11, 5, "new", "1"), (12, 6, "new", "1")])
    back = lines(spark, [(1, 7, "new", "1")])
    plain, log = warehouse
    indexed, other_log = jobs.new_warehouse(spark, "test-indexed")
    for wh, its_log in ((plain, log), (indexed, other_log)):
        loads.load_sales_full(wh, its_log, sales)
        if wh is indexed:
            index_keys(wh, loads.SALES_TABLE, KEY)
        for batch in (delta, moved, back):
            loads.upsert(wh, its_log, loads.SALES_TABLE, batch, KEY)
    assert indexed.table("sales").exceptAll(plain.table("sales")).isEmpty()
    assert plain.table("sales").exceptAll(indexed.table("sales")).isEmpty()
    assert index_keys(indexed, loads.SALES_TABLE, KEY) == []  # upserts keep the index up to date
