"""Failure paths: refusals leave earlier state readable."""

import pytest
from pyspark.sql import functions as F

from vitrina import jobs
from vitrina.plans import serving
from vitrina.session import fresh_dir
from vitrina.sources.delimited import read_records, write_records
from vitrina.sources.remote import read_declared
from vitrina.specs import PRICE

MART = "region string, matdirec string, distr_chan string, plan_qty bigint, fact_qty bigint, pct_achieved double, top_material string"


def test_declared_schema_read_refuses_non_integer_codes(spark):
    ok = spark.createDataFrame([("1", "a"), (None, "b"), (" 2", "c")], "distr_chan string, txtsh string")
    got = read_declared(ok, {"distr_chan": "int", "txtsh": "string"}).collect()
    assert [r.distr_chan for r in got] == [1, None, 2]
    bad = spark.createDataFrame([("1", "a"), ("x", "b")], "distr_chan string, txtsh string")
    with pytest.raises(Exception):
        read_declared(bad, {"distr_chan": "int", "txtsh": "string"}).collect()


def test_serving_copy_refuses_overflow_and_keeps_previous(spark, warehouse):
    wh, _ = warehouse
    good = spark.createDataFrame([("R1", "1", "1", 10, 5, 50.0, "9")], MART)
    serving.publish_serving(wh, good)
    huge = spark.createDataFrame([("R1", "1", "1", 2**31, 5, 0.0, "9")], MART)
    with pytest.raises(Exception):
        serving.publish_serving(wh, huge)
    assert [tuple(r) for r in wh.table(serving.SERVING.name).collect()] == [("R1", "1", "1", 10, 5, 50.0, "9")]


def test_dropped_table_cannot_be_read(spark, data_dir):
    result = jobs.table_lifecycle(spark, str(data_dir / "sf0.001"))
    assert result.count() == 0
    names = [t.name for db in spark.catalog.listDatabases() if db.name.startswith("vitrina_") for t in spark.catalog.listTables(db.name)]
    assert "sales_copy" not in names


def test_headed_files_read_back(spark, data_dir):
    price = spark.read.parquet(str(data_dir / "odd" / "price_dict.parquet"))
    path = fresh_dir(spark, "test-headed")
    header = spark.createDataFrame([(";".join(PRICE.names),)], "line string")
    write_records(price, PRICE, f"{path}/body")
    header.write.text(f"{path}/head")
    back = read_records(spark, f"{path}/*", PRICE, header=True)
    assert back.where(F.col("reasons").isNotNull()).count() == 0
    assert sorted(map(tuple, back.select(*PRICE.names).collect()), key=str) == sorted(map(tuple, price.collect()), key=str)
