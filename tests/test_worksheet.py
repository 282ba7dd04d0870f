"""Classic constraint and partition exercises on generated rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrina.operators import quality
from vitrina.operators.layout import RangeSpec, route_by_list, route_by_range, unrouted
from vitrina.specs import Column, TableSpec

D = dt.date


def test_not_null_rejects_every_null_row(spark):
    rows = spark.range(1, 2001).select(F.col("id").cast("int").alias("field1"), F.lit(None).cast("string").alias("field2"))
    assert quality.not_null_violations(rows, ["field2"]).count() == 2000


def test_default_fills_only_omitted_columns(spark):
    omitted = spark.range(1, 2001).select(F.col("id").cast("int").alias("field1"))
    filled = quality.fill_omitted(omitted, {"field2": F.lit("hello")})
    assert filled.where(F.col("field2") == "hello").count() == 2000
    explicit = spark.createDataFrame([(1, None)], "field1 int, field2 string")
    assert quality.fill_omitted(explicit, {"field2": F.lit("hello")}).first().field2 is None


def test_primary_key_duplicates_within_and_against_target(spark):
    target = spark.createDataFrame([(1, "PK test")], "field1 int, field2 string")
    batch = spark.createDataFrame([(1, "PK test 2"), (2, "x"), (2, "y")], "field1 int, field2 string")
    assert [r.field1 for r in quality.duplicate_keys(batch, ["field1"]).collect()] == [2]
    assert [r.field1 for r in batch.join(target, "field1", "left_semi").collect()] == [1]


def test_check_constraint_lets_null_pass(spark):
    rows = spark.createDataFrame([(1, "check test"), (11, "ok"), (None, "unknown")], "field1 int, field2 string")
    assert [r.field1 for r in quality.check_violations(rows, F.col("field1") > 10).collect()] == [1]


def test_conform_flags_overflow_and_length(spark):
    spec = TableSpec("t", (Column("amt", "decimal(10,2)"), Column("gender", "string", max_len=1), Column("n", "int")))
    rows = spark.createDataFrame(
        [("12.5", "f", 1), ("123456789.99", "m", 2), ("1.234", "fx", 3), ("abc", None, None)],
        "amt string, gender string, n bigint",
    )
    got = [tuple(r) for r in quality.conform(rows, spec).collect()]
    assert got[0][3] is None and float(got[0][0]) == 12.5
    assert got[1][3] == "amt:type"
    assert float(got[2][0]) == 1.23 and got[2][3] == "gender:length"
    assert got[3][3] == "amt:type"


def test_range_routing_with_and_without_default(spark):
    rows = spark.createDataFrame([(1, D(2016, 1, 2)), (2, D(2016, 10, 2)), (3, D(2018, 1, 2))], "id int, dt date")
    months = RangeSpec.monthly(D(2016, 1, 1), D(2017, 1, 1), default=None)
    routed = route_by_range(rows, F.col("dt"), months)
    assert {r.id: r.part_id for r in routed.collect()} == {1: "201601", 2: "201610", 3: None}
    assert [r.id for r in unrouted(routed).collect()] == [3]
    with_default = RangeSpec.monthly(D(2016, 1, 1), D(2017, 1, 1))
    assert route_by_range(rows, F.col("dt"), with_default).where(F.col("id") == 3).first().part_id == "def"
    split = with_default.with_range("201801", D(2018, 1, 1), D(2018, 2, 1))
    assert route_by_range(rows, F.col("dt"), split).where(F.col("id") == 3).first().part_id == "201801"
    with pytest.raises(ValueError):
        split.with_range("x", D(2016, 12, 15), D(2017, 1, 15))


def test_integer_ranges_and_lists(spark):
    rows = spark.createDataFrame([(2005, "f"), (2006, "m"), (2015, "F"), (2016, None)], "year int, gender string")
    years = RangeSpec.every(2006, 2016, 1)
    got = [r.part_id for r in route_by_range(rows, F.col("year"), years).orderBy("year").collect()]
    assert got == ["def", "2006", "2015", "def"]
    lists = route_by_list(rows, "gender", {"girls": ["f"], "boys": ["m"]})
    assert [r.part_id for r in lists.orderBy("year").collect()] == ["girls", "boys", "def", "def"]
