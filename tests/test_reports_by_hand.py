"""Warehouse reports on a few rows whose result is worked out by hand."""

import datetime as dt

from vitrina.operators.layout import RangeSpec, code_shard, partition_profile, shard_skew
from vitrina.plans import checks
from vitrina.specs import PRODUCT, SALES


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def sales(spark, *lines):
    """Lines of one receipt with the given product codes and quantities."""
    return spark.createDataFrame([(dt.date(2021, 5, 1), "R1", m, "1", q, "a", "1") for m, q in lines], SALES.schema)


def test_partition_profile_lists_empty_partitions(spark):
    parts = RangeSpec.monthly(dt.date(2021, 1, 1), dt.date(2021, 3, 1))
    table = spark.createDataFrame([("202101",), ("202101",), ("def",)], "part_id string")
    assert rows(partition_profile(spark, parts, table)) == [
        ("202101", dt.date(2021, 1, 1), dt.date(2021, 2, 1), False, 2),
        ("202102", dt.date(2021, 2, 1), dt.date(2021, 3, 1), False, 0),
        ("def", None, None, True, 1),
    ]


def test_skew_counts_codes_that_are_no_numbers_apart(spark):
    lines = sales(spark, ("4", 1), (" 8", 1), ("-3", 1), ("5", 1), ("x", 1), (None, 1), ("4", 1), ("4.0", 1))
    got = rows(shard_skew(lines, code_shard(lines.material, 4), 4))
    # 4, 8 and 4 leave 0; -3 and 5 leave 1; the mean over four shards is 5 / 4
    assert got == [(0, 3, 0.375, 2.4), (1, 2, 0.25, 2.4), (None, 3, 0.375, 2.4)]


def test_product_codes_listed_twice(spark):
    product = [(7, 1, 1, "a", 1, "x"), (7, 1, 2, "a", 1, "x"), (7, 1, None, "a", 1, "x"), (8, 1, 1, "a", 1, "y"), (None, 1, 1, "a", 1, "z"), (None, 1, 1, "a", 1, "z")]
    assert rows(checks.product_key_check(spark.createDataFrame(product, PRODUCT.schema))) == [(7, 3, 2, 1)]


def test_orphan_lines_by_stored_code(spark):
    product = spark.createDataFrame([(7, 1, 1, "a", 1, "x")], PRODUCT.schema)
    lines = sales(spark, ("7", 1), (" 07 ", 2), ("8", 3), ("8", None), (" 8", 5), ("N/A", 1), (None, 4))
    assert rows(checks.sales_orphan_lines(lines, product)) == [(" 8", 1, 5), ("8", 2, 3), ("N/A", 1, 1), (None, 1, 4)]


def test_duplicate_lines_compare_nulls_as_equal(spark):
    lines = sales(spark, (None, 1), (None, 1), ("7", 1), ("7", 2), ("8", None), ("8", None), ("8", None))
    assert [(r.material, r.quantity, r.copies) for r in sorted(checks.sales_duplicate_lines(lines).collect(), key=lambda r: r.copies)] == [
        (None, 1, 2), ("8", None, 3),
    ]


def test_malformed_lines_of_delivered_files(spark):
    lines = [
        ("region.csv", 1, "region;txt;too;many"), ("region.csv", 2, "R001;Fine"), ("region.csv", 3, "R0001;Code too long"), ("region.csv", 4, "R002"),
        ("chanel.csv", 2, '1;"quoted; and fine"\r'), ("chanel.csv", 3, '1;"open'), ("price.csv", 2, "x;R001;1;5"), ("other.csv", 2, "?"),
    ]
    got = rows(checks.dimension_file_rejects(spark.createDataFrame(lines, "file_name string, line_no int, line string")))
    assert got == sorted([("chanel.csv", 3, '1;"open', 1), ("price.csv", 2, "x;R001;1;5", 1), ("region.csv", 3, "R0001;Code too long", 2), ("region.csv", 4, "R002", 2)], key=repr)
