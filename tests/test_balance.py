"""Balanced distribution: bounds on shards, whole small keys, and no row lost."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from vitrina import jobs
from vitrina.operators.balance import balance


def check(counts: list[tuple], shards: int) -> None:
    """``counts`` are rows of key, shard and number of rows."""
    held, keys, spread = Counter(), Counter(), Counter()
    for key, shard, n in counts:
        assert 0 <= shard < shards and n > 0
        held[shard] += n
        keys[key] += n
        spread[key] += 1
    mean = sum(held.values()) / shards
    assert max(held.values()) <= max(1.1 * mean, mean + 1)
    assert all(spread[k] == 1 for k, n in keys.items() if n <= mean / 10)


@pytest.mark.parametrize("part", ["sf0.001", "odd", "sf0.01"])
def test_stored_shards_are_balanced_and_complete(spark, data_dir, part):
    got = jobs.sales_balanced_distribution(spark, str(data_dir / part)).collect()
    check([tuple(r) for r in got], 16)
    source = spark.read.parquet(str(data_dir / part / "receipt_lines.parquet"))
    want = {r.material: r["count"] for r in source.groupBy("material").count().collect()}
    per_key = Counter()
    for r in got:
        per_key[r.material] += r.row_count
    assert per_key == want


@pytest.mark.parametrize("rows, shards", [(20, 16), (1, 4), (5000, 7)])
def test_one_key_with_most_rows_is_spread(spark, rows, shards):
    table = spark.range(rows).select("id", F.when(F.col("id") % 10 < 3, F.col("id")).cast("string").alias("k"), F.lit("x").alias("v"))
    got = balance(table, "k", ["id"], shards)
    assert got.columns == ["k", "v", "shard"]
    check([tuple(r) for r in got.groupBy("k", "shard").count().collect()], shards)


def test_empty_table_and_rows_that_cannot_be_told_apart(spark):
    table = spark.range(200).select(F.lit("same").alias("k"), F.lit(1).alias("id"))
    assert balance(table.limit(0), "k", ["id"], 4).count() == 0
    with pytest.raises(ValueError, match="apart"):
        balance(table, "k", ["id"], 4)
