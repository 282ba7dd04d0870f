"""Remote reads in slices, and storage that filters on several columns can skip."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import diff
from vitrina.operators.layout import interleaved
from vitrina.plans import serving
from vitrina.sources.slices import MonthlySlices
from vitrina.specs import SALES, Column, TableSpec


@pytest.fixture()
def remote(spark, data_dir, tmp_path):
    """The extract as a remote table, the extract itself, and the slices that were asked for."""
    extract, asked = str(data_dir / "sf0.001" / "receipt_lines.parquet"), tmp_path / "asked"
    spark.dataSource.register(MonthlySlices)
    spark.sparkContext.addPyFile(str(Path(__file__).parent / "extract_driver.py"))
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    options = {"driver": "extract_driver", "connection": json.dumps({"extract": extract, "asked": str(asked)}), "table": "sales"}
    reader = spark.read.format("monthly_slices").schema(SALES.schema).options(**options, column="date", start="2021-01-01", end="2022-01-01")
    yield reader.load(), spark.read.parquet(extract).select(*SALES.names), lambda: sorted(asked.read_text().split())
    spark.conf.unset("spark.sql.python.filterPushdown.enabled")


def test_every_slice_is_one_partition_and_one_query(remote):
    table, extract, asked = remote
    assert table.rdd.getNumPartitions() == 13
    assert not diff(table.collect(), extract.collect())
    assert asked() == [f"2021{m:02d}" for m in range(1, 13)] + ["other"]


@pytest.mark.parametrize(
    "condition, slices",
    [
        ("date >= '2021-05-01' AND date < '2021-06-01'", ["202105"]),
        ("date = DATE '2021-02-28'", ["202102"]),
        ("date > '2021-11-30'", ["202112", "other"]),
        ("date < '2020-12-01'", ["other"]),
    ],
)
def test_a_date_filter_reads_only_its_slices(remote, condition, slices):
    table, extract, asked = remote
    assert not diff(table.where(condition).collect(), extract.where(condition).collect())
    assert set(asked()) <= {*slices, "202111"} and set(slices) <= set(asked())


def test_filters_on_any_clustered_column_skip_files(spark, warehouse):
    wh, _ = warehouse
    spec = TableSpec("clustered", (Column("a", "string"), Column("b", "int"), Column("c", "string")))
    rows = spark.range(8000).select(
        F.concat(F.lit("R"), F.col("id") % 9).alias("a"), F.when(F.col("id") % 97 > 0, F.hash("id") % 50).alias("b"), (F.xxhash64("id") % 4).cast("string").alias("c")
    )
    assert serving.publish_clustered(wh, rows, spec, ["a", "b", "c"], files=32) == 8000
    assert not diff(wh.table("clustered").collect(), rows.collect())
    files = [pq.ParquetFile(p).metadata for p in Path(wh.location("clustered").removeprefix("file:")).glob("*.parquet")]
    assert len(files) > 16
    for i, value in enumerate(("R4", 7, "2")):
        bounds = [f.row_group(0).column(i).statistics for f in files]
        read = sum(s.has_min_max and s.min <= value <= s.max for s in bounds)
        assert read <= 0.7 * len(files)


def test_interleaved_ranks_order_every_column_alike(spark):
    rows = spark.range(64).select((F.col("id") % 8).alias("x"), F.floor(F.col("id") / 8).alias("y"))
    ordered = rows.withColumn("z", interleaved(rows, ["x", "y"], 3)).orderBy("z").collect()
    assert [(r.x, r.y) for r in ordered[:4]] == [(0, 0), (0, 1), (1, 0), (1, 1)]
    assert {(r.x < 4, r.y < 4) for r in ordered[:16]} == {(True, True)}
