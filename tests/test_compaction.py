"""Packing streamed files and removing superseded folders."""

import datetime as dt
import os

import pytest

from compare import diff
from vitrina.cleanup import forget_superseded, remove_unused, unused_folders
from vitrina.plans import loads
from vitrina.specs import SALES, Column, TableSpec
from vitrina.streaming import compaction
from vitrina.streaming.ingest import start_ingest
from vitrina.streaming.sources import stream_files
from vitrina.warehouse import Warehouse, setting


@pytest.fixture()
def arrived(spark, data_dir, warehouse, tmp_path):
    """A sales table filled in six batches, and a function that lets more files arrive."""
    wh, _ = warehouse
    source = spark.read.parquet(str(data_dir / "sf0.001" / "receipt_lines.parquet")).select(*SALES.names)
    folder = str(tmp_path / "arriving")

    def arrive(rows, batches):
        rows.repartition(batches).write.mode("append").parquet(folder)
        start_ingest(wh, stream_files(spark, folder, source.schema, files_per_batch=1), str(tmp_path / "checkpoint")).awaitTermination()

    arrive(source, 6)
    return wh, source, arrive


def rows_of(wh):
    return wh.table("sales").collect() + wh.table("sales_rejects").drop("reasons").collect()


def test_packing_keeps_rows_and_leaves_few_files(spark, arrived, monkeypatch):
    wh, source, arrive = arrived
    rows = rows_of(wh)
    with monkeypatch.context() as broken:  # a stop before the switch changes nothing
        broken.setattr(compaction, "show_arrivals", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            compaction.pack_arrivals(wh)
    assert not diff(rows_of(wh), rows)
    packed = compaction.pack_arrivals(wh).collect()
    assert not diff(rows_of(wh), rows)
    assert [r.part_id for r in packed] == loads.fact_partitions().names()
    assert all(r.files_after == 1 < r.files_before for r in packed) and sum(r.row_count for r in packed) == wh.table("sales").count()

    forget_superseded(wh)
    gone, left = remove_unused(wh)
    assert gone and not left and not unused_folders(wh)
    assert not diff(rows_of(wh), rows)
    again = compaction.pack_arrivals(wh).collect()
    assert [(r.row_count, r.files_after) for r in again] == [(r.row_count, 1) for r in packed]

    late = spark.createDataFrame([(dt.date(2021, 5, 3), "R1", "1", "1", 1, "late", "1")], SALES.schema)
    arrive(late, 1)  # the stream goes on with the packed table
    assert wh.table("sales").count() == sum(r.row_count for r in packed) + 1
    assert {r.part_id: r.files_before for r in compaction.pack_arrivals(wh).collect()}["202105"] == 2


def test_packing_shuffles_no_rows(arrived):
    wh, _, _ = arrived
    due = {("true", "202105"): 1, ("true", "202106"): 1, ("true", "def"): 2}
    with setting(wh.spark, "spark.sql.unionOutputPartitioning", "false"):
        rows = compaction.packed_rows(wh.table(wh.stored("sales")), due)
        assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
        assert rows.rdd.getNumPartitions() in (3, 4)  # a partition with few files may be read whole


def test_only_unused_folders_are_listed_and_only_own_ones_removed(spark, warehouse):
    wh, _ = warehouse
    spec = TableSpec("small", (Column("id", "bigint"),))
    versions = [wh.replace(spec, spark.range(n)).path for n in (1, 2, 3)]
    months = TableSpec("parted", (Column("id", "bigint"), Column("part_id", "string")), partition_by="part_id")
    first = wh.replace(months, spark.sql("SELECT 1L AS id, 'a' AS part_id UNION ALL SELECT 2L, 'b'")).path
    second = wh.write_version("parted", spark.sql("SELECT 3L AS id, 'b' AS part_id"), "part_id")
    wh.set_partitions(months, {"b": f"{second.path}/part_id=b"})
    assert set(versions[:2]) <= set(unused_folders(wh)) and not {versions[2], first, second.path} & set(unused_folders(wh))
    wh.set_partitions(months, {"a": None})
    assert first not in unused_folders(wh)  # a stored table that a query may still read
    assert len(forget_superseded(wh)) == 2
    assert first in unused_folders(wh)

    other = Warehouse(spark, wh.root, wh.database)
    assert remove_unused(other)[0] == [] and os.path.isdir(first)
    assert set(remove_unused(wh)[0]) >= {first, *versions[:2]} and not os.path.isdir(first)
    assert [r.id for r in wh.table("parted").collect()] == [3] and wh.table("small").count() == 3
