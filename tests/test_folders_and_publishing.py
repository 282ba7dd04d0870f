"""Tables delivered as folders, exact percents, and publishing that fails half-way."""

import pytest
from pyspark.sql import functions as F

from compare import diff
from vitrina import jobs
from vitrina.functions.numbers import percent_achieved
from vitrina.plans import loads, runs
from vitrina.session import fresh_dir
from vitrina.specs import SALES, TableSpec


def test_stream_reads_a_table_of_part_files(spark, data_dir):
    folder = fresh_dir(spark, "delivery")
    lines = spark.read.parquet(str(data_dir / "sf0.001" / "receipt_lines.parquet"))
    lines.repartition(3).write.parquet(f"{folder}/receipt_lines.parquet")
    from_file = jobs.sales_stream_ingest(spark, str(data_dir / "sf0.001"))
    from_folder = jobs.sales_stream_ingest(spark, folder)
    assert from_folder.count() == from_file.count() > 0
    assert from_folder.exceptAll(from_file).isEmpty()


def test_percent_is_not_rounded_twice(spark):
    rows = spark.createDataFrame([(1000, 2_000_001), (-1000, 2_000_001), (1001, 2_000_001), (1, 2), (5, 0)], "f long, p long")
    assert [r[0] for r in rows.select(percent_achieved("f", "p")).collect()] == [0.0, 0.0, 0.1, 50.0, None]


@pytest.mark.parametrize("change", ["full load", "months", "upsert", "exchange"])
def test_old_rows_stay_when_publishing_fails(spark, warehouse, data_dir, monkeypatch, change):
    wh, log = warehouse
    sales, delta = (spark.read.parquet(str(data_dir / "sf0.001" / f"{n}.parquet")) for n in ("receipt_lines", "receipt_line_delta"))
    loads.load_sales_full(wh, log, sales)
    stage = TableSpec("stage", SALES.columns)
    wh.replace(stage, loads.valid_rows_in_month(delta.select(*SALES.names), "202105"))
    before = [tuple(r) for r in wh.table("sales").collect()]
    changes = {
        "full load": lambda: loads.load_sales_full(wh, log, sales.limit(100)),
        "months": lambda: loads.replace_months(wh, log, loads.SALES_TABLE, delta, "202103", "202106"),
        "upsert": lambda: loads.upsert(wh, log, loads.SALES_TABLE, delta, ["check_nm", "check_pos"]),
        "exchange": lambda: loads.exchange_partition(wh, loads.SALES_TABLE, "202105", "stage"),
    }
    run = type(spark).sql

    def fail(self, query, *args, **kwargs):
        if "REPLACE VIEW" in query and ".`sales` " in query:
            raise RuntimeError("stopped")
        return run(self, query, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", fail)
    with pytest.raises(RuntimeError):
        changes[change]()
    monkeypatch.undo()
    assert not diff([tuple(r) for r in wh.table("sales").collect()], before)
    changes[change]()
    assert diff([tuple(r) for r in wh.table("sales").collect()], before)


def test_refresh_with_new_facts_and_a_bad_file_changes_no_table(spark, warehouse, data_dir):
    wh, log = warehouse
    sales, plan, dim_lines = (
        spark.read.parquet(str(data_dir / "sf0.001" / f"{n}.parquet")) for n in ("receipt_lines", "sales_plan", "dim_csv_lines")
    )
    runs.warehouse_refresh(wh, log, sales, plan, dim_lines, "202105")
    names = ("sales", "plan", "product", "price", "region", "chanel", "plan_fact_202105")
    before = {t: wh.table(t).count() for t in names}
    # made-up malformed lines, enough to reach the reject limit
    broken = spark.range(10).selectExpr("'chanel.csv' file_name", "int(id + 10000) line_no", "'not;a;line' line")
    with pytest.raises(loads.LoadRejected):
        runs.warehouse_refresh(wh, log, sales.limit(100), plan.limit(10), dim_lines.unionByName(broken), "202105")
    assert {t: wh.table(t).count() for t in names} == before


def test_partitions_get_few_files(spark, warehouse, data_dir):
    wh, log = warehouse
    sales = spark.read.parquet(str(data_dir / "sf0.001" / "receipt_lines.parquet")).repartition(30)
    loads.load_sales_full(wh, log, sales)
    table = wh.table("sales")
    assert table.select(F.input_file_name()).distinct().count() <= 2 * table.select("part_id").distinct().count()
