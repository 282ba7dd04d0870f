"""Large tables are shuffled as little as their jobs allow."""

import datetime as dt
import re

from pyspark.sql import functions as F

from vitrina.operators.layout import deal_out
from vitrina.operators.quality import duplicate_keys
from vitrina.plans import analysis, checks
from vitrina.plans.backfill import fingerprints
from vitrina.plans.key_index import index_keys
from vitrina.plans.loads import SALES_TABLE, load_sales_full, losing_partitions, upsert
from vitrina.specs import SALES, Column, TableSpec
from vitrina.warehouse import Warehouse, setting


def _lines(spark):
    """Lines of two months, each with the number of its task as quantity."""
    return spark.range(0, 400, 1, 4).select(
        F.when(F.col("id") % 2 == 0, dt.date(2021, 1, 5)).otherwise(dt.date(2021, 2, 5)).alias("date"), F.concat(F.lit("R"), (F.col("id") % 1).cast("string")).alias("region"),
        (F.col("id") % 3).cast("string").alias("material"), (F.col("id") % 2).cast("string").alias("distr_chan"), (F.col("id") / 100).cast("int").alias("quantity"),
        F.concat(F.lit("n"), (F.col("id") % 50).cast("string")).alias("check_nm"), F.col("id").cast("string").alias("check_pos"),
    )


def _tasks_in_a_file(table):
    return table.groupBy(F.col("_metadata.file_path")).agg(F.count_distinct("quantity").alias("n")).agg(F.max("n")).first()[0]


def test_loads_write_rows_where_they_were_read(spark, warehouse, monkeypatch):
    monkeypatch.setattr("vitrina.warehouse.SMALL_TABLE", 0)
    wh, log = warehouse
    load_sales_full(wh, log, _lines(spark))
    assert wh.table("sales").count() == 400 and _tasks_in_a_file(wh.table(wh.stored("sales"))) == 1
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", "0") == "0"


def test_partitioned_tables_are_written_without_a_shuffle(spark, warehouse, monkeypatch):
    monkeypatch.setattr("vitrina.warehouse.SMALL_TABLE", 0)
    wh, _ = warehouse
    spec = TableSpec("by_month", (*SALES.columns, Column("month", "string")), partition_by="month")
    wh.replace(spec, _lines(spark).withColumn("month", F.date_format("date", "yyyyMM")))
    assert sorted(wh.partitions("by_month")) == ["202101", "202102"] and _tasks_in_a_file(wh.table(wh.stored("by_month"))) == 1


def test_partitions_that_gain_rows_are_not_searched_for_keys(spark, warehouse):
    wh, log = warehouse
    load_sales_full(wh, log, _lines(spark))
    keys = _lines(spark).select("check_nm", "check_pos").where("check_pos < 10").distinct()
    found = losing_partitions(wh.table("sales"), keys, ["check_nm", "check_pos"], ["202101"])
    assert [r.part_id for r in found.collect()] == ["202102"]
    files = found.inputFiles()
    assert files and not any("part_id=202101" in f for f in files)


def _written_plans(monkeypatch, run_first=False):
    """Notes the plan of every partitioned write from now on, as run if ``run_first``."""
    plans, write = [], Warehouse.write_files

    def noted(wh, df, *args, **kwargs):
        if run_first:
            df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(wh, df, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "write_files", noted)
    return plans


def test_keys_are_indexed_with_one_shuffle_and_no_sort(spark, warehouse, monkeypatch):
    monkeypatch.setattr("vitrina.warehouse.SMALL_TABLE", 0)
    wh, log = warehouse
    load_sales_full(wh, log, _lines(spark))
    plans = _written_plans(monkeypatch)
    index_keys(wh, SALES_TABLE, ["check_nm", "check_pos"])
    assert len(plans) == 1 and plans[0].count("Exchange") == 1 and "Sort" not in plans[0]


def test_upserts_hash_many_keys_instead_of_sorting_the_table(spark, warehouse, monkeypatch):
    wh, log = warehouse
    load_sales_full(wh, log, _lines(spark))
    plans = _written_plans(monkeypatch, run_first=True)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), setting(spark, "spark.sql.adaptive.autoBroadcastJoinThreshold", "-1"):
        upsert(wh, log, SALES_TABLE, _lines(spark).where("check_pos < 10"), ["check_nm", "check_pos"])
    assert "ShuffledHashJoin" in plans[-1].split("Initial Plan")[0] and wh.table("sales").count() == 400


def test_upserts_shuffle_only_rows_that_may_have_a_key_of_the_batch(spark, warehouse, monkeypatch):
    monkeypatch.setattr("vitrina.plans.loads.SMALL_TABLE", 0)
    monkeypatch.setattr("vitrina.plans.key_filter.FEW_KEYS", 0)
    wh, log = warehouse
    lines = _lines(spark).unionByName(_lines(spark).where("check_pos < 30"))
    load_sales_full(wh, log, lines)
    batch = _lines(spark).where("check_pos < 10").withColumn("date", F.lit(dt.date(2021, 1, 7)))
    frame = type(batch)
    joined, join = [], frame.join

    def noted(left, right, on=None, how=None):
        if how == "left_anti":
            joined.append(left.count())
        return join(left, right, on, how)

    monkeypatch.setattr(frame, "join", noted)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), setting(spark, "spark.sql.adaptive.autoBroadcastJoinThreshold", "-1"):
        upsert(wh, log, SALES_TABLE, batch, ["check_nm", "check_pos"])
    assert joined == [20]
    expected = lines.where("check_pos >= 10").unionByName(batch)
    found = wh.table("sales").drop("part_id")
    assert found.count() == 420 and found.exceptAll(expected).isEmpty()


def test_fingerprints_add_up_whole_hashes(spark):
    rows = _lines(spark)
    values = [v for c in rows.columns for v in (F.col(c), F.col(c).isNull())]
    hashes = rows.select(*[F.xxhash64(F.lit(seed), *values) for seed in (1, 2)]).collect()
    assert fingerprints(rows, F.lit("all")) == {"all": (400, f"400:{sum(r[0] for r in hashes)}:{sum(r[1] for r in hashes)}")}


def test_tasks_grow_in_number_with_the_lines(spark):
    assert deal_out(spark.range(10), 20_000_000, "id").rdd.getNumPartitions() == 40


def test_keys_are_shuffled_once(spark, capsys):
    duplicate_keys(_lines(spark), ["check_nm", "check_pos"]).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_repeated_lines_are_combined_after_the_shuffle(spark, capsys):
    checks.sales_duplicate_lines(_lines(spark)).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "HashAggregate" not in plan.split("Exchange hashpartitioning")[1]


def test_baskets_are_shuffled_once_for_their_pairs(spark):
    earlier = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = analysis.products_bought_together(_lines(spark), spark.createDataFrame([(0,), (1,), (2,)], "material int"))
        found.collect()
        assert re.search(r"ReusedExchange \[[^]]*check_nm", found._jdf.queryExecution().executedPlan().toString())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", earlier)
