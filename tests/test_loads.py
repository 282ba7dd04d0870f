"""Warehouse loads: staged publication, month windows, upserts, exchange, reruns."""

import datetime as dt

import pytest

from vitrina.audit import AuditLog, numbered_log_rows
from vitrina.operators.sequence import number_rows
from vitrina.plans import loads
from vitrina.plans.publish import publish_mart
from vitrina.specs import LOGS, REGION, SALES, TableSpec

D = dt.date
SALES_DDL = "date date, region string, material string, distr_chan string, quantity int, check_nm string, check_pos string"


def sales(spark, rows):
    return spark.createDataFrame(rows, SALES_DDL)


def content(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_full_load_quarantines_and_partitions(spark, warehouse):
    wh, log = warehouse
    src = sales(
        spark,
        [
            (D(2021, 1, 5), "R1", "9", "1", 1, "a", "1"),
            (D(2020, 12, 5), "R1", "9", "1", 1, "a", "2"),
            (None, "R1", "9", "1", 1, "a", "3"),
            (D(2021, 1, 5), "R1", "9", "1", 1, None, "4"),
            (D(2021, 1, 5), "R" * 21, "9", "1", 1, "b", None),
        ],
    )
    result = loads.load_sales_full(wh, log, src)
    assert (result.rows, result.rejected) == (3, 2)
    assert sorted(r.part_id for r in wh.table("sales").collect()) == ["202101", "def", "def"]
    reasons = sorted(r.reasons for r in wh.table("sales_rejects").collect())
    assert reasons == ["check_nm_null", "check_pos_null,region_too_long"]


def test_failed_dimension_load_keeps_old_rows(spark, warehouse):
    wh, log = warehouse
    good = spark.createDataFrame([(1, "region;txt"), (2, "R001;North"), (3, "R002;South")], "line_no int, line string")
    assert loads.load_dimension(wh, log, REGION, good).rows == 2
    bad_lines = [(1, "region;txt")] + [(i + 2, f"TOOLONG{i};x") for i in range(10)]
    bad = spark.createDataFrame(bad_lines, "line_no int, line string")
    with pytest.raises(loads.LoadRejected):
        loads.load_dimension(wh, log, REGION, bad)
    assert content(wh.table("region")) == [("R001", "North"), ("R002", "South")]
    nine = spark.createDataFrame(bad_lines[:10] + [(20, "R009;ok")], "line_no int, line string")
    assert loads.load_dimension(wh, log, REGION, nine).rows == 1


def test_month_window_replaces_only_its_months(spark, warehouse):
    wh, log = warehouse
    loads.load_sales_full(
        wh,
        log,
        sales(
            spark,
            [
                (D(2021, 1, 5), "R1", "9", "1", 1, "a", "1"),
                (D(2021, 2, 5), "R1", "9", "1", 1, "b", "1"),
                (D(2021, 3, 5), "R1", "9", "1", 1, "c", "1"),
            ],
        ),
    )
    delta = sales(spark, [(D(2021, 1, 9), "R1", "9", "1", 7, "a", "1"), (D(2021, 4, 9), "R1", "9", "1", 7, "z", "1")])
    total = loads.replace_months(wh, log, loads.SALES_TABLE, delta, D(2021, 1, 1), D(2021, 3, 1))
    got = sorted((r.check_nm, r.quantity, r.part_id) for r in wh.table("sales").collect())
    assert got == [("a", 7, "202101"), ("c", 1, "202103")]
    assert total == 2
    with pytest.raises(ValueError):
        loads.replace_months(wh, log, loads.SALES_TABLE, delta, D(2021, 3, 1), D(2021, 3, 1))
    with pytest.raises(ValueError):
        loads.replace_months(wh, log, loads.SALES_TABLE, delta, D(2022, 3, 1), D(2022, 4, 1))


def test_upsert_moves_a_key_between_months(spark, warehouse):
    wh, log = warehouse
    loads.load_sales_full(
        wh,
        log,
        sales(spark, [(D(2021, 1, 5), "R1", "9", "1", 1, "a", "1"), (D(2021, 2, 5), "R1", "9", "1", 1, "b", "01")]),
    )
    batch = sales(
        spark,
        [
            (D(2021, 3, 5), "R1", "9", "1", 2, "a", "1"),
            (D(2021, 3, 6), "R1", "9", "1", 3, "a", "1"),
            (D(2021, 2, 5), "R1", "9", "1", 4, "b", "1"),
            (D(2021, 2, 5), "R1", "9", "1", 4, None, "1"),
        ],
    )
    total = loads.upsert(wh, log, loads.SALES_TABLE, batch, ["check_nm", "check_pos"])
    got = sorted((r.check_nm, r.check_pos, r.quantity, r.part_id) for r in wh.table("sales").collect())
    assert got == [("a", "1", 2, "202103"), ("a", "1", 3, "202103"), ("b", "01", 1, "202102"), ("b", "1", 4, "202102")]
    assert total == 4


def test_exchange_checks_bounds_and_swaps(spark, warehouse):
    wh, log = warehouse
    loads.load_sales_full(wh, log, sales(spark, [(D(2021, 5, 5), "R1", "9", "1", 1, "old", "1")]))
    stage = TableSpec("stage", SALES.columns)
    wh.replace(stage, sales(spark, [(D(2021, 6, 1), "R1", "9", "1", 1, "new", "1")]))
    with pytest.raises(ValueError):
        loads.exchange_partition(wh, loads.SALES_TABLE, "202105", "stage")
    assert [r.check_nm for r in wh.table("sales").collect()] == ["old"]
    wh.replace(stage, sales(spark, [(D(2021, 5, 31), "R1", "9", "1", 1, "new", "1")]))
    loads.exchange_partition(wh, loads.SALES_TABLE, "202105", "stage")
    assert [r.check_nm for r in wh.table("sales").collect()] == ["new"]
    assert [r.check_nm for r in wh.table("stage").collect()] == ["old"]


def test_split_default_moves_rows_and_refuses_overlap(spark, warehouse):
    wh, log = warehouse
    loads.load_sales_full(
        wh,
        log,
        sales(spark, [(D(2022, 1, 2), "R1", "9", "1", 1, "a", "1"), (D(2019, 1, 2), "R1", "9", "1", 1, "b", "1")]),
    )
    with pytest.raises(ValueError):
        loads.split_default_partition(wh, loads.SALES_TABLE, "x", D(2021, 12, 15), D(2022, 1, 15))
    loads.split_default_partition(wh, loads.SALES_TABLE, "202201", D(2022, 1, 1), D(2022, 2, 1))
    assert sorted((r.check_nm, r.part_id) for r in wh.table("sales").collect()) == [("a", "202201"), ("b", "def")]
    assert "202201" in loads.declared_partitions(wh, "sales").names()


def test_mart_rerun_gives_same_rows_and_logs(spark, warehouse):
    wh, log = warehouse
    mart = spark.createDataFrame(
        [("R1", "1", "1", 10, 5, 50.0, "9")],
        "region string, matdirec string, distr_chan string, plan_qty bigint, fact_qty bigint, pct_achieved double, top_material string",
    )
    publish_mart(wh, log, "202105", mart, with_view=False)
    first = content(wh.table("plan_fact_202105"))
    publish_mart(wh, log, "202105", mart, with_view=False)
    assert content(wh.table("plan_fact_202105")) == first
    logs = wh.table("logs").orderBy("log_id").collect()
    assert [r.log_id for r in logs] == list(range(1, 7))
    assert {r.log_type for r in logs} == {"INFO"}


def test_number_rows_is_consecutive(spark):
    df = spark.range(0, 5000, 7).withColumnRenamed("id", "k").repartition(13)
    got = number_rows(df, "k", parts=5).orderBy("k").collect()
    assert [r.seq for r in got] == list(range(1, len(got) + 1))


def test_audit_requests_are_normalised(spark):
    clock = dt.datetime(2021, 6, 1, 12, 0, 0)
    requests = spark.createDataFrame(
        [
            (5, dt.datetime(2021, 1, 1), " info ", "x", "Loc"),
            (3, dt.datetime(2021, 1, 1), "info", None, "A/B"),
            (3, dt.datetime(2021, 1, 1), "info", None, "A/B"),
            (9, dt.datetime(2021, 1, 1), "Error", "it's", "B"),
            (7, dt.datetime(2021, 1, 1), "warn", "x", "C"),
            (8, dt.datetime(2021, 1, 1), "INFO", "x", None),
            (10, dt.datetime(2021, 1, 1), None, "x", "D"),
        ],
        "request_id bigint, requested_at timestamp_ntz, log_type string, log_msg string, log_location string",
    )
    existing = spark.createDataFrame([(41, clock, "INFO", "m", "l", False, "u")], LOGS.schema)
    rows, rejected = numbered_log_rows(requests, existing, clock=clock, user="tester")
    got = sorted((r.request_id, r.log_id, r.log_type, r.log_msg, r.log_location, r.is_error) for r in rows.collect())
    assert got == [(3, 42, "INFO", "empty", "a/b", False), (9, 43, "ERROR", "it's", "b", True)]
    assert {r.log_timestamp for r in rows.collect()} == {clock}
    assert sorted(r.request_id for r in rejected.collect()) == [5, 7, 8, 10]


def test_audit_log_rejects_bad_entries(spark, warehouse):
    wh, _ = warehouse
    log = AuditLog(wh, user="tester", clock=lambda: dt.datetime(2021, 1, 1))
    log.write([("info", None, "Here")])
    with pytest.raises(ValueError):
        log.write([("warn", "x", "there")])
    assert [(r.log_type, r.log_msg, r.log_location) for r in log.table().collect()] == [("INFO", "empty", "here")]


def test_month_window_load_is_idempotent(spark, warehouse, data_dir):
    wh, log = warehouse
    plan = spark.read.parquet(str(data_dir / "odd" / "sales_plan.parquet"))
    first = loads.replace_months(wh, log, loads.PLAN_TABLE, plan, D(2021, 1, 1), D(2021, 8, 1))
    before = content(wh.table("plan"))
    second = loads.replace_months(wh, log, loads.PLAN_TABLE, plan, D(2021, 1, 1), D(2021, 8, 1))
    assert first == second == len(before)
    assert content(wh.table("plan")) == before
    assert {r.part_id for r in wh.table("plan").collect()} <= {f"2021{m:02d}" for m in range(1, 8)}


def test_bucketed_sales_upsert_matches_and_skips_table_shuffle(spark, warehouse, data_dir):
    from compare import diff

    wh, log = warehouse
    d = data_dir / "sf0.001"
    lines = spark.read.parquet(str(d / "receipt_lines.parquet"))
    delta = spark.read.parquet(str(d / "receipt_line_delta.parquet"))
    key = ["check_nm", "check_pos"]
    spec = loads.SALES_TABLE.bucketed(8, tuple(key))
    loads.load_fact(wh, log, spec, lines)
    table = wh.table("sales")
    batch_keys = delta.select(*key).distinct()
    settings = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k in settings:
            spark.conf.set(k, "-1")
        joined = table.join(batch_keys, key, "left_anti")
        joined.collect()
        final = joined._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        for k, v in saved.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    table_scan = next(line for line in final.splitlines() if "FileScan" in line and ".sales__" in line)
    assert "Bucketed: true" in table_scan
    assert final.count("Exchange hashpartitioning") == 1
    loads.upsert(wh, log, spec, delta, key)
    got = [tuple(r) for r in wh.table("sales").collect()]
    wh2, log2 = jobs_warehouse(spark)
    loads.load_sales_full(wh2, log2, lines)
    loads.upsert(wh2, log2, loads.SALES_TABLE, delta, key)
    assert not diff(got, [tuple(r) for r in wh2.table("sales").collect()])


def jobs_warehouse(spark):
    from vitrina import jobs

    return jobs.new_warehouse(spark, "test-plain")


def test_backfill_rerun_builds_marts_over_the_new_facts(spark, warehouse, data_dir):
    from compare import diff
    from pyspark.sql import functions as F
    from vitrina.plans import marts, runs

    wh, log = warehouse
    d = data_dir / "sf0.001"
    sales, plan, dim_lines = (
        spark.read.parquet(str(d / f"{n}.parquet")) for n in ("receipt_lines", "sales_plan", "dim_csv_lines")
    )
    first = [tuple(r) for r in runs.mart_backfill(wh, log, sales, plan, dim_lines, "202101", "202103").collect()]
    wh.drop("plan_fact_202102")
    again = [tuple(r) for r in runs.mart_backfill(wh, log, sales, plan, dim_lines, "202101", "202103").collect()]
    assert not diff(first, again)
    assert wh.exists("plan_fact_202102")
    doubled = sales.withColumn("quantity", F.col("quantity") * 2)
    changed = runs.mart_backfill(wh, log, doubled, plan, dim_lines, "202101", "202103")
    sold = marts.MART_COLUMNS.index("fact_qty") + 1
    assert sum(r[sold] for r in changed.collect()) == 2 * sum(r[sold] for r in first) != 0


def test_table_and_quarantine_hold_every_source_row_once(spark, warehouse, data_dir):
    from compare import diff

    wh, log = warehouse
    src = spark.read.parquet(str(data_dir / "odd" / "receipt_lines.parquet")).select(*SALES.names)
    loads.load_sales_full(wh, log, src)
    both = wh.table("sales").select(*SALES.names).unionByName(wh.table("sales_rejects").select(*SALES.names))
    assert not diff([tuple(r) for r in both.collect()], [tuple(r) for r in src.collect()])
    assert wh.table("sales_rejects").where("reasons IS NULL").count() == 0


def test_refresh_rerun_gives_the_same_tables(spark, warehouse, data_dir):
    from compare import diff
    from vitrina.plans import runs

    wh, log = warehouse
    d = data_dir / "sf0.001"
    sales, plan, dim_lines = (
        spark.read.parquet(str(d / f"{n}.parquet")) for n in ("receipt_lines", "sales_plan", "dim_csv_lines")
    )
    first = [tuple(r) for r in runs.warehouse_refresh(wh, log, sales, plan, dim_lines, "202105").collect()]
    tables = {t: [tuple(r) for r in wh.table(t).collect()] for t in ("sales", "plan", "product", "price", "region", "chanel")}
    again = [tuple(r) for r in runs.warehouse_refresh(wh, log, sales, plan, dim_lines, "202105").collect()]
    assert not diff(first, again)
    for t, rows in tables.items():
        assert not diff([tuple(r) for r in wh.table(t).collect()], rows), t


def test_failed_refresh_keeps_earlier_tables(spark, warehouse, data_dir):
    from vitrina.plans import runs

    wh, log = warehouse
    d = data_dir / "sf0.001"
    sales, plan, dim_lines = (
        spark.read.parquet(str(d / f"{n}.parquet")) for n in ("receipt_lines", "sales_plan", "dim_csv_lines")
    )
    runs.warehouse_refresh(wh, log, sales, plan, dim_lines, "202105")
    product_before = content(wh.table("product"))
    mart_before = wh.location("plan_fact_202105")
    # made-up malformed product lines, enough to reach the reject limit
    broken = spark.createDataFrame(
        [("product.csv", 10_000 + i, f"not;a;valid;line{i}") for i in range(10)], "file_name string, line_no int, line string"
    )
    with pytest.raises(loads.LoadRejected):
        runs.warehouse_refresh(wh, log, sales, plan, dim_lines.unionByName(broken), "202105")
    assert content(wh.table("product")) == product_before
    assert wh.location("plan_fact_202105") == mart_before
