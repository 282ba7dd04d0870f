"""Resuming a backfill: which steps run, and that the marts equal a full rebuild."""

import datetime as dt

import pytest

from compare import diff
from vitrina import jobs
from vitrina.plans import backfill, loads, marts
from vitrina.specs import SALES

MONTHS = ["202101", "202102", "202103"]


@pytest.fixture()
def source(spark, data_dir):
    return {n: spark.read.parquet(str(data_dir / "sf0.001" / f"{n}.parquet")) for n in ("receipt_lines", "sales_plan", "dim_csv_lines")}


def ran(outcome):
    return {(r.step, r.month) for r in outcome.collect() if r.ran}


def assert_marts_are_current(wh, months):
    facts = [wh.table(t).drop("part_id") for t in ("sales", "plan")]
    for m in months:
        want = marts.plan_fact_mart(*facts, wh.table("product"), m)
        assert not diff(wh.table(f"plan_fact_{m}").collect(), want.collect())


def test_only_missing_and_affected_steps_run(spark, source, warehouse, monkeypatch):
    wh, log = warehouse

    def run(sales, **more):
        return backfill.run_backfill(wh, log, sales, source["sales_plan"], source["dim_csv_lines"], MONTHS[0], MONTHS[-1], **more)

    sales = source["receipt_lines"].select(*SALES.names)
    with monkeypatch.context() as broken:
        broken.setattr(backfill, "publish_marts", lambda *_: 1 / 0)  # the run stops before its marts
        with pytest.raises(ZeroDivisionError):
            run(sales)
    assert ran(run(sales, marts_until="202101")) == {("plan_fact", "202101")}
    assert not wh.exists("v_plan_fact")
    assert ran(run(sales.orderBy("check_nm"))) == {("plan_fact", "202102"), ("plan_fact", "202103")}
    assert wh.exists("v_plan_fact")
    assert_marts_are_current(wh, MONTHS)

    kept = {m: wh.location(f"plan_fact_{m}") for m in MONTHS}
    late = spark.createDataFrame([(dt.date(2021, 2, 3), "R001", "1", "1", 5, "late", "1")], SALES.schema)
    outcome = run(sales.unionByName(late))
    assert ran(outcome) == {("sales", "202102"), ("plan_fact", "202102")}
    assert [wh.location(f"plan_fact_{m}") == kept[m] for m in MONTHS] == [True, False, True]
    assert_marts_are_current(wh, MONTHS)
    for r in outcome.collect():
        if r.month:
            table = wh.table(r.step if r.step != "plan_fact" else f"plan_fact_{r.month}")
            assert r.row_count == (table if r.step == "plan_fact" else table.where(table.part_id == r.month)).count()
        else:
            assert r.row_count == wh.table(r.step).count()


def test_stretches_of_months():
    assert list(backfill._stretches(["202011", "202012", "202101", "202103"])) == [("202011", "202102"), ("202103", "202104")]


def test_three_runs_over_delivered_tables(spark, data_dir):
    rows = jobs.backfill_resume(spark, str(data_dir / "odd")).collect()
    assert len(rows) == 75
    done = {n: {(r.step, r.month) for r in rows if r.run == n and r.ran} for n in (1, 2, 3)}
    assert len(done[1]) == 22 and done[2] == {("plan_fact", m) for m in ("202105", "202106", "202107")}
    assert done[3] == {(s, m) for s in ("sales", "plan_fact") for m in ("202103", "202104", "202105")}
    assert [r.month for r in rows if r.run == 1 and r.row_count is None] == ["202105", "202106", "202107"]
