"""Rejects of successive loads, against hand-worked states."""

import datetime as dt

from vitrina.plans import loads
from vitrina.plans.rejects import reject_history
from vitrina.specs import SALES

LONG = "x" * 30  # longer than a region may be


def sales(spark, rows):
    return spark.createDataFrame([(dt.date.fromisoformat(d) if d else None, r, "1", "1", 1, n, p) for d, r, n, p in rows], SALES.schema)


def states(wh):
    return {(r.load_no, r.check_nm, r.check_pos): (r.state, r.closed_by) for r in reject_history(wh, loads.SALES_TABLE).collect()}


def test_rejects_outlive_later_loads_and_are_closed_by_the_first_that_holds_them(spark, warehouse):
    wh, log = warehouse
    first = [("2021-01-05", LONG, "a", "1"), ("2021-02-05", LONG, "b", "1"), ("2021-03-05", LONG, "c", "1"), (None, "R1", None, "9"), ("2021-01-06", "R1", "d", "1")]
    loads.load_sales_full(wh, log, sales(spark, first))
    assert set(states(wh).values()) == {("open", None)}
    clean = sales(spark, [("2021-02-07", "R1", "e", "1")])
    loads.replace_months(wh, log, loads.SALES_TABLE, clean, "2021-02-01", "2021-03-01")
    assert states(wh) == {
        (1, "a", "1"): ("open", None), (1, "b", "1"): ("replaced", 2), (1, "c", "1"): ("open", None), (1, None, "9"): ("open", None),
    }
    loads.upsert(wh, log, loads.SALES_TABLE, sales(spark, [("2021-01-05", "R1", "a", "1"), ("2021-03-05", LONG, "c", "1")]), ["check_nm", "check_pos"])
    loads.upsert(wh, log, loads.SALES_TABLE, sales(spark, [("2021-03-05", "R1", "c", "1"), (None, "R1", "b", "1")]), ["check_nm", "check_pos"])
    assert states(wh) == {
        (1, "a", "1"): ("resolved", 3), (1, "b", "1"): ("replaced", 2), (1, "c", "1"): ("replaced", 3), (1, None, "9"): ("open", None),
        (3, "c", "1"): ("resolved", 4),
    }


def test_named_batch_that_runs_again_keeps_its_rejects_once(spark, warehouse):
    wh, log = warehouse
    loads.load_sales_full(wh, log, sales(spark, [("2021-01-05", "R1", "a", "1")]))
    for _ in range(2):
        loads.upsert(wh, log, loads.SALES_TABLE, sales(spark, [("2021-01-05", LONG, "b", "1")]), ["check_nm", "check_pos"], name="batch 0")
    assert states(wh) == {(2, "b", "1"): ("open", None)}
