"""A backfill that can be stopped and resumed, and redoes only what changed inputs affect.

The run is a graph of steps: a load for each dimension, a load for each month of both facts,
then a mart for each month. The table ``backfill_steps`` keeps, for every step that finished,
a fingerprint of what it read. A step runs if it never finished or if its input differs:

* a dimension reads the lines of its file;
* a month of a fact reads the valid source rows dated in it;
* a mart reads the loaded sales and plan rows of its month, and the products.

So a corrected month reloads that month and rebuilds its mart, and nothing else is written.
Fingerprints are sums of row hashes: repeated rows count, the order of rows doesn't.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.audit import AuditLog
from vitrina.functions.months import month_first_day, months_between_keys, shift_months
from vitrina.operators.quality import rule_reasons
from vitrina.plans import loads, marts
from vitrina.plans.publish import bind_report_view, publish_marts
from vitrina.plans.runs import DIMENSION_FILES
from vitrina.specs import DIMENSIONS, Column as SpecColumn, TableSpec
from vitrina.warehouse import Warehouse

MART = "plan_fact"
STEPS = TableSpec(
    "backfill_steps",
    (
        SpecColumn("finished", "bigint"),  # counts up with every entry
        SpecColumn("step", "string"),
        SpecColumn("month", "string"),
        SpecColumn("input", "string"),
        SpecColumn("row_count", "bigint"),
    ),
)
OUTCOME = "step string, month string, ran boolean, row_count bigint"
NOTHING = (0, "0")


def fingerprints(rows: DataFrame, by: Column) -> dict[str, tuple[int, str]]:
    """Number of rows and fingerprint of each group; the groups are few, such as months."""
    values = [v for c in rows.columns for v in (F.col(c), F.col(c).isNull())]  # a hash skips NULLs
    hashed = rows.select(by.alias("_group"), *[F.xxhash64(F.lit(seed), *values).alias(f"h{seed}") for seed in (1, 2)])
    # sums of 22 bits at a time stay within a long, which is much faster to add up than a decimal
    sums = [F.sum(_bits(F.col(f"h{seed}"), i)).alias(f"h{seed}_{i}") for seed in (1, 2) for i in range(3)]
    found = hashed.groupBy("_group").agg(F.count("*").alias("n"), *sums).collect()
    total = lambda r, seed: sum(r[f"h{seed}_{i}"] << (22 * i) for i in range(3))
    return {r["_group"]: (r.n, f"{r.n}:{total(r, 1)}:{total(r, 2)}") for r in found}


def _bits(number: Column, i: int) -> Column:
    """Bits ``22 * i`` and up of a long; the last piece has its sign."""
    piece = F.shiftright(number, 22 * i)
    return piece if i == 2 else piece.bitwiseAND(F.lit((1 << 22) - 1))


class StepBook:
    """The finished steps of a warehouse's backfills, and what the present run did."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        wh.ensure(STEPS)
        latest = F.max_by(F.struct("input", "row_count"), "finished").alias("last")
        rows = wh.table(STEPS.name).groupBy("step", "month").agg(latest, F.max("finished").alias("finished")).collect()
        self.last = {(r.step, r.month): (r["last"]["input"], r["last"]["row_count"]) for r in rows}
        self.entries = max((r.finished for r in rows), default=0)
        self.ran: set[tuple[str, str | None]] = set()

    def due(self, step: str, month: str | None, given: str) -> bool:
        return self.last.get((step, month), (None,))[0] != given

    def finish(self, step: str, done: dict[str | None, tuple[str, int]]) -> None:
        """Note the months of a step that finished, with their inputs and rows."""
        rows = []
        for month, (given, count) in done.items():
            self.entries += 1
            rows.append((self.entries, step, month, given, count))
            self.last[step, month] = given, count
            self.ran.add((step, month))
        if rows:
            self.wh.append_rows(STEPS, rows)

    def outcome(self, steps: list[tuple[str, str | None]]) -> DataFrame:
        rows = [(*s, s in self.ran, self.last.get(s, (None, None))[1]) for s in steps]
        return self.wh.spark.createDataFrame(rows, OUTCOME)


def _stretches(months: list[str]) -> Iterator[tuple[str, str]]:
    """First month and the month after the last, of each gapless stretch of sorted months."""
    following = {m: months_between_keys(m, shift_months(month_first_day(m), 2))[1] for m in months}
    start = None
    for m in months:
        start = start or m
        if following[m] not in following:
            yield start, following[m]
            start = None


def run_backfill(
    wh: Warehouse,
    log: AuditLog,
    sales: DataFrame,
    plan: DataFrame,
    dim_lines: DataFrame,
    first_month: str,
    last_month: str,
    marts_until: str | None = None,
) -> DataFrame:
    """Bring all steps up to date that are not; returns each with whether it ran and its rows.

    ``marts_until`` ends the run after that month's mart, for a limited time slot; the next
    run goes on from there. A run that failed is resumed in the same way, by running again.
    The reporting view is bound to the last month once all marts exist.
    """
    first, end = month_first_day(first_month), shift_months(month_first_day(last_month), 1)
    months = months_between_keys(first, end)
    book = StepBook(wh)
    log.info("backfill", f"start backfill {months[0]}..{months[-1]}")

    files = fingerprints(dim_lines, F.col("file_name"))
    for name, file_name in DIMENSION_FILES.items():
        given = files.get(file_name, NOTHING)[1]
        if book.due(name, None, given):
            loaded = loads.load_dimension(wh, log, DIMENSIONS[name], loads.file_lines(dim_lines, file_name))
            book.finish(name, {None: (given, loaded.rows)})

    month = F.date_format("date", "yyyyMM")
    in_months = (F.col("date") >= F.lit(first)) & (F.col("date") < F.lit(end))
    for spec, source in ((loads.SALES_TABLE, sales), (loads.PLAN_TABLE, plan)):
        base = spec.without_partition()
        valid = fingerprints(source.select(*base.names).where(in_months & rule_reasons(base).isNull()), month)
        due = [m for m in months if book.due(spec.name, m, valid.get(m, NOTHING)[1])]
        for start, after in _stretches(due):
            loads.replace_months(wh, log, spec, source, start, after)
            book.finish(spec.name, {m: valid.get(m, NOTHING)[::-1] for m in months_between_keys(start, after)})

    facts = [loads.month_rows(wh, spec.name, months) for spec in (loads.SALES_TABLE, loads.PLAN_TABLE)]
    loaded = [fingerprints(rows.where(in_months), month) for rows in facts]
    products = fingerprints(wh.table("product"), F.lit("all")).get("all", NOTHING)[1]
    inputs = {m: " ".join([*(known.get(m, NOTHING)[1] for known in loaded), products]) for m in months}
    due = [m for m in months if book.due(MART, m, inputs[m]) and (marts_until is None or m <= marts_until)]
    if due:
        counts = publish_marts(wh, log, due, marts.plan_fact_months(*facts, wh.table("product"), due))
        book.finish(MART, {m: (inputs[m], counts[m]) for m in due})
    if all((MART, m) in book.last for m in months):
        bind_report_view(wh, months[-1])
    log.info("backfill", f"end backfill {months[0]}..{months[-1]}")
    steps = [(name, None) for name in DIMENSION_FILES] + [(t, m) for m in months for t in ("sales", "plan")]
    return book.outcome(steps + [(MART, m) for m in months])
