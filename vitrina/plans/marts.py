"""Monthly marts: plan versus actual, regional bestsellers, the reporting view and
the trailing three-month sales mart.

Every mart is a pure function of its input DataFrames and a month key; publishing
is separate (see ``vitrina.plans.publish``).

Plan shape of the plan-fact mart. The month's sales are aggregated once by
(region, material, channel) before anything is joined, combined map-side, so the
shuffle carries at most one row per distinct group per task however many lines a hot
product or region has. That small aggregate is joined to the product dimension (by
the trimmed integer code; a code listed twice joins twice) and feeds both the fact
groups and the bestseller ranking. The bestseller is a ``min`` over an ordering
struct, an ordinary hash aggregate with partial aggregation, rather than a
window sort. The plan is aggregated by its own keys and left-joined to the facts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.functions.months import month_first_day, month_range, shift_months
from vitrina.functions.numbers import code_as_int, percent_achieved
from vitrina.operators.layout import deal_out

# Bestseller text for rows whose region sold nothing ("absent").
NO_BESTSELLER = "Отсутствует"

MART_COLUMNS = ["region", "matdirec", "distr_chan", "plan_qty", "fact_qty", "pct_achieved", "top_material"]
REPORT_COLUMNS = [
    "region",
    "region_name",
    "matdirec",
    "distr_chan",
    "channel_name",
    "pct_achieved",
    "top_material",
    "top_brand",
    "top_name",
    "top_price",
]


@dataclass(frozen=True)
class Lookup:
    """A dimension that the report reads: its keys and the columns it adds, each as
    report column -> dimension column."""

    table: str
    keys: dict[str, str]
    adds: dict[str, str]


def report_lookups(price_by_channel: bool = False) -> tuple[Lookup, ...]:
    """``top_code`` is the bestseller's code as an integer. The price is that of the region
    and product, and with ``price_by_channel`` of the row's own channel."""
    channel = {"distr_chan": "distr_chan"}
    return (
        Lookup("region", {"region": "region"}, {"region_name": "txt"}),
        Lookup("chanel", channel, {"channel_name": "txtsh"}),
        Lookup("product", {"top_code": "material"}, {"top_brand": "brand", "top_name": "txt"}),
        Lookup("price", {"region": "region", "top_code": "material"} | (channel if price_by_channel else {}), {"top_price": "price"}),
    )


def in_month(date: Column, month: str, any_year: bool = False) -> Column:
    """Rows dated in calendar month ``month``; with ``any_year`` the same month number
    in any year (NULL dates never count)."""
    if any_year:
        return date.isNotNull() & (F.month(date) == F.lit(month_first_day(month).month))
    return month_range(date, month)


def tag_months(df: DataFrame, months: list[str], any_year: bool = False) -> DataFrame:
    """Keep rows dated in one of ``months`` and add their ``month`` key (``YYYYMM``).

    The filter compares the bare date column with literal bounds, so it is pushed to
    the scan; with ``any_year`` (one month only) the month number is matched instead.
    """
    d = F.col("date")
    if any_year:
        if len(months) != 1:
            raise ValueError("any_year takes exactly one month")
        return df.where(in_month(d, months[0], True)).withColumn("month", F.lit(months[0]))
    firsts = sorted(month_first_day(m) for m in months)
    cond = (d >= F.lit(firsts[0])) & (d < F.lit(shift_months(firsts[-1], 1)))
    key = F.date_format(d, "yyyyMM")
    wanted = sorted(set(months))
    contiguous = len(wanted) == len(firsts) and all(
        shift_months(a, 1) == b for a, b in zip(firsts, firsts[1:])
    )
    if not contiguous:
        cond = cond & key.isin(wanted)
    return df.where(cond).withColumn("month", key)


def sales_by_code(sales: DataFrame, months: list[str], any_year: bool = False) -> DataFrame:
    """Sales summed per (month, region, material, distr_chan) as stored text."""
    return (
        tag_months(sales, months, any_year)
        .groupBy("month", "region", "material", "distr_chan")
        .agg(F.sum("quantity").alias("qty"))
    )


def joined_sales(sales: DataFrame, product: DataFrame, months: list[str], any_year: bool = False) -> DataFrame:
    """Sales per code joined to the product dimension on the trimmed integer code.

    Output: month, region, material, distr_chan, qty, material_int, p_matdirec; one
    row per matching product row (duplicate product codes join twice).
    """
    return join_products(sales_by_code(sales, months, any_year), product)


def join_products(rows: DataFrame, product: DataFrame) -> DataFrame:
    """Rows with a ``material`` text, joined to the products with that integer code."""
    dim = product.select(F.col("material").alias("material_int"), F.col("matdirec").alias("p_matdirec")).where(
        F.col("material_int").isNotNull()
    )
    return rows.withColumn("material_int", code_as_int("material")).join(dim, "material_int", "inner")


def bestseller_of(joined: DataFrame) -> DataFrame:
    """Per month and region, the material text with the largest joined quantity.

    Ties go to the smaller integer code, then the smaller text; a group whose
    quantities are all NULL ranks last. Output: month, region, top_material, top_qty.
    """
    per_product = joined.groupBy("month", "region", "material", "material_int").agg(F.sum("qty").alias("total"))
    order = F.struct(
        F.col("total").isNull().alias("no_total"),
        (-F.col("total")).alias("neg_total"),
        F.col("material_int").alias("code"),
        F.col("material").alias("text"),
        F.col("total").alias("total"),
    )
    best = per_product.groupBy("month", "region").agg(F.min(order).alias("b"))
    return best.select("month", "region", F.col("b.text").alias("top_material"), F.col("b.total").alias("top_qty"))


def region_bestseller(sales: DataFrame, product: DataFrame, month: str, any_year: bool = False) -> DataFrame:
    """The product sold in the greatest quantity in each region in ``month``, among
    products present in the product dimension; a NULL region is its own row."""
    return bestseller_of(joined_sales(sales, product, [month], any_year)).drop("month")


def fact_groups(joined: DataFrame) -> DataFrame:
    return joined.groupBy("month", "region", "p_matdirec", "distr_chan").agg(F.sum("qty").alias("fact_sum"))


def plan_groups(plan: DataFrame, months: list[str], any_year: bool = False) -> DataFrame:
    return (
        tag_months(plan, months, any_year)
        .groupBy("month", "region", "matdirec", "distr_chan")
        .agg(F.sum("quantity").alias("plan_sum"))
        .withColumn("matdirec_int", code_as_int("matdirec"))
    )


def plan_fact_mart(
    sales: DataFrame,
    plan: DataFrame,
    product: DataFrame,
    month: str,
    any_year: bool = False,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Planned and sold quantity, percent achieved and the regional bestseller per
    (region, product direction, channel) for ``month``.

    Default: one row per plan group whose (non-NULL) region has a bestseller; facts
    without a plan are not shown. ``keep_unmatched`` reconciles both sides fully:
    unplanned fact groups appear too (direction as the integer's text) and regions
    without a bestseller get ``NO_BESTSELLER``. ``any_year`` matches the month number
    in any year instead of one calendar month.
    """
    return plan_fact_months(sales, plan, product, [month], any_year, keep_unmatched).drop("month")


def plan_fact_months(
    sales: DataFrame,
    plan: DataFrame,
    product: DataFrame,
    months: list[str],
    any_year: bool = False,
    keep_unmatched: bool = False,
) -> DataFrame:
    """The plan-fact mart of several months in one pass, with a leading ``month`` column.

    The month is one more key of every aggregation and join, so N months cost one
    scan and one set of shuffles instead of N.
    """
    joined = joined_sales(sales, product, months, any_year)
    facts = fact_groups(joined)
    best = bestseller_of(joined).select("month", "region", "top_material")
    plans = plan_groups(plan, months, any_year)

    p = plans.withColumn("_planned", F.lit(True)).alias("p")
    f = facts.alias("f")
    # NULL keys never match. The keys are compared null-safely and NULLs are excluded
    # on the plan side only, so the optimizer infers no extra filter into the fact
    # branch and both facts and bestsellers reuse one scan of the month's sales.
    keys = [("region", "region"), ("distr_chan", "distr_chan"), ("matdirec_int", "p_matdirec")]
    cond = F.col("p.month") == F.col("f.month")
    for pk, fk in keys:
        cond = cond & F.col(f"p.{pk}").isNotNull() & F.col(f"p.{pk}").eqNullSafe(F.col(f"f.{fk}"))
    planned = F.col("p._planned").isNotNull()
    quantities = [
        F.coalesce(F.col("p.plan_sum"), F.lit(0)).cast("bigint").alias("plan_qty"),
        F.coalesce(F.col("f.fact_sum"), F.lit(0)).cast("bigint").alias("fact_qty"),
    ]
    if not keep_unmatched:
        matched = p.join(f, cond, "left").select(
            F.col("p.month").alias("month"),
            F.col("p.region").alias("region"),
            F.col("p.matdirec").alias("matdirec"),
            F.col("p.distr_chan").alias("distr_chan"),
            *quantities,
        )
        out = _with_bestseller(matched, best, "inner")
    else:
        matched = p.join(f, cond, "full_outer").select(
            F.when(planned, F.col("p.month")).otherwise(F.col("f.month")).alias("month"),
            F.when(planned, F.col("p.region")).otherwise(F.col("f.region")).alias("region"),
            F.when(planned, F.col("p.matdirec")).otherwise(F.col("f.p_matdirec").cast("string")).alias("matdirec"),
            F.when(planned, F.col("p.distr_chan")).otherwise(F.col("f.distr_chan")).alias("distr_chan"),
            *quantities,
        )
        out = _with_bestseller(matched, best, "left").withColumn(
            "top_material", F.coalesce("top_material", F.lit(NO_BESTSELLER))
        )
    return out.select(
        "month",
        "region",
        "matdirec",
        "distr_chan",
        "plan_qty",
        "fact_qty",
        percent_achieved("fact_qty", "plan_qty").alias("pct_achieved"),
        "top_material",
    )


def _with_bestseller(rows: DataFrame, best: DataFrame, how: str) -> DataFrame:
    """Attach the bestseller of each row's month and region (a NULL region has none)."""
    b = best.withColumnRenamed("region", "_best_region").withColumnRenamed("month", "_best_month")
    cond = (
        (F.col("month") == F.col("_best_month"))
        & F.col("region").isNotNull()
        & F.col("region").eqNullSafe(F.col("_best_region"))
    )
    return rows.join(b, cond, how).drop("_best_region", "_best_month")


def plan_fact_report(
    mart: DataFrame,
    region: DataFrame,
    chanel: DataFrame,
    product: DataFrame,
    price: DataFrame,
    price_by_channel: bool = False,
) -> DataFrame:
    """The plan-fact mart with region and channel names and the bestseller's brand,
    name and price.

    Inner joins throughout: a mart row with no region, channel, product or price
    match yields no row, and repeated dimension or price rows multiply rows. The
    region and channel dimensions are small lists, and the product and price joins see only
    the mart's few hundred rows on the other side, so adaptive execution broadcasts
    whichever side turns out small at run time.
    """
    dims = {"region": region, "chanel": chanel, "product": product, "price": price}
    rows = mart.withColumn("top_code", code_as_int("top_material"))
    for look in report_lookups(price_by_channel):
        shown = [F.col(c).alias(name) for name, c in {**look.keys, **look.adds}.items()]
        rows = rows.join(dims[look.table].select(*shown), list(look.keys))
    return rows.select(*REPORT_COLUMNS)


def trailing_window(date: Column, month: str) -> Column:
    """``first day of month - 3 months <= date <= first day of month``, both inclusive."""
    first = month_first_day(month)
    return (date >= F.lit(shift_months(first, -3))) & (date <= F.lit(first))


def _trailing_aggs(approx: bool, rsd: float):
    distinct = (
        F.approx_count_distinct("check_nm", rsd) if approx else F.count_distinct("check_nm")
    ).alias("chk_cnt")
    return [F.sum("quantity").alias("qnt"), distinct]


# Relative standard deviation of the approximate receipt count: 4,096 registers per
# group, about 3 KB of sketch, and a standard error near 1.6%.
APPROX_RSD = 0.02


def sales_trailing_mart(sales: DataFrame, month: str, approx: bool = False, rsd: float = APPROX_RSD) -> DataFrame:
    """Quantity and distinct receipts per (region, material, channel) over the three
    months before ``month``, day one of ``month`` included. No product join.

    ``approx`` swaps the exact distinct count (a second aggregation level keyed by
    receipt, whose shuffle grows with the number of receipts) for a HyperLogLog++
    sketch per group merged map-side, whose shuffle grows only with the groups.
    """
    return (
        sales.where(trailing_window(F.col("date"), month))
        .groupBy("region", "material", "distr_chan")
        .agg(*_trailing_aggs(approx, rsd))
    )


def sales_trailing_by_month(sales: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """The trailing mart for every month from ``first_month`` to ``last_month`` in one pass.

    A line dated ``d`` counts for every month whose first day lies in
    ``[d, d + 3 months]``: at most four months. Lines are shuffled once each, by group and
    receipt, and only then copied to their months, so the receipts of a month are told
    apart where they are. Lines without a receipt are dealt out by date and quantity instead.
    The table is scanned once, whatever the number of months.
    """
    group = ["region", "material", "distr_chan"]
    lo, hi = month_first_day(first_month), month_first_day(last_month)
    d = F.col("date")
    first_after = F.when(F.dayofmonth(d) == 1, F.trunc(d, "month")).otherwise(F.add_months(F.trunc(d, "month"), 1))
    months = F.sequence(first_after, F.add_months(F.trunc(d, "month"), 3), F.expr("INTERVAL 1 MONTH"))
    spread = F.when(F.col("check_nm").isNull(), F.hash("date", "quantity")).otherwise(0).alias("spread")
    lines = sales.where((d >= F.lit(shift_months(lo, -3))) & (d <= F.lit(hi))).select("date", *group, "quantity", "check_nm", spread)
    exploded = (
        deal_out(lines, sales.count(), *group, "check_nm", "spread")
        .select(*group, "quantity", "check_nm", "spread", F.explode(months).alias("m"))
        .where((F.col("m") >= F.lit(lo)) & (F.col("m") <= F.lit(hi)))
    )
    receipts = exploded.groupBy("m", *group, "check_nm", "spread").agg(F.sum("quantity").alias("quantity"))
    return (
        receipts.groupBy("m", *group)
        .agg(F.sum("quantity").alias("qnt"), F.count("check_nm").alias("chk_cnt"))
        .select(F.date_format("m", "yyyyMM").alias("month"), *group, "qnt", "chk_cnt")
    )


def receipt_value_mart(sales: DataFrame, price: DataFrame, month: str) -> DataFrame:
    """Sales value and average receipt per region and channel over the trailing window.

    A line is worth its quantity times the highest price listed for its region, channel
    and product; without a price or a quantity it has no value and is counted apart.
    """
    listed = price.groupBy("region", "distr_chan", F.col("material").alias("code")).agg(F.max("price").alias("price"))
    lines = sales.where(trailing_window(F.col("date"), month)).withColumn("code", code_as_int("material"))
    value = F.col("quantity").cast("bigint") * F.col("price")
    valued = lines.join(listed, ["region", "distr_chan", "code"], "left").withColumn("value", value)
    receipt = F.when(F.col("value").isNotNull(), F.col("check_nm"))
    return (
        valued.groupBy("region", "distr_chan")
        .agg(
            F.sum("value").alias("amount"),
            F.count_distinct(receipt).alias("receipts"),
            F.count_if(F.col("value").isNull()).alias("unpriced_lines"),
        )
        .withColumn("avg_receipt", F.when(F.col("receipts") > 0, F.col("amount") / F.col("receipts")))
        .select("region", "distr_chan", "amount", "receipts", "avg_receipt", "unpriced_lines")
    )
