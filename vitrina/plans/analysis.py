"""What the sales history says about the future and about products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.months import month_first_day, shift_months
from vitrina.functions.numbers import code_as_int
from vitrina.plans.marts import fact_groups, join_products

GROUP = ("region", "matdirec", "distr_chan")


def sales_forecast(sales: DataFrame, product: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """The quantity expected of each fact group in every month from ``first_month`` to ``last_month``.

    The forecast for a month is the median of the group's earlier months, counted from its
    first one; months without sales are zero. Single large orders, which a mean or the last
    month would repeat, hardly move it. Only lines dated before the month take part; groups
    without any have no row. ``actual`` is what was sold in the month.
    """
    first, last = month_first_day(first_month), month_first_day(last_month)
    dated = sales.where(F.col("date") < F.lit(shift_months(last, 1))).withColumn("month", F.trunc("date", "month"))
    codes = dated.groupBy("month", "region", "material", "distr_chan").agg(F.sum("quantity").alias("qty"))
    monthly = fact_groups(join_products(codes, product)).withColumnRenamed("p_matdirec", "matdirec")
    sold = F.map_from_entries(F.collect_list(F.struct("month", F.coalesce("fact_sum", F.lit(0)))))
    groups = monthly.groupBy(*GROUP).agg(F.min("month").alias("since"), sold.alias("sold"))

    step = F.expr("INTERVAL 1 MONTH")
    targets = F.sequence(F.lit(first), F.lit(last), step)
    rows = groups.withColumn("target", F.explode(targets)).where(F.col("since") < F.col("target"))
    months = F.sequence("since", F.add_months("target", -1), step)
    past = F.array_sort(F.transform(months, lambda m: F.coalesce(F.try_element_at("sold", m), F.lit(0))))
    n = F.size("past")
    middle = (F.element_at("past", F.floor((n + 1) / 2).cast("int")) + F.element_at("past", F.floor(n / 2).cast("int") + 1)) / 2
    return rows.withColumn("past", past).select(
        F.date_format("target", "yyyyMM").alias("month"),
        *GROUP,
        middle.cast("double").alias("forecast"),
        F.coalesce(F.try_element_at("sold", F.col("target")), F.lit(0)).cast("bigint").alias("actual"),
    )


def products_bought_together(sales: DataFrame, product: DataFrame, top: int = 5) -> DataFrame:
    """For each product, the ``top`` others that share most receipts with it beyond chance.

    Chance is what two products would share if they were bought independently. Lines count
    that sold something listed on a receipt; a receipt is the set of its products. Pairs come
    from a join on the receipt, which adaptive execution splits where one is very long, and
    are counted before they are shuffled.
    """
    listed = product.select(F.col("material").alias("product")).distinct()
    lines = sales.where((F.col("quantity") > 0) & F.col("check_nm").isNotNull())
    baskets = lines.select("check_nm", code_as_int("material").alias("product")).distinct().join(listed, "product", "left_semi").checkpoint()
    receipts = F.lit(baskets.agg(F.count_distinct("check_nm")).first()[0]).cast("decimal(38,0)")
    per_product = baskets.groupBy("product").agg(F.count("*").alias("n"))

    # both sides are the same rows, so that they are shuffled once
    met = baskets.alias("a").join(baskets.alias("b"), "check_nm").where("a.product < b.product")
    pairs = met.groupBy(F.col("a.product").alias("product"), F.col("b.product").alias("companion")).agg(F.count("*").alias("receipts"))
    both = pairs.unionByName(pairs.select(F.col("companion").alias("product"), F.col("product").alias("companion"), "receipts"))
    counted = both.join(per_product, "product").join(per_product.select(F.col("product").alias("companion"), F.col("n").alias("m")), "companion")
    shared, by_chance = F.col("receipts") * receipts, F.col("n").cast("decimal(19,0)") * F.col("m").cast("decimal(19,0)")
    order = Window.partitionBy("product").orderBy(F.desc("excess"), "companion")
    ranked = counted.withColumn("excess", shared - by_chance).where("excess > 0").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select(
        F.col("product").alias("material"), "rank", "companion", "receipts", (shared.cast("double") / by_chance.cast("double")).alias("lift")
    )
