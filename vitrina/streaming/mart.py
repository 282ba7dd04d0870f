"""One month's plan-fact mart kept current while sales and plan rows arrive.

Both streams are reduced to sums per (region, code, channel) for the month in one
stateful streaming aggregation, whose state holds one row per group (bounded by the
catalogue, not by the number of lines) and survives restarts in the checkpoint.
Every micro-batch hands the complete, small aggregate to ``foreachBatch``, which
rebuilds the mart from it with the batch mart's own rules and republishes it by
repointing the table, so the mart stays readable throughout and a replayed batch
republishes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrina.functions.months import month_first_day
from vitrina.plans import marts
from vitrina.plans.publish import mart_spec
from vitrina.streaming.sources import state_partitions
from vitrina.warehouse import Warehouse


def month_sums(sales: DataFrame, plan: DataFrame, month: str) -> DataFrame:
    s = sales.where(marts.in_month(F.col("date"), month)).select(
        F.lit("sales").alias("kind"), "region", F.col("material").alias("code"), "distr_chan", "quantity"
    )
    p = plan.where(marts.in_month(F.col("date"), month)).select(
        F.lit("plan").alias("kind"), "region", F.col("matdirec").alias("code"), "distr_chan", "quantity"
    )
    return s.unionByName(p).groupBy("kind", "region", "code", "distr_chan").agg(F.sum("quantity").alias("quantity"))


def mart_from_sums(sums: DataFrame, product: DataFrame, month: str) -> DataFrame:
    """The month's mart from per-group sums (re-aggregating a sum leaves it unchanged)."""
    first = F.lit(month_first_day(month))
    sales = sums.where(F.col("kind") == "sales").select(
        first.alias("date"), "region", F.col("code").alias("material"), "distr_chan", "quantity"
    )
    plan = sums.where(F.col("kind") == "plan").select(
        first.alias("date"), "region", F.col("code").alias("matdirec"), "quantity", "distr_chan"
    )
    return marts.plan_fact_mart(sales, plan, product, month)


def start_mart_stream(
    wh: Warehouse,
    sales: DataFrame,
    plan: DataFrame,
    product: DataFrame,
    month: str,
    checkpoint: str,
    partitions: int,
    once: bool = True,
) -> StreamingQuery:
    """Keep the month's mart table current from streams of sales and plan rows.

    ``partitions`` is the number of state partitions for the life of the query: choose it
    for the largest cluster it will run on.
    """
    spec = mart_spec(month)
    wh.ensure(spec)  # readable, if empty, before the first batch

    def publish(batch: DataFrame, batch_id: int) -> None:
        sums = batch.persist()
        try:
            wh.replace(spec, mart_from_sums(sums, product, month))
        finally:
            sums.unpersist()

    writer = (
        month_sums(sales, plan, month)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    with state_partitions(wh.spark, partitions):
        return writer.start()
