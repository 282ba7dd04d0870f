"""Consecutive sequence numbers over a large table without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task. Here
the rows are range-partitioned on the ordering key and sorted inside each
partition; each partition's row count gives its starting offset (a table with one
row per partition), and a row's number is that offset plus its position. The
numbered rows are checkpointed to the shared checkpoint folder first, so the
offsets and positions are read from one materialised copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.session import shared_dir

POSITION_BITS = 33


def number_rows(df: DataFrame, order_by: str, out: str = "seq", parts: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, ... following ``order_by`` (which must be unique).

    ``parts`` range partitions (default: the cluster's default parallelism) share the
    work; each holds a contiguous run of the ordering key.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = parts or spark.sparkContext.defaultParallelism
    tagged = (
        df.repartitionByRange(n, order_by)
        .sortWithinPartitions(order_by)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    tagged = tagged.withColumn("_pid", F.shiftright("_mid", POSITION_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(out, F.col("_off") + F.col("_pos") + 1).drop("_mid", "_pid", "_pos", "_off")
