"""Running totals over a whole table without bringing it into one task.

Rows are dealt out by range, so every partition holds one stretch of the order. Each
partition reports its total, and a row's running total is what the earlier partitions
hold plus what precedes it in its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .store import keep


def running_totals(rows: DataFrame, size: str, order: list[str], group: str | None = None) -> DataFrame:
    """Add ``before`` (sizes of the earlier rows) and ``position`` (their number).

    With ``group``, totals start anew in each group; NULL is a group. Rows that tie in
    ``order`` keep the order of their files. A group or a repeated key of any size is
    spread over several partitions, because the row number takes part in the ranges.
    The columns ``part``, ``row_no``, ``before`` and ``position`` are added; ``rows``
    should hold only what the caller needs, as it is written once.
    """
    groups = [group] if group else []
    numbered = keep(rows.withColumn("row_no", F.monotonically_increasing_id()), "sizes")
    keys = [*groups, *order, "row_no"]
    ranged = numbered.repartitionByRange(*keys).withColumn("part", F.spark_partition_id())
    stretches = keep(ranged, "stretches")

    totals = stretches.groupBy("part", *groups).agg(F.sum(size).alias("held"), F.count("*").alias("rows_held"))
    earlier = Window.partitionBy(*groups).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("part").alias("of_part"),
        *[F.col(g).alias("of_group") for g in groups],
        F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("size_offset"),
        F.coalesce(F.sum("rows_held").over(earlier), F.lit(0)).alias("row_offset"),
    )
    same = F.col("part") == F.col("of_part")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col("of_group"))

    within = Window.partitionBy("part", *groups).orderBy(*order, "row_no")
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = stretches.withColumns(
        {"before": F.sum(size).over(upto) - F.col(size), "position": F.row_number().over(within) - 1}
    )
    return (
        placed.join(offsets, same)
        .withColumns({"before": F.col("before") + F.col("size_offset"), "position": F.col("position") + F.col("row_offset")})
        .drop("of_part", "of_group", "size_offset", "row_offset")
    )
