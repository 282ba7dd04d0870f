"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import keep


def _attach_to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Relink each node's neighbours to the smallest node among them and itself.

    ``links`` are pairs ``a > b``. With ``larger_only``, only the neighbours above the
    node move; otherwise those below it and the node itself. Nodes with very many
    neighbours are pre-aggregated and then joined, never gathered in one group.
    """
    if larger_only:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links
    smallest = around.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("of"), F.least("a", "low").alias("low"))
    joined = around.join(smallest, F.col("a") == F.col("of"))
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            smallest.select(F.col("of").alias("a"), F.col("low").alias("b"))
        )
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node that it reaches: columns ``node``, ``root``.

    ``links`` has the columns ``a`` and ``b``, in any direction, with repeats and loops
    allowed. Nodes without a link to another are not in the result. Links are moved to
    ever smaller nodes until each component is a star around its smallest one, which
    takes a number of steps that grows with the logarithm of the longest path.
    """
    current = keep(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        current = keep(_attach_to_smallest(_attach_to_smallest(current, True), False), "links")
