"""Contiguous shards of nearly equal byte size.

The corpus is taken in key order and cut where the running byte total passes equal
targets, so each shard is one range of keys. Only the cutting keys, one for each shard,
leave the cluster; the texts themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .prefix_sums import running_totals
from .store import keep


def text_bytes(text: str | Column) -> Column:
    """UTF-8 bytes of a text plus one for its separator; NULL has no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shard_starts(placed: DataFrame, key: str, size: str, shards: int) -> list:
    """First key of every shard after the first, in order; fewer for small tables.

    A row belongs where the middle of its bytes falls, so a shard misses its target by
    half a row at most at either end. Rows with equal keys stay together.
    """
    total = placed.agg(F.max(F.col("before") + F.col(size))).first()[0] or 0
    if not total:
        return []
    middle = (2 * F.col("before") + F.col(size)) * F.lit(shards)
    shard = F.expr("wanted div whole")
    cut = placed.select(key, middle.alias("wanted"), F.lit(2 * total).alias("whole")).select(key, shard.alias("shard"))
    starts = cut.where("shard > 0").groupBy("shard").agg(F.min(key).alias("first_key")).orderBy("shard").collect()
    by_shard = {r["shard"]: r["first_key"] for r in starts}
    keys, following = [], None
    for k in range(shards - 1, 0, -1):  # a shard that no row falls into starts where the next one does
        following = by_shard.get(k, following)
        keys.append(following)
    return keys[::-1]


def shard_of(key: str | Column, starts: list) -> Column:
    """Number of the shard whose key range holds ``key``; NULL keys go to the first."""
    column = F.col(key) if isinstance(key, str) else key
    number = F.lit(0)
    for start in starts:
        if start is not None:
            number = number + F.coalesce((column >= F.lit(start)).cast("int"), F.lit(0))
    return number


def assign_shards(sized: DataFrame, key: str, size: str, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard from 0 without gaps.

    ``sized`` holds a key and a size of at least one, and no texts. An empty table gives
    an empty result; rows with equal keys share a shard, in the order of their files.
    """
    placed = keep(running_totals(sized, size, [key]), "placed")
    sharded = placed.withColumn("shard", shard_of(key, shard_starts(placed, key, size, shards)))
    firsts = sharded.groupBy("shard").agg(F.min("position").alias("first_position"))
    return (
        sharded.join(F.broadcast(firsts), "shard")  # one row for each shard
        .withColumn("slot", F.col("position") - F.col("first_position"))
        .drop("part", "row_no", "before", "position", "first_position")
    )


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with the number of their shard in the added column ``shard``.

    All columns stay as they are, except that a column already called ``shard`` is
    replaced. Empty and NULL texts count one byte.
    """
    placed = keep(running_totals(docs.select(F.col(key).alias("key"), text_bytes(text).alias("size")), "size", ["key"]), "placed")
    return docs.withColumn("shard", shard_of(key, shard_starts(placed, "key", "size", shards)).cast("int"))
