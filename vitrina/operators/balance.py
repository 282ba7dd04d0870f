"""Distribution of a table over shards by a key, without the skew of hot keys.

Keys with at most a tenth of a mean shard stay whole, in hash buckets; larger ones are cut
into pieces. Rows of a cut key are dealt to its pieces by a hash of columns that tell its
rows apart, so all sizes are known before anything is written and a repeated run deals
alike. Buckets and pieces are then packed, the largest first, each into the shard with the
fewest rows so far.

The driver packs some hundreds of buckets and pieces for each shard, whatever the number of
keys and rows; at most ten keys a shard can need cutting.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.session import shared_dir

#: Part of a mean shard up to which a key stays whole, and which a shard may exceed the mean by.
SLACK = 0.1
BUCKETS, PIECES = 400, 40


def pack(sizes: dict[int, int], shards: int) -> tuple[dict[int, int], int]:
    """The shard of each bucket or piece, and the rows of the fullest shard."""
    filled = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        held, placed[slot] = heapq.heappop(filled)
        heapq.heappush(filled, (held + size, placed[slot]))
    return placed, max(filled)[0]


def balance(rows: DataFrame, key: str, apart: list[str], shards: int, out: str = "shard") -> DataFrame:
    """Add the shard, 0 to ``shards - 1``, of every row; none holds more than 1.1 times the mean.

    NULL is a key like others. ``apart`` names columns that tell the rows of a key apart,
    such as their place in a file; they are not in the result.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    counts = rows.groupBy(F.col(key).alias("of")).agg(F.count("*").alias("n")).checkpoint()
    mean = (counts.agg(F.sum("n")).first()[0] or 0) / shards
    hot = counts.where(F.col("n") > SLACK * mean).orderBy("of").collect()
    finer = 1
    while True:
        buckets = BUCKETS * finer * shards
        cuts, first = [], buckets
        for k in hot:
            pieces = -(-PIECES * finer * k.n // max(1, int(mean)))
            cuts.append((k.of, first, pieces))
            first += pieces
        cut = F.broadcast(spark.createDataFrame(cuts, f"of {counts.schema['of'].dataType.simpleString()}, first long, pieces long"))
        piece = F.col("first") + F.pmod(F.xxhash64(*apart), "pieces")
        dealt = rows.join(cut, F.col(key).eqNullSafe(F.col("of")), "left").withColumn(
            "slot", F.coalesce(piece, F.pmod(F.xxhash64(key), F.lit(buckets)))
        )
        whole = counts.where(F.col("n") <= SLACK * mean).groupBy(F.pmod(F.xxhash64("of"), F.lit(buckets)).alias("slot")).agg(F.sum("n").alias("n"))
        sizes = whole.unionByName(dealt.where("pieces IS NOT NULL").groupBy("slot").agg(F.count("*").alias("n")))
        placed, fullest = pack({r.slot: r.n for r in sizes.collect()}, shards)
        if fullest <= max((1 + SLACK) * mean, mean + 1):
            break
        if finer > 1000:
            raise ValueError(f"{apart} do not tell the rows of a hot {key} apart")
        finer *= 4  # several large keys met in a bucket, or many rows in a piece
    shard_of = F.broadcast(spark.createDataFrame([*placed.items()], f"slot long, `{out}` int"))
    return dealt.join(shard_of, "slot").select(*[c for c in rows.columns if c not in apart], out)
