"""A filter that tells, without a shuffle, which rows of a table surely hold no key of a batch.

A join of a large table with more keys than can be broadcast shuffles the whole table, though
most of its rows match nothing. The filter has bitmaps like those of ``vitrina.plans.key_index``,
but of all keys of one batch. They are small enough to be sent to every executor, so that only
rows that may match have to be shuffled for the exact join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.operators.layout import deal_out
from vitrina.plans.key_index import _four_bits, _places, _set_bits

#: Up to so many keys are left to a plain join, which broadcasts them.
FEW_KEYS = 100_000
#: With so many keys in a bitmap, about one absent key in forty looks present.
KEYS_A_BITMAP = 4096
#: At most 64 MB are sent. Still more keys fill the bitmaps further, which then rule out fewer rows.
MOST_BITMAPS = 16384

Split = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


@contextmanager
def split_by_keys(keys: DataFrame, key: list[str], count: int) -> Iterator[Split]:
    """A function that splits rows into those that may have one of ``keys`` and those that surely don't.

    There are about ``count`` keys; with few of them, all rows may have one. What the function
    returns has to be used inside the block.
    """
    if count <= FEW_KEYS:
        yield lambda rows: (rows, rows.where(F.lit(False)))
        return
    size = min(MOST_BITMAPS, 1 << (count // KEYS_A_BITMAP).bit_length())
    chosen, places = _places(key)
    bitmap_no = F.pmod(chosen, F.lit(size)).cast("bigint").alias("bitmap_no")
    placed = deal_out(keys.dropna(subset=key).select(bitmap_no, places.alias("places")), count, "bitmap_no").distinct()
    bitmaps = placed.groupBy("bitmap_no").agg(F.collect_list("places").alias("places")).select("bitmap_no", _set_bits("array<bigint>")("places").alias("bits"))
    bitmaps = bitmaps.persist()

    def split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        marked = rows.select("*", bitmap_no, places.alias("places")).join(F.broadcast(bitmaps), "bitmap_no", "left")
        possible = F.lit(True)
        for bit in _four_bits(F.col("places")):
            word = F.get("bits", F.shiftright(bit, 6).cast("int"))
            possible &= F.bit_get(word, bit.bitwiseAND(F.lit(63)).cast("int")) == 1
        possible = F.coalesce(possible, F.lit(False))
        return marked.where(possible).select(*rows.columns), marked.where(~possible).select(*rows.columns)

    try:
        yield split
    finally:
        bitmaps.unpersist()
