"""Near-duplicate texts by SimHash fingerprints.

Two texts are linked if their 64-bit fingerprints differ in few bits. To find such pairs
without comparing all, every fingerprint is mapped to the number of bits set in each of
its two-bit segments. The Manhattan distance of two such count vectors never exceeds the
number of differing bits, so pairs beyond the limit there need no further look. The grid
over the counts makes this a join: the segments form a few groups, and as d differing bits
leave all but d groups untouched, near pairs share the cell of some choice of the others.
Untouched segments have the same count and also the same high bit. Cells are told apart by
both, so that among a billion unrelated fingerprints each meets only about 300 others.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import components
from .store import keep
from .textrows import map_texts

LOW_BITS = 0x5555555555555555
GROUPS = 7


def fingerprint(words: list[bytes], shingle: int) -> int:
    """Bits that more than half of the hashes of all runs of ``shingle`` words have set."""
    import numpy as np
    from xxhash import xxh64_intdigest

    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    last = ends[shingle - 1 :] - 1 if len(words) > shingle else ends[-1:] - 1
    first = np.concatenate([[0], ends])[: len(last)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), 1 << 16):
        spans = zip(first[at : at + (1 << 16)].tolist(), last[at : at + (1 << 16)].tolist(), strict=True)
        hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, carried: list[str], shingle: int = 4, text: str = "text") -> DataFrame:
    """Add ``fingerprint`` (BIGINT, all 64 bits used) to the columns ``carried``.

    Whole texts count, with A-Z in lower case and split at ASCII white space. A text of
    fewer words than a shingle is one shingle; empty and NULL texts get 0.
    """

    def work():
        return lambda texts: {"fingerprint": [fingerprint(t.lower().split(), shingle) if t else 0 for t in texts]}

    return map_texts(docs, carried, T.StructType([T.StructField("fingerprint", T.LongType())]), work, text)


def segment_counts(fp: str) -> Column:
    """Bits set in each two-bit segment, as 00, 01 or 11.

    So written, two count vectors differ in as many bits as their Manhattan distance.
    """
    upper = f"shiftrightunsigned({fp}, 1)"
    return F.expr(f"(({upper} | {fp}) & {LOW_BITS}L) | shiftleft({upper} & {fp} & {LOW_BITS}L, 1)")


def _cells(distance: int) -> list[int]:
    """Masks of the segments that make up each cell key: all but ``distance`` groups.

    A masked fingerprint holds the count and the high bit of each of these segments.
    """
    groups = max(GROUPS, distance + 2)
    spans = [sum(3 << (2 * s) for s in range(32) if s * groups // 32 == g) for g in range(groups)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return [signed(sum(spans[g] for g in kept)) for kept in combinations(range(groups), groups - distance)]


def near_fingerprints(prints: DataFrame, distance: int = 4, crowded: int = 5000) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all distinct fingerprints within ``distance`` bits.

    ``prints`` has the column ``fingerprint``. Every near pair is returned once, except in
    cells of more than ``crowded`` fingerprints. There all pairs would be too many, so
    each fingerprint is linked through the patterns within half the distance of it: two
    that are within the distance share one, and its members link to its smallest. That
    finds the same components with rows in proportion to the fingerprints. Such a link
    can join two that differ in up to twice half the distance, never more than
    ``distance`` bits; an odd distance keeps all its pairs compared directly.
    """
    distinct = prints.select("fingerprint").distinct().withColumn("counts", segment_counts("fingerprint"))
    masks = _cells(distance)
    numbered = F.array(*[F.struct(F.lit(i).alias("cell"), F.lit(m).alias("mask")) for i, m in enumerate(masks)])
    placed = keep(distinct, "fingerprints").withColumn("of", F.explode(numbered)).select(
        "fingerprint", "counts", F.col("of.cell").alias("cell"), F.col("fingerprint").bitwiseAND(F.col("of.mask")).alias("place")
    )
    if distance % 2 == 0:
        full = keep(placed.groupBy("cell", "place").count().where(F.col("count") > crowded).drop("count"), "crowded")
        if full.isEmpty():
            return _pairs(placed, masks, distance)
        members = placed.join(full, ["cell", "place"], "left_semi").select("fingerprint").distinct()
        return _pairs(placed.join(full, ["cell", "place"], "left_anti"), masks, distance, all_cells=False).unionByName(
            _through_midpoints(members, distance // 2)
        )
    return _pairs(placed, masks, distance)


def _pairs(placed: DataFrame, masks: list[int], distance: int, all_cells: bool = True) -> DataFrame:
    left = placed.select("cell", "place", F.col("fingerprint").alias("a"), F.col("counts").alias("a_counts"))
    right = placed.select("cell", "place", F.col("fingerprint").alias("b"), F.col("counts").alias("b_counts"))
    apart = F.col("a").bitwiseXOR(F.col("b"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a_counts").bitwiseXOR(F.col("b_counts"))) <= distance)
    near &= F.bit_count(apart) <= distance
    if all_cells:  # a pair that shares several cells counts in the first
        first = F.lit(len(masks))
        for i in range(len(masks) - 1, -1, -1):
            first = F.when(apart.bitwiseAND(F.lit(masks[i])) == 0, i).otherwise(first)
        near &= F.col("cell") == first
    # each fingerprint stands here once for every cell, which size estimates miss: never broadcast
    pairs = left.join(right.hint("merge"), ["cell", "place"]).where(near).select("a", "b")
    return pairs if all_cells else pairs.distinct()


def _through_midpoints(members: DataFrame, radius: int) -> DataFrame:
    """Link fingerprints that have a bit pattern within ``radius`` bits in common."""
    flips = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(64), r)]
    signed = F.array(*[F.lit(f - (1 << 64) if f >> 63 else f) for f in flips])
    around = members.withColumn("flip", F.explode(signed)).withColumn("middle", F.expr("fingerprint ^ flip"))
    smallest = around.groupBy("middle").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    linked = around.join(smallest.hint("merge"), "middle").where("fingerprint != b")
    return linked.select(F.col("fingerprint").alias("a"), "b").distinct()


def near_text_groups(docs: DataFrame, shingle: int = 4, distance: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: its id, ``fingerprint`` and ``component_id``.

    A component holds all documents that are linked directly or through others; its id
    is the smallest document id in it, the document itself included. Documents without
    words have fingerprint 0 and are linked like others. An empty table gives no rows.
    """
    prints = keep(fingerprints(docs, [doc_id], shingle, text), "prints")
    roots = keep(components(near_fingerprints(prints, distance)), "roots")
    by_print = prints.groupBy("fingerprint").agg(F.min(doc_id).alias("first_id"))
    rooted = by_print.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = keep(rooted.join(ids, "root").select("fingerprint", "component_id"), "components")
    return prints.join(named, "fingerprint").select(doc_id, "fingerprint", "component_id")
