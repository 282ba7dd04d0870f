"""An index that tells which partitions of a table cannot hold any key of a batch.

Each partition has bitmaps of ``BITS`` bits, one for about every ``KEYS_A_BITMAP`` rows. The
hash of a key names its bitmap and four bits in it, which are set for the keys that the
partition holds. A key that misses one of its bits is surely absent; one that finds all four
is absent in about one case in a million, and then a partition is read for nothing.

The entry of a partition is named after the files it was built from. A load that changes a
partition in any way therefore leaves it without an entry, never with a wrong one: such a
partition counts as holding every key until ``index_keys`` has run again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.operators.layout import deal_out
from vitrina.specs import Column as SpecColumn
from vitrina.specs import TableSpec
from vitrina.warehouse import Warehouse

BITS = 32768  # what Spark's bitmap functions hold in one value
KEYS_A_BITMAP = 256
BITMAPS_TOGETHER = 11  # as a power of two: one task builds so many neighbours, for few files
KEY_PROPERTY = "vitrina.indexed_key"


def _index_spec(spec: TableSpec) -> TableSpec:
    columns = (SpecColumn("bitmap_no", "bigint"), SpecColumn("bits", "binary"), SpecColumn("entry", "string"))
    return TableSpec(f"{spec.name}_keys", columns, partition_by="entry")


def is_indexed(wh: Warehouse, spec: TableSpec, key: list[str]) -> bool:
    """Whether ``index_keys`` has ever run for this key of the table."""
    name = _index_spec(spec).name
    return wh.exists(name) and wh.properties(name).get(KEY_PROPERTY) == ",".join(key)


def _marks(wh: Warehouse, spec: TableSpec, written_once: bool) -> dict[str, str]:
    """For each partition with files, a name that changes whenever they do."""
    if written_once:
        return {p: p for p in wh.partitions(spec.name)}
    table, marks = wh.table(spec.name), {}
    for part in wh.partitions(spec.name):
        files = sorted(table.where(F.col(spec.partition_by) == part).inputFiles())
        if files:
            marks[part] = hashlib.sha256("\n".join(files).encode()).hexdigest()[:32]
    return marks


def _entries(wh: Warehouse, index: TableSpec) -> dict[str, str]:
    """The stored entry of each mark. Its name ends with its number of bitmaps."""
    return {entry.rsplit("-", 1)[0]: entry for entry in wh.partitions(index.name)}


def _bitmaps(entry: str) -> int:
    return int(entry.rsplit("-", 1)[1])


def _by_name(values: dict[str, object], name: Column) -> Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[name]


def _places(key: list[str]) -> tuple[Column, Column]:
    """Two hashes of a key: one chooses its bitmap, the other its four bits."""
    return F.xxhash64(*key), F.xxhash64(F.lit(1), *key)


def _four_bits(places: Column) -> list[Column]:
    return [F.shiftright(places, 15 * i).bitwiseAND(F.lit(BITS - 1)) for i in range(4)]


def _set_bits(dtype: str = "binary") -> Callable[[str], Column]:
    """A function that makes the bitmap of a list of places, as ``bitmap_construct_agg`` would.

    That aggregate would first have to sort four rows for each key. With the ``dtype``
    ``array<bigint>`` the same bits come as 64-bit words, in which single bits are found faster.
    """

    def bitmap(places: np.ndarray) -> bytes | np.ndarray:
        marked = np.zeros(BITS, np.bool_)
        for i in range(4):
            marked[places >> 15 * i & BITS - 1] = True
        packed = np.packbits(marked, bitorder="little")
        return packed.tobytes() if dtype == "binary" else packed.view("<i8")

    def bitmaps(places: pd.Series) -> pd.Series:
        return places.map(bitmap)

    return F.pandas_udf(bitmaps, dtype)


def index_keys(wh: Warehouse, spec: TableSpec, key: list[str], written_once: bool = False) -> list[str]:
    """Bring the index of a partitioned table up to date; returns the partitions it read.

    Only partitions without a valid entry are read, and of them only the key. Entries of
    former files are dropped from the index. Rows with a NULL in their key are not indexed, as
    no key equals them. With ``written_once`` partitions count as never changing.
    """
    index = _index_spec(spec)
    wh.ensure(index, properties={KEY_PROPERTY: ",".join(key)})
    marks, entries = _marks(wh, spec, written_once), _entries(wh, index)
    missing = sorted(p for p, mark in marks.items() if mark not in entries)
    if missing:
        part = F.col(spec.partition_by).cast("string")
        rows = wh.table(spec.name).where(part.isin(missing))
        counts = {r[0]: r[1] for r in rows.groupBy(part).count().collect()}  # one for each partition
        lines = sum(counts.values())
        # powers of two, so that few different numbers of bitmaps are in use
        sizes = {p: 1 << (counts.get(p, 0) // KEYS_A_BITMAP).bit_length() for p in missing}
        names = {p: f"{marks[p]}-{sizes[p]}" for p in missing}
        chosen, places = _places(key)
        numbers = {p: i for i, p in enumerate(missing)}  # travel in place of the long names
        placed = rows.dropna(subset=key).select(
            _by_name(numbers, part).alias("part_no"), F.pmod(chosen, _by_name(sizes, part)).cast("bigint").alias("bitmap_no"), places.alias("places")
        )
        # gives every partition an entry, also one without any key
        marker = wh.spark.createDataFrame([(i, 0, 0) for i in numbers.values()], placed.schema)
        stretch = F.shiftright("bitmap_no", BITMAPS_TOGETHER).alias("stretch")
        together = deal_out(placed.unionByName(marker).select("*", stretch), lines, "part_no", "stretch")
        held = together.distinct().groupBy("part_no", "stretch", "bitmap_no").agg(F.collect_list("places").alias("places"))
        built = held.select("bitmap_no", _set_bits()("places").alias("bits"), _by_name({numbers[p]: n for p, n in names.items()}, F.col("part_no")).alias("entry"))
        written = wh.write_version(index.name, built.select(*index.names), index.partition_by, lines=lines)
        wh.add_partitions(index, {n: f"{written.path}/entry={n}" for n in names.values()}, wh.stored(index.name))
    wh.drop_partitions(index, [entry for mark, entry in entries.items() if mark not in marks.values()])
    return missing


def partitions_with_keys(wh: Warehouse, spec: TableSpec, key: list[str], keys: DataFrame, written_once: bool = False) -> list[str]:
    """The partitions that may hold one of ``keys``; all others surely hold none."""
    index = _index_spec(spec)
    marks, entries = _marks(wh, spec, written_once), _entries(wh, index)
    known = {entries[mark]: p for p, mark in marks.items() if mark in entries}
    unknown = [p for p, mark in marks.items() if mark not in entries]
    if not known:
        return sorted(unknown)
    sizes = {entry: _bitmaps(entry) for entry in known}
    chosen, places = _places(key)
    wanted = keys.dropna(subset=key).select(chosen.alias("chosen"), places.alias("places"))
    wanted = wanted.withColumn("size", F.explode(F.array(*[F.lit(s).cast("bigint") for s in sorted(set(sizes.values()))])))
    wanted = wanted.select("size", F.pmod("chosen", "size").alias("bitmap_no"), "places")
    stored = wh.table(index.name).where(F.col("entry").isin(list(known)))
    stored = stored.withColumn("size", _by_name(sizes, F.col("entry")).cast("bigint"))

    def is_set(bit: Column) -> Column:
        byte = F.conv(F.hex(F.substring("bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        return F.floor(byte / F.pow(F.lit(2), bit.bitwiseAND(F.lit(7)))) % 2 == 1

    found = stored.join(wanted, ["size", "bitmap_no"])
    for bit in _four_bits(F.col("places")):
        found = found.where(is_set(bit))
    hit = [known[r.entry] for r in found.select("entry").distinct().collect()]  # one for each partition
    return sorted({*hit, *unknown})
