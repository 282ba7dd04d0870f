"""Packing the many small files that continuous ingestion leaves in the sales table.

Each micro-batch adds files of its own to every month it touches. Packing writes the rows of
such months once more, into few files in a new folder, declares a new stored table that has
these and the untouched partitions, and then switches the views to it. Until the switch the
old files are read; if the job stops before it, nothing has changed and a rerun starts anew.

A packed partition carries the number of the last batch in it, so a batch that Spark repeats
after a stop still finds its rows present. One writer at a time is assumed: pack between two
starts of the stream. ``vitrina.cleanup`` removes what is superseded.
"""

from __future__ import annotations

import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.plans.loads import fact_partitions
from vitrina.specs import SALES
from vitrina.streaming.ingest import STORED, create_stored, show_arrivals
from vitrina.warehouse import Warehouse, _lit, _q, setting

#: Bytes for each file of a packed partition; files are smaller than their parts were.
FILE_BYTES = 192 * 1024 * 1024


def arrival_files(wh: Warehouse) -> DataFrame:
    """Data files of the table that continuous ingestion fills, with their partition, rows and size."""
    stored = wh.table(wh.stored(SALES.name))
    file = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")]
    return stored.select("is_valid", "part_id", "batch_id", *file).groupBy("is_valid", "part_id", "batch_id", "file", "bytes").agg(
        F.count("*").alias("n")
    )


def _summary(wh: Warehouse) -> dict[tuple[str, str], tuple[int, int, int]]:
    """Rows, files and bytes of each partition, apart for valid and refused rows."""
    sums = arrival_files(wh).groupBy("is_valid", "part_id").agg(F.sum("n").alias("n"), F.count("*").alias("files"), F.sum("bytes").alias("bytes"))
    return {(r.is_valid, r.part_id): (r.n, r.files, r.bytes) for r in sums.collect()}


def pack_arrivals(wh: Warehouse) -> DataFrame:
    """Pack the partitions that have more files than their size needs.

    Returns for each declared partition its valid rows, its data files before and after, and
    their bytes afterwards. Packing a packed table changes nothing.
    """
    before = _summary(wh)
    wanted = {part: max(1, size // FILE_BYTES) for part, (_, files, size) in before.items()}
    due = {part: n for part, n in wanted.items() if before[part][1] > n}
    if due:
        _pack(wh, due)
    after = _summary(wh) if due else before
    rows = []
    for name in fact_partitions().names():
        n, files, size = after.get(("true", name), (0, 0, 0))
        rows.append((name, n, before.get(("true", name), (0, 0, 0))[1], files, size))
    return wh.spark.createDataFrame(rows, "part_id string, row_count bigint, files_before bigint, files_after bigint, bytes_after bigint")


def packed_rows(stored: DataFrame, due: dict[tuple[str, str], int]) -> DataFrame:
    """The rows of the partitions in ``due``, each read by as many tasks as it gets files.

    A task reads whole parts of one partition, so no row is shuffled.
    """
    parts = [
        stored.where((F.col("is_valid") == valid) & (F.col("part_id") == name)).drop("batch_id").coalesce(int(n))
        for (valid, name), n in due.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _pack(wh: Warehouse, due: dict[tuple[str, str], int]) -> None:
    old = wh.stored(SALES.name)
    path = wh.new_path(STORED)
    # Spark would otherwise let one task write the first file of every partition
    with setting(wh.spark, "spark.sql.unionOutputPartitioning", "false"):
        wh.write_files(packed_rows(wh.table(old), due), path, ["is_valid", "part_id"])

    # The partitions are few beside their rows, and the catalog holds them all. The sum keeps
    # the rows counted by file first; the least name alone would be sought by sorting them all.
    named = [F.min("file").alias("file"), F.sum("n").alias("n")]
    known = arrival_files(wh).groupBy("is_valid", "part_id", "batch_id").agg(*named).collect()
    folders, last = {}, {}
    for r in known:
        if (r.is_valid, r.part_id) in due:
            last[r.is_valid, r.part_id] = max(r.batch_id, last.get((r.is_valid, r.part_id), r.batch_id))
        else:
            folders[r.is_valid, r.part_id, r.batch_id] = unquote(r.file.rsplit("/", 1)[0])
    for (valid, name), batch_id in last.items():
        folders[valid, name, batch_id] = f"{path}/is_valid={valid}/part_id={name}"
    new = create_stored(wh, f"{STORED}__{uuid.uuid4().hex[:10]}")
    added = " ".join(f"PARTITION (is_valid = '{v}', part_id = '{p}', batch_id = {b}) LOCATION {_lit(f)}" for (v, p, b), f in folders.items())
    wh.spark.sql(f"ALTER TABLE {_q(wh.name(new))} ADD {added}")
    show_arrivals(wh, new)
