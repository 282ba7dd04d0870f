"""Continuous keyed upsert of receipt lines into the sales table.

The changes carry no time, so no row of a key is newer than another: as in one batch
upsert, all changes of a key stand side by side and replace the rows that the table had.
To give that result however the changes are split into micro-batches, every batch is
first kept in the table ``sales_changes``, and each key it names is then set to all
changes received for that key so far. An index of their keys names the earlier batches that
can share one, and only those are read. A batch that runs again after a stop finds its
changes kept and leaves the same table. The batch numbers belong to one checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrina.operators.quality import rule_reasons
from vitrina.plans import loads
from vitrina.plans.key_index import index_keys, partitions_with_keys
from vitrina.specs import SALES, Column, TableSpec
from vitrina.warehouse import Warehouse

KEY = ["check_nm", "check_pos"]
CHANGES = TableSpec("sales_changes", SALES.columns + (Column("batch_id", "bigint"),), partition_by="batch_id")


def start_upsert_stream(wh: Warehouse, batches: DataFrame, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Start the upserts; with ``once`` they take what is available and stop."""
    wh.ensure(CHANGES)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not wh.has_partition(CHANGES, str(batch_id)):
            kept = wh.write_version(CHANGES.name, batch.select(*SALES.names))
            wh.add_partitions(CHANGES, {str(batch_id): kept.path}, wh.stored(CHANGES.name))
        changes = wh.table(CHANGES.name)
        now = changes.where(F.col("batch_id") == batch_id)
        valid = rule_reasons(SALES).isNull()
        keys = now.where(valid).select(*KEY).distinct()
        index_keys(wh, CHANGES, KEY, written_once=True)
        sharing = [int(b) for b in partitions_with_keys(wh, CHANGES, KEY, keys, written_once=True) if int(b) < batch_id]
        again = changes.where(F.col("batch_id").isin(sharing) & valid).join(keys, KEY, "left_semi")
        loads.upsert(wh, None, loads.SALES_TABLE, now.unionByName(again), KEY, name=f"{checkpoint} batch {batch_id}")

    writer = batches.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()
