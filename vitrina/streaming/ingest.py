"""Continuous append of receipt lines into the monthly partitioned sales table.

Rows are validated by the sales table's rules as they arrive. Each micro-batch is read
once and written to a new folder, split into valid and rejected rows and by the month of
each row's own date (so a late row lands in its month however late it arrives). One
statement then adds all of the batch's partitions to a stored table, over which the sales
table and its quarantine are views: readers see a batch whole or not at all. A batch that
runs again after a stop finds its partitions present and adds nothing, so no row is lost
or written twice, whatever the split into batches. The stored table belongs to one
checkpoint, whose batch numbers name its partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrina.operators.quality import rule_reasons
from vitrina.plans.loads import fact_partitions
from vitrina.specs import SALES
from vitrina.warehouse import STORED_IN, Warehouse, _q

STORED = "sales_arrivals"


def create_stored(wh: Warehouse, name: str) -> str:
    """Create a stored table for arrivals where it is missing; returns its name."""
    wh.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_q(wh.name(name))} ({SALES.ddl()}, reasons string, is_valid string, part_id string, "
        f"batch_id bigint) USING parquet PARTITIONED BY (is_valid, part_id, batch_id) LOCATION '{wh.new_path(STORED)}'"
    )
    return name


def show_arrivals(wh: Warehouse, stored: str) -> None:
    """Make ``sales`` and its quarantine show the rows of a stored table."""
    names = ", ".join(f"`{n}`" for n in SALES.names)
    for view, columns, valid in ((f"{SALES.name}_rejects", f"{names}, reasons", False), (SALES.name, names, True)):
        wh.spark.sql(
            f"CREATE OR REPLACE VIEW {_q(wh.name(view))} TBLPROPERTIES ('{STORED_IN}' = '{stored}') "
            f"AS SELECT {columns}, part_id FROM {_q(wh.name(stored))} WHERE is_valid = '{str(valid).lower()}'"
        )


def prepare_tables(wh: Warehouse) -> None:
    """Create the stored table and the views ``sales`` and ``sales_rejects`` where missing."""
    if not wh.exists(SALES.name):
        show_arrivals(wh, create_stored(wh, f"{STORED}__{uuid.uuid4().hex[:10]}"))
    elif not wh.stored(SALES.name).startswith(STORED):
        raise ValueError(f"{wh.name(SALES.name)} is filled by another job")


def start_ingest(wh: Warehouse, stream: DataFrame, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Start the append; with ``once`` it processes what is available and stops."""
    prepare_tables(wh)

    def add(batch: DataFrame, batch_id: int) -> None:
        reasons = rule_reasons(SALES)
        rows = (
            batch.select(*SALES.names)
            .withColumn("reasons", reasons)
            .withColumn("is_valid", F.col("reasons").isNull().cast("string"))
            .withColumn("part_id", fact_partitions().route(F.col("date")))
            .withColumn("part", F.concat_ws("/", "is_valid", "part_id"))
        )
        stats = wh.write_version(STORED, rows, ["is_valid", "part_id"], count_by="part")
        added = []
        for part in stats.partitions:
            valid, month = part.split("/")
            added.append(
                f"PARTITION (is_valid = '{valid}', part_id = '{month}', batch_id = {batch_id}) "
                f"LOCATION '{stats.path}/is_valid={valid}/part_id={month}'"
            )
        if added:
            wh.spark.sql(f"ALTER TABLE {_q(wh.name(wh.stored(SALES.name)))} ADD IF NOT EXISTS {' '.join(added)}")

    writer = stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()
