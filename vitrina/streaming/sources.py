"""Streaming reads of delivered tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def state_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Start a stateful query with ``partitions`` state partitions.

    A streaming query fixes its number of state partitions from the session's
    shuffle-partition setting when it first starts and runs on a copy of the
    session, so the setting is changed only around ``start()`` and restored after.
    A restarted query keeps the number recorded in its checkpoint.
    """
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a delivered table is a folder of part files, on any storage Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def stream_files(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream (optionally only names
    matching ``file_glob``); each micro-batch takes up to ``files_per_batch`` files.
    ``recursive`` also picks up files inside sub-folders, for deliveries that arrive
    as one folder per batch."""
    reader = spark.readStream.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
