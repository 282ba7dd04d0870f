"""Intermediate tables: written to the folder the cluster shares, so that a lost executor
costs a task and not the run, and later steps read measured sizes from the files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import fresh_dir


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write a table to a new shared folder and read it from there."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
