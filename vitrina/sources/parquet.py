"""Source tables delivered as Parquet files, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = (
    "receipt_lines",
    "receipt_line_delta",
    "sales_plan",
    "product_dict",
    "price_dict",
    "region_dict",
    "chanel_dict",
    "dim_csv_lines",
    "audit_log",
    "audit_requests",
    "cipher_messages",
)


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one delivered table, e.g. ``receipt_lines``, from ``source_dir``."""
    return spark.read.parquet(source_path(source_dir, name))
