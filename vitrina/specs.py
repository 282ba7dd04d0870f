"""Declared shapes of the warehouse tables: columns, types, length and NOT NULL rules,
partitioning and distribution.

These are the rules the loads validate against. Parquet tables in the session
catalog do not enforce NOT NULL, CHECK or primary keys, so the rules live here and
the quality operators apply them as DataFrame filters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: str  # Spark SQL type name: 'int', 'bigint', 'string', 'date', ...
    max_len: int | None = None  # character (not byte) limit of a text column
    not_null: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    partition_by: str | None = None
    bucket_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    buckets: int = 0  # stored bucketed by ``bucket_by`` into this many buckets when > 0

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, T._parse_datatype_string(c.dtype), True) for c in self.columns]
        )

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.dtype}" for c in self.columns)

    def with_partition(self, name: str = "part_id") -> "TableSpec":
        cols = self.columns + (Column(name, "string"),)
        return TableSpec(
            self.name, cols, partition_by=name, bucket_by=self.bucket_by, sort_by=self.sort_by, buckets=self.buckets
        )

    def without_partition(self) -> "TableSpec":
        """The stored data columns with their rules, without the partition column."""
        cols = tuple(c for c in self.columns if c.name != self.partition_by)
        return TableSpec(self.name, cols, bucket_by=self.bucket_by, sort_by=self.sort_by)

    def bucketed(self, buckets: int, by: tuple[str, ...]) -> "TableSpec":
        """The same table stored in ``buckets`` hash buckets of ``by``."""
        return TableSpec(
            self.name, self.columns, partition_by=self.partition_by, bucket_by=tuple(by), sort_by=self.sort_by, buckets=buckets
        )


# Warehouse fact tables, as the loads store them (before the partition column).
SALES = TableSpec(
    "sales",
    (
        Column("date", "date"),
        Column("region", "string", max_len=20),
        Column("material", "string", max_len=20),
        Column("distr_chan", "string", max_len=100),
        Column("quantity", "int"),
        Column("check_nm", "string", max_len=100, not_null=True),
        Column("check_pos", "string", max_len=100, not_null=True),
    ),
    bucket_by=("check_nm",),
)

PLAN = TableSpec(
    "plan",
    (
        Column("date", "date"),
        Column("region", "string", max_len=20),
        Column("matdirec", "string", max_len=20),
        Column("quantity", "int"),
        Column("distr_chan", "string", max_len=100),
    ),
)

# Dimensions, in the column order of their delivered files.
PRODUCT = TableSpec(
    "product",
    (
        Column("material", "int"),
        Column("asgrp", "int"),
        Column("brand", "int"),
        Column("matcateg", "string", max_len=4),
        Column("matdirec", "int"),
        Column("txt", "string"),
    ),
    bucket_by=("material",),
)

PRICE = TableSpec(
    "price",
    (
        Column("material", "int", not_null=True),
        Column("region", "string", max_len=4, not_null=True),
        Column("distr_chan", "string", max_len=1, not_null=True),
        Column("price", "int"),
    ),
)

REGION = TableSpec("region", (Column("region", "string", max_len=4), Column("txt", "string")))

CHANEL = TableSpec("chanel", (Column("distr_chan", "string", max_len=1), Column("txtsh", "string")))

LOGS = TableSpec(
    "logs",
    (
        Column("log_id", "bigint", not_null=True),
        Column("log_timestamp", "timestamp_ntz", not_null=True),
        Column("log_type", "string", not_null=True),
        Column("log_msg", "string", not_null=True),
        Column("log_location", "string", not_null=True),
        Column("is_error", "boolean"),
        Column("log_user", "string"),
    ),
)

DIMENSIONS = {"product": PRODUCT, "price": PRICE, "region": REGION, "chanel": CHANEL}
