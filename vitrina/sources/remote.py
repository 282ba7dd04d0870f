"""Remote tables: parallel reads in calendar slices and reads under a declared schema.

A remote source is either a JDBC table (``JdbcTable``) or any DataFrame Spark can
already read in parallel (a Parquet extract). For JDBC, one predicate per slice is
handed to ``spark.read.jdbc`` so each slice is one parallel query on the remote
database, pushed down there; for a DataFrame the scan is split by Spark itself and
the slice is only a derived column, so the table is still read once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.months import month_key, shift_months
from vitrina.functions.numbers import strict_int
from vitrina.operators.layout import RangeSpec

OTHER_SLICE = "other"


@dataclass
class JdbcTable:
    url: str
    table: str
    properties: dict = field(default_factory=dict)


def monthly_slices(column: str, start: dt.date, end: dt.date) -> list[tuple[str, str]]:
    """(slice name, SQL predicate) for each month in ``[start, end)`` plus one slice
    for every other date and NULL, so the slices cover each row exactly once."""
    out, cur = [], shift_months(start, 0)
    while cur < end:
        nxt = shift_months(cur, 1)
        out.append((month_key(cur), f"{column} >= DATE '{cur.isoformat()}' AND {column} < DATE '{nxt.isoformat()}'"))
        cur = nxt
    out.append(
        (
            OTHER_SLICE,
            f"{column} IS NULL OR {column} < DATE '{start.isoformat()}' OR {column} >= DATE '{end.isoformat()}'",
        )
    )
    return out


def read_monthly_slices(
    spark: SparkSession,
    source: JdbcTable | DataFrame,
    column: str,
    start: dt.date,
    end: dt.date,
    out: str = "slice",
) -> DataFrame:
    """Read ``source`` in one slice per month of ``[start, end)`` plus one for the rest,
    tagging each row with its slice (``YYYYMM`` or ``other``)."""
    if isinstance(source, JdbcTable):
        predicates = [p for _, p in monthly_slices(column, start, end)]
        df = spark.read.jdbc(source.url, source.table, predicates=predicates, properties=source.properties)
    else:
        df = source
    return df.withColumn(out, RangeSpec.monthly(start, end, OTHER_SLICE).route(F.col(column)))


def read_jdbc(spark: SparkSession, source: JdbcTable) -> DataFrame:
    """Read a whole remote table through JDBC."""
    return spark.read.jdbc(source.url, source.table, properties=source.properties)


def read_declared(df: DataFrame, schema: dict[str, str]) -> DataFrame:
    """Read a table in place under a locally declared schema (column -> type).

    Each column is converted to its declared type; a non-NULL value that does not
    convert fails the read instead of turning into NULL.
    """
    cols = []
    for name, dtype in schema.items():
        src = F.col(name)
        if dtype in ("string",):
            cols.append(src.cast("string").alias(name))
            continue
        if dtype == "int":
            converted = strict_int(F.trim(src.cast("string")))
        else:
            converted = src.try_cast(dtype)
        bad = src.isNotNull() & converted.isNull()
        cols.append(
            F.when(bad, F.raise_error(F.concat(F.lit(f"{name}: not a {dtype}: "), src.cast("string"))))
            .otherwise(converted)
            .cast(dtype)
            .alias(name)
        )
    return df.select(*cols)
