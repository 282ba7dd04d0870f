"""Data-quality rules applied as DataFrame filters.

Each rule returns the offending rows rather than raising, so a load can quarantine
them and still publish the valid rows, and a report can count them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.functions.numbers import code_as_int
from vitrina.operators.layout import deal_out
from vitrina.specs import TableSpec


def rule_reasons(spec: TableSpec) -> Column:
    """Names of the rules a row breaks, joined by ``,``; NULL for a valid row.

    Order: the NOT NULL rules in column order (``<col>_null``), then the length
    rules in column order (``<col>_too_long``; characters, not bytes; NULL is never
    too long).
    """
    checks = [F.when(F.col(c.name).isNull(), F.lit(f"{c.name}_null")) for c in spec.columns if c.not_null]
    checks += [
        F.when(F.char_length(F.col(c.name)) > c.max_len, F.lit(f"{c.name}_too_long"))
        for c in spec.columns
        if c.max_len is not None
    ]
    joined = F.concat_ws(",", *checks)
    return F.when(joined != "", joined)


def with_reasons(df: DataFrame, spec: TableSpec, out: str = "reasons") -> DataFrame:
    return df.withColumn(out, rule_reasons(spec))


def rejected_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows breaking any NOT NULL or length rule of ``spec``, with ``reasons``."""
    return with_reasons(df, spec).where(F.col("reasons").isNotNull())


def not_null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def check_violations(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where a CHECK predicate is false; NULL (unknown) passes, as in SQL."""
    return df.where(~F.coalesce(predicate, F.lit(True)))


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values carried by two or more rows, with ``copies`` and ``distinct_rows``.

    Rows with a NULL key part are left out (they break NOT NULL instead). Two
    aggregations after one shuffle by key: whole rows first, then keys.
    """
    cols = df.columns
    keyed = deal_out(df.where(_no_null(key)), df.count(), *key)
    per_row = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(*key)
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("copies") > 1)
    )


def key_conflicts(batch: DataFrame, table: DataFrame, key: Sequence[str], date_col: str = "date") -> DataFrame:
    """Keys present both in a batch and in a table, with row counts on each side and
    whether some batch row's date differs from some table row's date (NULL differs)."""

    def side(df: DataFrame, prefix: str) -> DataFrame:
        k = df.where(_no_null(key))
        return k.groupBy(*key).agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"),
            F.min(date_col).alias(f"{prefix}_min"),
            F.max(date_col).alias(f"{prefix}_max"),
            F.count(date_col).alias(f"{prefix}_dated"),
        )

    b, t = side(batch, "batch"), side(table, "table")
    j = b.join(t, list(key), "inner")
    all_dated = (F.col("batch_dated") == F.col("batch_rows")) & (F.col("table_dated") == F.col("table_rows"))
    same_single = (
        (F.col("batch_min") == F.col("batch_max"))
        & (F.col("table_min") == F.col("table_max"))
        & (F.col("batch_min") == F.col("table_min"))
    )
    changed = ~(all_dated & F.coalesce(same_single, F.lit(False)))
    return j.select(*key, "batch_rows", "table_rows", changed.alias("date_changed"))


def _no_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def repeated_codes(df: DataFrame, code: str, counted: Sequence[str]) -> DataFrame:
    """Non-NULL codes occurring in two or more rows, with distinct non-NULL counts of
    ``counted`` columns among them."""
    aggs = [F.count(F.lit(1)).alias("copies")] + [F.count_distinct(c).alias(c) for c in counted]
    return df.where(F.col(code).isNotNull()).groupBy(code).agg(*aggs).where(F.col("copies") > 1)


def unmatched_codes(lines: DataFrame, dim: DataFrame, code: str, dim_code: str, qty: str) -> DataFrame:
    """Codes of ``lines`` whose trimmed integer value matches no ``dim`` code.

    The lines are pre-aggregated per stored code before the anti join, so the join
    sees one row per distinct code however many lines there are.
    """
    per_code = lines.groupBy(code).agg(F.count(F.lit(1)).alias("line_count"), F.sum(qty).alias("qty"))
    keys = dim.select(F.col(dim_code).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    cand = per_code.withColumn("_k", code_as_int(F.col(code)))
    return cand.join(keys, "_k", "left_anti").select(code, "line_count", "qty")


def fill_omitted(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add each column the input lacks with its default; a column that is present
    keeps its values, NULLs included (a default fills only what was omitted)."""
    out = df
    for name, value in defaults.items():
        if name not in df.columns:
            out = out.withColumn(name, value)
    return out


def conform(df: DataFrame, spec: TableSpec, out: str = "reasons") -> DataFrame:
    """Convert the declared columns to their types and name the rules each row breaks.

    Conversion is that of SQL: a decimal is rounded half away from zero to its places. A
    value that cannot be converted (bad text, numeric overflow, a number that is not
    finite) becomes NULL and is reported as ``<col>:type``, text beyond its limit as
    ``<col>:length``, and NULL in a NOT NULL column as ``<col>:null``. Columns that the
    spec does not name are kept. Missing columns are an error: use ``fill_omitted`` first.
    """
    cols, checks = [], []
    for c in spec.columns:
        delivered = F.col(c.name)
        converted = delivered.try_cast(c.dtype)
        checks.append(F.when(delivered.isNotNull() & converted.isNull(), F.lit(f"{c.name}:type")))
        if c.max_len is not None:
            checks.append(F.when(F.char_length(converted) > c.max_len, F.lit(f"{c.name}:length")))
        if c.not_null:
            checks.append(F.when(delivered.isNull(), F.lit(f"{c.name}:null")))
        cols.append(converted.alias(c.name))
    reasons = F.concat_ws(",", *checks)
    others = [c for c in df.columns if c not in spec.names]
    return df.select(*cols, *others, F.when(reasons != "", reasons).alias(out))
