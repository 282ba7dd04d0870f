"""Data-quality reports over the delivered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.operators import quality
from vitrina.operators.layout import deal_out
from vitrina.sources.delimited import parse_records
from vitrina.specs import CHANEL, PRICE, PRODUCT, REGION, SALES

SALES_KEY = ["check_nm", "check_pos"]
DIMENSION_FILES = {"product.csv": PRODUCT, "price.csv": PRICE, "region.csv": REGION, "chanel.csv": CHANEL}


def sales_load_rejects(lines: DataFrame) -> DataFrame:
    """Source sales rows breaking a NOT NULL or length rule, with the rules broken."""
    return quality.rejected_rows(lines.select(*SALES.names), SALES)


def sales_key_check(lines: DataFrame) -> DataFrame:
    return quality.duplicate_keys(lines.select(*SALES.names), SALES_KEY)


def delta_key_conflicts(batch: DataFrame, lines: DataFrame) -> DataFrame:
    return quality.key_conflicts(batch, lines, SALES_KEY)


def product_key_check(product: DataFrame) -> DataFrame:
    rep = quality.repeated_codes(product, "material", ["brand", "txt"])
    return rep.select("material", "copies", F.col("brand").alias("brands"), F.col("txt").alias("names"))


def sales_quantity_check(lines: DataFrame) -> DataFrame:
    return quality.check_violations(lines.select(*SALES.names), F.col("quantity") > 0)


def sales_orphan_lines(lines: DataFrame, product: DataFrame) -> DataFrame:
    return quality.unmatched_codes(lines, product, "material", "material", "quantity")


def sales_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Identical rows occurring more than once (NULLs equal), with their count."""
    return (
        deal_out(lines.select(*SALES.names), lines.count(), *SALES.names)
        .groupBy(*SALES.names)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def dimension_file_rejects(dim_lines: DataFrame) -> DataFrame:
    """Malformed lines of the delivered dimension files with each file's reject count.

    Each file's lines are parsed under that file's declared fields; header lines
    (line 1) are skipped. The per-file counts are one small aggregate joined back.
    """
    parts = []
    for file_name, spec in DIMENSION_FILES.items():
        body = dim_lines.where((F.col("file_name") == file_name) & (F.col("line_no") > 1))
        parsed = parse_records(body.select("file_name", "line_no", "line"), spec)
        parts.append(parsed.where(F.col("reasons").isNotNull()).select("file_name", "line_no", "line"))
    rejects = parts[0]
    for p in parts[1:]:
        rejects = rejects.unionByName(p)
    counts = rejects.groupBy("file_name").agg(F.count(F.lit(1)).alias("rejects_in_file"))
    return rejects.join(F.broadcast(counts), "file_name").select("file_name", "line_no", "line", "rejects_in_file")
