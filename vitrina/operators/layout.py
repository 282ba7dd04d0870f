"""Partition routing and physical layout as DataFrame transforms.

A declared partitioning is a small spec (names and bounds) kept on the driver; rows
are routed with one ``CASE WHEN`` chain, which stays inside whole-stage code
generation. Writes use ``partitionBy`` folders, ``bucketBy`` tables or a shard
column; nothing here collects rows.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.functions.months import month_key, shift_months
from vitrina.functions.numbers import code_as_int

DEFAULT_PART = "def"


@dataclass
class RangeSpec:
    """Range partitions over a date or integer key, each ``[start, end)``, plus an
    optional default partition for values outside every range and for NULL."""

    ranges: list[tuple[str, object, object]] = field(default_factory=list)
    default: str | None = DEFAULT_PART

    @classmethod
    def monthly(cls, start: dt.date, end: dt.date, default: str | None = DEFAULT_PART) -> "RangeSpec":
        """One partition per month from ``start`` up to ``end``, named ``YYYYMM``."""
        ranges, cur = [], shift_months(start, 0)
        while cur < end:
            nxt = shift_months(cur, 1)
            ranges.append((month_key(cur), cur, nxt))
            cur = nxt
        return cls(ranges, default)

    @classmethod
    def every(cls, start: int, end: int, step: int, default: str | None = DEFAULT_PART) -> "RangeSpec":
        """Fixed-width integer ranges ``START start END end EVERY step``, named by their start."""
        return cls([(str(v), v, min(v + step, end)) for v in range(start, end, step)], default)

    def names(self) -> list[str]:
        return [r[0] for r in self.ranges] + ([self.default] if self.default else [])

    def overlaps(self, start, end) -> bool:
        return any(start < hi and lo < end for _, lo, hi in self.ranges)

    def with_range(self, name: str, start, end) -> "RangeSpec":
        if self.overlaps(start, end):
            raise ValueError(f"range [{start}, {end}) overlaps a declared partition")
        if name in self.names():
            raise ValueError(f"partition {name} already declared")
        ranges = sorted(self.ranges + [(name, start, end)], key=lambda r: r[1])
        return RangeSpec(ranges, self.default)

    def route(self, key: Column) -> Column:
        """Partition name for each row; NULL when no range holds it and there is no default."""
        expr = None
        for name, lo, hi in self.ranges:
            cond = (key >= F.lit(lo)) & (key < F.lit(hi))
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
        fallback = F.lit(self.default) if self.default else F.lit(None).cast("string")
        return fallback if expr is None else expr.otherwise(fallback)

    def profile_rows(self) -> list[tuple]:
        rows = [(n, lo, hi, False) for n, lo, hi in self.ranges]
        if self.default:
            rows.append((self.default, None, None, True))
        return rows

    def to_json(self) -> str:
        enc = lambda v: v.isoformat() if isinstance(v, dt.date) else v
        return json.dumps({"ranges": [[n, enc(a), enc(b)] for n, a, b in self.ranges], "default": self.default})

    @classmethod
    def from_json(cls, text: str) -> "RangeSpec":
        data = json.loads(text)
        dec = lambda v: dt.date.fromisoformat(v) if isinstance(v, str) else v
        return cls([(n, dec(a), dec(b)) for n, a, b in data["ranges"]], data["default"])


def route_by_range(df: DataFrame, key: Column, spec: RangeSpec, out: str = "part_id") -> DataFrame:
    return df.withColumn(out, spec.route(key))


def route_by_list(
    df: DataFrame, col: str, lists: dict[str, list], default: str | None = DEFAULT_PART, out: str = "part_id"
) -> DataFrame:
    """List partitions: a row goes to the partition whose value list holds ``col``
    exactly (case and spaces matter); other values and NULL go to the default."""
    expr = None
    for name, values in lists.items():
        cond = F.col(col).isin(list(values))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    fallback = F.lit(default) if default else F.lit(None).cast("string")
    return df.withColumn(out, fallback if expr is None else expr.otherwise(fallback))


def unrouted(df: DataFrame, part_col: str = "part_id") -> DataFrame:
    """Rows no partition accepts (only possible without a default partition)."""
    return df.where(F.col(part_col).isNull())


def bucket_of(col: Column, n: int) -> Column:
    """Bucket number ``pmod(murmur3(col), n)``, the hash Spark's ``bucketBy`` uses;
    a function of the value alone, NULLs sharing one bucket."""
    return F.pmod(F.hash(col), F.lit(n)).cast("int")


def interleaved(rows: DataFrame, columns: list[str], bits: int = 5) -> Column:
    """A sort key that keeps rows close which are close in every one of ``columns``.

    Each column is cut into up to ``2 ** bits`` ranges of its distinct values, and the bits of
    the range numbers take turns, the first column leading. Storage in this order lets a
    filter on any of the columns skip files, not only one on the first. NULL comes first.
    """
    ranks = []
    for c in columns:
        values = rows.select(F.col(c).alias("v")).where(F.col(c).isNotNull()).distinct().repartitionByRange(2**bits, "v")
        tops = values.groupBy(F.spark_partition_id()).agg(F.max("v").alias("top")).orderBy("top").collect()  # one for each range
        rank = sum((F.when(F.col(c) > F.lit(t.top), 1).otherwise(0) for t in tops[:-1]), F.lit(0))
        ranks.append(F.floor(rank * 2**bits / max(1, len(tops))).cast("int"))  # few values weigh like many
    turns = [
        F.shiftleft(F.shiftright(rank, bit).bitwiseAND(F.lit(1)).cast("long"), bit * len(columns) + len(columns) - 1 - i)
        for bit in range(bits)
        for i, rank in enumerate(ranks)
    ]
    return sum(turns[1:], turns[0])


def random_shard(n: int, seed: int = 17) -> Column:
    """Shard 0..n-1 chosen at random (reproducible for a given seed and input split)."""
    return F.floor(F.rand(seed) * n).cast("int")


def code_shard(col: Column, n: int) -> Column:
    """Non-negative remainder of the trimmed integer code modulo ``n``; NULL when the
    code is NULL or not an integer."""
    return F.pmod(code_as_int(col), F.lit(n)).cast("int")


def shard_skew(df: DataFrame, shard: Column, n: int) -> DataFrame:
    """Rows per shard with their share of the table and the hottest shard's load
    relative to the mean over all ``n`` shards (empty shards count as 0).

    One aggregation produces at most ``n + 1`` rows; the ratios are computed over
    that small result.
    """
    counts = df.groupBy(shard.alias("shard")).agg(F.count(F.lit(1)).alias("row_count"))
    everything = Window.partitionBy()
    total = F.sum("row_count").over(everything)
    sharded = F.sum(F.when(F.col("shard").isNotNull(), F.col("row_count"))).over(everything)
    hottest = F.max(F.when(F.col("shard").isNotNull(), F.col("row_count"))).over(everything)
    return counts.select(
        "shard",
        "row_count",
        (F.col("row_count") / total).alias("share"),
        (hottest / (sharded / F.lit(n))).cast("double").alias("max_over_mean"),
    )


def partition_profile(spark: SparkSession, spec: RangeSpec, table: DataFrame, part_col: str = "part_id") -> DataFrame:
    """Declared partitions with bounds and row counts, empty partitions included."""
    key_type = T.DateType() if spec.ranges and isinstance(spec.ranges[0][1], dt.date) else T.IntegerType()
    schema = T.StructType(
        [
            T.StructField("part_id", T.StringType()),
            T.StructField("range_start", key_type),
            T.StructField("range_end", key_type),
            T.StructField("is_default", T.BooleanType()),
        ]
    )
    declared = spark.createDataFrame(spec.profile_rows(), schema)
    counts = table.groupBy(F.col(part_col).alias("part_id")).agg(F.count(F.lit(1)).alias("row_count"))
    return declared.join(F.broadcast(counts), "part_id", "left").select(
        "part_id", "range_start", "range_end", "is_default", F.coalesce("row_count", F.lit(0)).alias("row_count")
    )


#: Lines that one task groups by receipt; copied to four months they still fit its memory.
LINES_A_TASK = 500_000


def deal_out(rows: DataFrame, lines: int, *columns: str) -> DataFrame:
    """Bring rows with equal ``columns`` together, in tasks whose number grows with the ``lines``.

    A grouping that hardly any row shares is done after this at once: combining rows before
    the shuffle would only fill the memory of the tasks and spill to disk.
    """
    tasks = -(-lines // LINES_A_TASK)
    if tasks <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(*columns)
    return rows.repartition(tasks, *columns)
