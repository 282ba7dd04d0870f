"""Warehouse tables in the Spark catalog, replaced in one step without transactions.

Every write goes to a new version folder under the warehouse root and is published
only after it has been written completely:

* an unpartitioned table is repointed with ``ALTER TABLE ... SET LOCATION``;
* a partitioned table is a view with the table's public name over a stored table
  ``<name>__<id>``. Each change, of the whole table or of some partitions, declares a
  new stored table, whose unchanged partitions point at the folders they had, and then
  switches the view to it with one ``CREATE OR REPLACE VIEW``.

Until that switch, readers see all of the previous rows and after it all of the new
ones. Nothing here deletes or overwrites a file: superseded folders stay on disk, and
superseded stored tables stay in the catalog, so that running queries can finish on
them; ``superseded`` lists them and ``vitrina.cleanup`` removes them. All tables are external Parquet tables, so dropping a
table or a partition only removes catalog entries.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrina.specs import TableSpec

ZSTD_LEVEL = 1
#: Files that a task writes at a time; rows of further partitions are sorted first.
OPEN_FILES = 40
#: Tables of up to so many rows are shuffled by partition, so that each gets few files.
SMALL_TABLE = 1_000_000
STORED_IN = "vitrina.stored_in"  # property of a public view: the stored table it shows


@dataclass
class WriteStats:
    rows: int
    partitions: list[str]
    path: str


def _q(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def _lit(value: str) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_value(value, dtype: str) -> str:
    if value is None:
        return f"CAST(NULL AS {dtype})"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return f"CAST({value} AS {dtype})"
    if dtype == "timestamp_ntz":
        return f"TIMESTAMP_NTZ {_lit(value.isoformat(sep=' '))}"
    return _lit(value)


def _properties(values: dict[str, str]) -> str:
    return ", ".join(f"{_lit(k)} = {_lit(v)}" for k, v in values.items())


def _buckets_clause(spec: TableSpec) -> str:
    if not spec.buckets:
        return ""
    cols = ", ".join(f"`{c}`" for c in spec.bucket_by)
    return f" CLUSTERED BY ({cols}) SORTED BY ({cols}) INTO {spec.buckets} BUCKETS"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a setting of the session another value inside the block."""
    earlier = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if earlier is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, earlier)


def open_together(spark: SparkSession) -> AbstractContextManager[None]:
    """Let tasks write the files of up to ``OPEN_FILES`` partitions side by side."""
    return setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES))


def hashed_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Let joins of a large table with a few keys hash the keys instead of sorting the table.

    It holds for keys too many to broadcast, if each task gets few enough; the join has to
    read them as they are, not grouped.
    """
    few = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return setting(spark, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", few)


class Warehouse:
    """A Spark database whose tables live under one root folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str, database: str = "dwh"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._waiting: list[Callable[[], object]] | None = None
        self.written: set[str] = set()  # version folders named by this object
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(database)} LOCATION {_lit(self.root + '/_database')}")

    # -- names and paths -------------------------------------------------------------
    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def properties(self, table: str) -> dict[str, str]:
        """The properties kept with a table's public name."""
        return {r[0]: r[1] for r in self.spark.sql(f"SHOW TBLPROPERTIES {_q(self.name(table))}").collect()}

    def stored(self, table: str) -> str:
        """The stored table that holds the rows of ``table`` (itself unless partitioned)."""
        return self.properties(table).get(STORED_IN, table)

    def superseded(self, table: str) -> list[str]:
        """Stored tables that earlier versions of ``table`` used. They can be dropped once
        no running query reads them."""
        named = self.spark.sql(f"SHOW TABLES IN {_q(self.database)} LIKE {_lit(table + '__*')}").collect()
        return sorted({r.tableName for r in named} - {self.stored(table)})

    def new_path(self, table: str) -> str:
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        path = f"{self.root}/{table}/v{stamp}-{uuid.uuid4().hex[:8]}"
        self.written.add(path)
        return path

    # -- writing ---------------------------------------------------------------------
    def write_version(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | list[str] | None = None,
        compression: str = "zstd",
        sort_within: list[str] | None = None,
        path: str | None = None,
        bucket_by: tuple[str, ...] = (),
        buckets: int = 0,
        count_by: str | None = None,
        lines: int | None = None,
    ) -> WriteStats:
        """Write ``df`` once into a new version folder; count rows and partitions on the way.

        ``count_by`` names a column that identifies a partition (default: the last one of
        ``partition_by``); it is not stored. ``lines`` is about how many rows there are, if
        counting them would take long.
        """
        path = path or self.new_path(table)
        parts = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
        observation = Observation(f"write_{uuid.uuid4().hex[:8]}")
        aggs = [F.count(F.lit(1)).alias("rows")]
        if parts:
            aggs.append(F.collect_set(F.col(count_by or parts[-1]).cast("string")).alias("parts"))
        observed = self.gathered(df, parts, buckets, lines).observe(observation, *aggs)
        if count_by:
            observed = observed.drop(count_by)
        if sort_within:
            observed = observed.sortWithinPartitions(*sort_within)
        self.write_files(observed, path, parts, compression, bucket_by, buckets)
        got = observation.get
        return WriteStats(int(got.get("rows", 0)), sorted(got.get("parts", []) or []), path)

    @staticmethod
    def gathered(df: DataFrame, parts: list[str], buckets: int = 0, lines: int | None = None) -> DataFrame:
        """Bring the rows of each partition of a small table together; leave large tables as they are."""
        if not parts or buckets or (df.count() if lines is None else lines) > SMALL_TABLE:
            return df
        return df.hint("rebalance", *parts)

    def write_files(
        self,
        df: DataFrame,
        path: str,
        parts: list[str],
        compression: str = "zstd",
        bucket_by: tuple[str, ...] = (),
        buckets: int = 0,
    ) -> None:
        """Write Parquet files into a new folder, optionally hash-bucketed.

        Each task writes its rows where they are, with a file open for each partition it
        meets: they are neither shuffled nor sorted, which would cost more than the write.
        A bucketed write first shuffles rows by the bucket columns into exactly
        ``buckets`` tasks (the same hash Spark uses for bucket ids), so every bucket of
        every partition is one file; later joins on those columns then read the table
        already co-partitioned, without shuffling it. The table definition used for
        the write is dropped right after; being external, its files stay.
        """
        if buckets:
            df = df.repartition(buckets, *bucket_by)
        writer = df.write.mode("errorifexists").option("compression", compression)
        if compression == "zstd":
            writer = writer.option("parquet.compression.codec.zstd.level", str(ZSTD_LEVEL))
        if parts:
            writer = writer.partitionBy(*parts)
        if not buckets:
            with open_together(df.sparkSession):
                writer.parquet(path)
            return
        holder = self.name(f"write_{uuid.uuid4().hex[:12]}")
        writer.format("parquet").option("path", path).bucketBy(buckets, *bucket_by).sortBy(*bucket_by).saveAsTable(
            holder
        )
        self.spark.sql(f"DROP TABLE {_q(holder)}")

    def write_empty(self, spec: TableSpec, path: str) -> None:
        """An empty version: a new folder with no data files (reads as no rows)."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(folder):
            raise FileExistsError(path)
        fs.mkdirs(folder)

    # -- publishing ------------------------------------------------------------------
    @contextmanager
    def together(self) -> Iterator[None]:
        """Switch the tables published inside the block only when the block has ended well.

        Inside it, readers (the block included) still see the earlier tables; if it
        raises, none of them changes.
        """
        self._waiting = []
        try:
            yield
            switches = self._waiting
        finally:
            self._waiting = None
        for switch in switches:
            switch()

    def when_switched(self, switch: Callable[[], object]) -> None:
        """Take a step now, or with the tables that switch ``together``."""
        if self._waiting is None:
            switch()
        else:
            self._waiting.append(switch)

    def publish(
        self, spec: TableSpec, location: str, table: str | None = None, properties: dict[str, str] | None = None
    ) -> None:
        """Point ``table`` (default ``spec.name``) at ``location`` holding a whole new version.

        ``properties`` are kept with the public name of a partitioned table.
        """
        table = table or spec.name
        if spec.partition_by is None:
            self.when_switched(lambda: self._repoint(spec, location, table))
            return
        stored = self._declare(spec, location, table)
        self.spark.sql(f"ALTER TABLE {_q(self.name(stored))} RECOVER PARTITIONS")
        self.when_switched(lambda: self._show(table, stored, properties or {}))

    def _repoint(self, spec: TableSpec, location: str, table: str) -> None:
        qualified = _q(self.name(table))
        if self.exists(table):
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION {_lit(location)}")
        else:
            self.spark.sql(f"CREATE TABLE {qualified} ({spec.ddl()}) USING parquet LOCATION {_lit(location)}")
        self.spark.sql(f"REFRESH TABLE {qualified}")

    def _declare(self, spec: TableSpec, location: str, table: str) -> str:
        """A new stored table without partitions; returns its name."""
        stored = f"{table}__{uuid.uuid4().hex[:10]}"
        self.spark.sql(
            f"CREATE TABLE {_q(self.name(stored))} ({spec.ddl()}) USING parquet "
            f"PARTITIONED BY (`{spec.partition_by}`){_buckets_clause(spec)} LOCATION {_lit(location)}"
        )
        return stored

    def _show(self, table: str, stored: str, properties: dict[str, str]) -> None:
        kept = _properties({**properties, STORED_IN: stored})
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {_q(self.name(table))} TBLPROPERTIES ({kept}) "
            f"AS SELECT * FROM {_q(self.name(stored))}"
        )

    def ensure(self, spec: TableSpec, table: str | None = None, properties: dict[str, str] | None = None) -> None:
        """Create an empty table for ``spec`` if it does not exist yet."""
        table = table or spec.name
        if self.exists(table):
            return
        path = self.new_path(table)
        self.write_empty(spec, path)
        self.publish(spec, path, table, properties)

    def replace(
        self,
        spec: TableSpec,
        df: DataFrame,
        table: str | None = None,
        sort_within: list[str] | None = None,
        compression: str = "zstd",
        properties: dict[str, str] | None = None,
    ) -> WriteStats:
        """Replace a whole table with ``df`` (written first, published after)."""
        table = table or spec.name
        stats = self.write_version(
            table, df.select(*spec.names), spec.partition_by, compression, sort_within
        )
        self.publish(spec, stats.path, table, properties)
        return stats

    def set_partitions(
        self,
        spec: TableSpec,
        folders: dict[str, str | None],
        table: str | None = None,
        properties: dict[str, str] | None = None,
    ) -> None:
        """Give each partition named in ``folders`` that folder's files, all in one step.

        A partition with folder None ends without rows; partitions that are not named
        keep their files. ``properties`` replace those of the same name.
        """
        table = table or spec.name
        earlier = self.properties(table)
        stored = earlier[STORED_IN]
        kept = {p: self.location(stored, f"`{spec.partition_by}` = {_lit(p)}") for p in self.partitions(table) if p not in folders}
        new = self._declare(spec, self.new_path(table), table)
        self.add_partitions(spec, {**kept, **{p: f for p, f in folders.items() if f}}, new)
        self.when_switched(lambda: self._show(table, new, {**earlier, **(properties or {})}))

    def add_partitions(self, spec: TableSpec, folders: dict[str, str], stored: str) -> None:
        """Add partitions to a stored table in one statement; those it has stay as they are."""
        if folders:
            added = " ".join(f"PARTITION (`{spec.partition_by}` = {_lit(p)}) LOCATION {_lit(f)}" for p, f in folders.items())
            self.spark.sql(f"ALTER TABLE {_q(self.name(stored))} ADD IF NOT EXISTS {added}")

    def drop_partitions(self, spec: TableSpec, values: list[str]) -> None:
        """Take partitions out of a table's catalog entry; their files stay."""
        if values:
            gone = ", ".join(f"PARTITION (`{spec.partition_by}` = {_lit(v)})" for v in values)
            self.spark.sql(f"ALTER TABLE {_q(self.name(self.stored(spec.name)))} DROP IF EXISTS {gone}")

    def swap_partitions(
        self,
        spec: TableSpec,
        location: str,
        present: list[str],
        window: list[str],
        properties: dict[str, str] | None = None,
    ) -> None:
        """Replace the partitions in ``window`` by those of the version at ``location``,
        which has folders for the partitions ``present``; the others end without rows."""
        have = set(present)
        folders = {p: f"{location}/{spec.partition_by}={p}" if p in have else None for p in window}
        self.set_partitions(spec, folders, properties=properties)

    def partitions(self, table: str) -> list[str]:
        rows = self.spark.sql(f"SHOW PARTITIONS {_q(self.name(self.stored(table)))}").collect()
        return [r[0].split("=", 1)[1] for r in rows]

    def has_partition(self, spec: TableSpec, value: str) -> bool:
        clause = f"PARTITION (`{spec.partition_by}` = {_lit(value)})"
        return bool(self.spark.sql(f"SHOW PARTITIONS {_q(self.name(self.stored(spec.name)))} {clause}").head(1))

    def append(self, spec: TableSpec, df: DataFrame, table: str | None = None) -> int:
        """Append rows as new files in the table's current folder (earlier files untouched)."""
        table = table or spec.name
        self.ensure(spec, table)
        location = self.location(table)
        observation = Observation(f"append_{uuid.uuid4().hex[:8]}")
        df.select(*spec.names).observe(observation, F.count(F.lit(1)).alias("rows")).write.mode(
            "append"
        ).option("compression", "zstd").parquet(location)
        self.spark.sql(f"REFRESH TABLE {_q(self.name(table))}")
        return int(observation.get.get("rows", 0))

    def insert(self, spec: TableSpec, df: DataFrame) -> None:
        """Add rows to the partitions of a table as new files, all of them or none."""
        stored = self.name(self.stored(spec.name))
        df.select(*spec.names).hint("rebalance", spec.partition_by).write.insertInto(stored)
        self.spark.sql(f"REFRESH TABLE {_q(self.name(spec.name))}")

    def location(self, table: str, partition: str = "") -> str:
        """The folder of a stored table, or of its partition ``column = value``."""
        clause = f" PARTITION ({partition})" if partition else ""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {_q(self.name(table))}{clause}").collect()
        for r in rows:
            if r[0] == "Location":
                return r[1]
        raise KeyError(f"no location for {table}")

    def append_rows(self, spec: TableSpec, rows: list[tuple], table: str | None = None) -> None:
        """Append a few driver-side rows (such as log entries) with ``INSERT INTO ... VALUES``."""
        table = table or spec.name
        self.ensure(spec, table)
        values = ", ".join(
            "(" + ", ".join(_sql_value(v, c.dtype) for v, c in zip(r, spec.columns)) + ")" for r in rows
        )
        self.spark.sql(f"INSERT INTO {_q(self.name(table))} VALUES {values}")

    def view(self, name: str, select_sql: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {_q(self.name(name))} AS {select_sql}")

    def drop(self, table: str) -> None:
        """Remove a table's public name; its files stay."""
        kind = "VIEW" if self.exists(table) and self.stored(table) != table else "TABLE"
        self.spark.sql(f"DROP {kind} IF EXISTS {_q(self.name(table))}")
