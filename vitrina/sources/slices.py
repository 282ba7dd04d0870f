"""A remote table read in calendar slices through its Python driver, as a Spark data source.

Each slice is one input partition and one query that the remote database answers, so the
slices are read in parallel. Filters on the date column that Spark pushes down drop the
slices that cannot hold a matching row before any query is sent (this needs the setting
``spark.sql.python.filterPushdown.enabled``); Spark still applies every filter itself.

    spark.dataSource.register(MonthlySlices)
    spark.read.format("monthly_slices").schema("date date, region string").options(
        driver="psycopg", connection='{"host": "db", "dbname": "retail"}', table="sales",
        column="date", start="2021-01-01", end="2022-01-01").load()

``driver`` names a module with the usual ``connect``, which the executors can import.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

from vitrina.functions.months import shift_months
from vitrina.sources.remote import OTHER_SLICE, monthly_slices

#: Rows fetched at once from the remote database.
FETCHED = 10_000


@dataclass
class Slice(InputPartition):
    name: str
    predicate: str


class SliceReader(DataSourceReader):
    def __init__(self, schema: T.StructType, options: dict[str, str]):
        self.schema, self.options = schema, dict(options)
        self.start, self.end = (dt.date.fromisoformat(options[o]) for o in ("start", "end"))
        self.low, self.high = dt.date.min, dt.date.max  # dates that the query asks for
        self.filtered = False

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if getattr(f, "attribute", None) == (self.options["column"],) and isinstance(getattr(f, "value", None), dt.date):
                if isinstance(f, (GreaterThan, GreaterThanOrEqual, EqualTo)):
                    self.low, self.filtered = max(self.low, f.value), True
                if isinstance(f, (LessThan, LessThanOrEqual, EqualTo)):
                    last = f.value - dt.timedelta(1) if isinstance(f, LessThan) and f.value > dt.date.min else f.value
                    self.high, self.filtered = min(self.high, last), True
            yield f  # slices are coarser than filters, so Spark applies them all again

    def partitions(self) -> list[Slice]:
        slices = [Slice(*s) for s in monthly_slices(self.options["column"], self.start, self.end)]
        wanted = [s for s in slices if not self.filtered or self._may_match(s.name)]
        return wanted or slices[:1]

    def _may_match(self, name: str) -> bool:
        if name == OTHER_SLICE:
            return self.low < self.start or self.high >= self.end
        first = dt.date(int(name[:4]), int(name[4:]), 1)
        return self.low < shift_months(first, 1) and self.high >= first

    def read(self, partition: Slice) -> Iterator[tuple]:
        connection = importlib.import_module(self.options["driver"]).connect(**json.loads(self.options.get("connection", "{}")))
        try:
            cursor = connection.cursor()
            cursor.execute(f"SELECT {', '.join(self.schema.names)} FROM {self.options['table']} WHERE {partition.predicate}")
            while rows := cursor.fetchmany(FETCHED):
                yield from map(tuple, rows)
        finally:
            connection.close()


class MonthlySlices(DataSource):
    """See the module's description for the options; the schema is given by the caller."""

    @classmethod
    def name(cls) -> str:
        return "monthly_slices"

    def reader(self, schema: T.StructType) -> SliceReader:
        return SliceReader(schema, self.options)
