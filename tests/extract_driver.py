"""Stands in for a database driver in tests: answers the queries for slices from an extract.

No SQL is parsed; each slice's condition is known, and so are the dates that it means.
"""

import datetime as dt

import pyarrow.parquet as pq

from vitrina.sources.remote import monthly_slices

START, END = dt.date(2021, 1, 1), dt.date(2022, 1, 1)


class Connection:
    def __init__(self, extract: str, asked: str):
        self.extract, self.asked, self.rows = extract, asked, []

    def cursor(self):
        return self

    def execute(self, sql: str) -> None:
        columns = sql.removeprefix("SELECT ").split(" FROM ")[0].split(", ")
        name = next(n for n, predicate in monthly_slices("date", START, END) if sql.endswith(f"WHERE {predicate}"))
        with open(self.asked, "a") as log:
            log.write(f"{name}\n")
        slice_of = lambda d: d.strftime("%Y%m") if d and START <= d < END else "other"
        table = pq.read_table(self.extract, columns=columns).to_pylist()
        self.rows = [[r[c] for c in columns] for r in table if slice_of(r["date"]) == name]

    def fetchmany(self, n: int) -> list:
        found, self.rows = self.rows[:n], self.rows[n:]
        return found

    def close(self) -> None:
        self.rows = []


def connect(extract: str, asked: str) -> Connection:
    return Connection(extract, asked)
