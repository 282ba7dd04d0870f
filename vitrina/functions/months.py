"""Month keys (``YYYYMM``) and the date ranges they stand for.

Month parameters are parsed on the driver into literal dates, so every filter the
marts and loads build compares the bare date column with constants and reaches the
Parquet scan as a pushed filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_first_day(month: str) -> dt.date:
    """``'202105'`` -> ``date(2021, 5, 1)``; also accepts ``'2021-05'`` and ``'2021-05-17'``."""
    text = str(month).strip()
    digits = text.replace("-", "")
    if len(digits) not in (6, 8) or not digits.isdigit():
        raise ValueError(f"not a month key: {month!r}")
    year, mon = int(digits[:4]), int(digits[4:6])
    return dt.date(year, mon, 1)


def shift_months(day: dt.date, months: int) -> dt.date:
    """First day of the month ``months`` away from the month holding ``day``."""
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


def month_key(day: dt.date) -> str:
    return f"{day.year:04d}{day.month:02d}"


def month_range(col: Column | str, month: str) -> Column:
    """Half-open range of one calendar month: ``first <= col < first of next month``."""
    c = F.col(col) if isinstance(col, str) else col
    first = month_first_day(month)
    return (c >= F.lit(first)) & (c < F.lit(shift_months(first, 1)))


def months_between_keys(start: dt.date | str, end: dt.date | str) -> list[str]:
    """Month keys from month(start) up to, not including, month(end)."""
    a = month_first_day(start) if isinstance(start, str) else shift_months(start, 0)
    b = month_first_day(end) if isinstance(end, str) else shift_months(end, 0)
    keys = []
    while a < b:
        keys.append(month_key(a))
        a = shift_months(a, 1)
    return keys
