"""Date expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trade_year(date: Column | str = "date") -> Column:
    """Calendar year of a trading date, as an int."""
    return F.year(_col(date))


def trade_date(text: Column | str) -> Column:
    """ISO ``yyyy-MM-dd`` text to a date; null unless the text names a real day."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def year_bounds(start_year: int, end_year: int) -> tuple[dt.date, dt.date]:
    """First and last day of an inclusive range of calendar years."""
    return dt.date(start_year, 1, 1), dt.date(end_year, 12, 31)


def in_years(start_year: int, end_year: int, date: Column | str = "date") -> Column:
    """True for dates inside an inclusive range of calendar years.

    Compares with date literals rather than ``year(date)`` so that the range reaches the
    Parquet reader as pushed filters and row groups outside it are skipped.
    """
    first, last = year_bounds(start_year, end_year)
    d = _col(date)
    return (d >= F.lit(first)) & (d <= F.lit(last))
