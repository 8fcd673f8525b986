"""Column expressions: dates, percent changes, rounding, text validation and number formatting.

Every function returns a ``Column`` built from Spark's own expressions, so it stays inside
whole-stage code generation and never calls back into Python.
"""

from tickerflow.functions.dates import in_years, trade_date, trade_year, year_bounds
from tickerflow.functions.numbers import (
    is_decimal_text,
    is_integer_text,
    pct_change,
    round_metric,
    safe_ratio,
)

__all__ = [
    "in_years",
    "is_decimal_text",
    "is_integer_text",
    "pct_change",
    "round_metric",
    "safe_ratio",
    "trade_date",
    "trade_year",
    "year_bounds",
]
