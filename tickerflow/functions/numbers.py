"""Numeric expressions: percent change, rounding and validation of numeric text."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator, null when the denominator is 0 or null (never raises)."""
    return F.try_divide(_col(numerator), _col(denominator))


def pct_change(first: Column | str, last: Column | str, unit: str = "percent") -> Column:
    """Relative change from ``first`` to ``last``: ``(last - first) / first``, times 100 for percent.

    Evaluated in that order; null when ``first`` is 0 or null.
    """
    f, l = _col(first), _col(last)
    ratio = safe_ratio(l - f, f)
    if unit == "percent":
        return ratio * F.lit(100.0)
    if unit == "fraction":
        return ratio
    raise ValueError(f"unit must be 'percent' or 'fraction', not {unit!r}")


def round_half_even(value: Column | str, digits: int) -> Column:
    """Round the exact value of a double; only one exactly halfway goes to the even digit.

    Spark's ``bround`` rounds the shortest decimal text instead: 2.675, a double just below the
    half, would become 2.68. Meant for finished results, as it runs in an Arrow-batched function.
    """

    def rounded(values: pd.Series) -> pd.Series:
        return values.map(lambda v: round(float(v), digits))

    return F.when(_col(value).isNotNull(), F.pandas_udf(rounded, "double")(_col(value)))


def round_metric(value: Column | str, mode: str | None = "half_up", digits: int = 0) -> Column:
    """Round a metric.

    ``half_up`` rounds halves away from zero, ``half_even`` to the even neighbour and ``floor``
    down; ``None`` leaves the value as it is. Whole-number results are cast to bigint so they
    group and print as integers.
    """
    v = _col(value)
    if mode is None:
        return v
    if mode == "half_up":
        out = F.round(v, digits)
    elif mode == "half_even":
        out = F.bround(v, digits)
    elif mode == "floor":
        if digits != 0:
            scale = F.lit(10.0**digits)
            return F.floor(v * scale) / scale
        out = F.floor(v)
    else:
        raise ValueError(f"unknown rounding mode {mode!r}")
    return out.cast("bigint") if digits == 0 else out


def is_decimal_text(text: Column | str) -> Column:
    """True when the text is a plain decimal number that fits a double."""
    t = _col(text)
    return t.rlike(DECIMAL_PATTERN) & t.try_cast("double").isNotNull()


def is_integer_text(text: Column | str) -> Column:
    """True when the text is an integer that fits in 64 bits."""
    t = _col(text)
    return t.rlike(INTEGER_PATTERN) & t.try_cast("bigint").isNotNull()
