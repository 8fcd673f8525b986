"""Exact sums of doubles that don't depend on the order of the rows.

Adding doubles rounds at every step, so totals would move with partitioning. Here each value is split by
magnitude into whole numbers: its whole part and four groups of 25 binary places after the point. Spark
adds these as 64-bit integers, which is exact, and the total becomes a double once at the end.

Every digit down to 2^-100 counts, which holds all digits of closes above 4e-15. A group of places has room
for 2^38 (275 billion) values; beyond that Spark reports an overflow in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACES, GROUPS = 25, 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_parts(value: Column | str, times: Column | str | None = None) -> Column:
    """Aggregate: the exact sum of the values, each counted ``times`` times, as a struct of whole numbers.

    Nulls, NaN and infinities are left out.
    """
    v = _col(value)
    finite = F.when(F.abs(v) < float("inf"), v)
    parts = [finite.cast("bigint")]
    for i in range(1, GROUPS + 1):
        parts.append(((finite % 2.0 ** (-PLACES * (i - 1))) * 2.0 ** (PLACES * i)).cast("bigint"))
    if times is not None:
        parts = [p * _col(times) for p in parts]
    return F.struct(*[F.sum(p).alias(f"p{i}") for i, p in enumerate(parts)])


def add_parts(parts: Column | str) -> Column:
    """Aggregate: the sum of exact sums."""
    return F.struct(*[F.sum(_col(parts)[f"p{i}"]).alias(f"p{i}") for i in range(GROUPS + 1)])


def parts_to_double(parts: Column | str) -> Column:
    """An exact sum as the nearest double; null if there was nothing to add."""
    p = [_col(parts)[f"p{i}"] for i in range(GROUPS + 1)]
    digits = []
    for i in range(GROUPS, 0, -1):
        digits.insert(0, p[i].bitwiseAND(F.lit((1 << PLACES) - 1)))
        p[i - 1] = p[i - 1] + F.shiftright(p[i], PLACES)
    # Two groups at a time fit a double exactly, so only the last addition rounds.
    whole = p[0].cast("double")
    upper = (digits[0] * (1 << PLACES) + digits[1]).cast("double") * 2.0 ** (-2 * PLACES)
    lower = (digits[2] * (1 << PLACES) + digits[3]).cast("double") * 2.0 ** (-4 * PLACES)
    total = whole + upper
    return total + ((upper - (total - whole)) + lower)


def exact_sum(value: Column | str, times: Column | str | None = None) -> Column:
    """Aggregate: the exact sum of the values as a double."""
    return parts_to_double(sum_parts(value, times))
