"""Exact, order-free sums of closes in the reference SQL (DuckDB), as 128-bit multiples of 2^-66."""


def exact_total(value: str) -> str:
    """The sum of doubles as a whole number of 2^-66."""
    return f"sum(CAST({value} * 73786976294838206464.0 AS HUGEINT))"


def as_double(total: str) -> str:
    """A total, or a sum of totals, as the nearest double."""
    return f"(CAST(CAST({total} AS VARCHAR) AS DOUBLE) / 73786976294838206464.0)"


def exact_sum(value: str) -> str:
    return as_double(exact_total(value))
