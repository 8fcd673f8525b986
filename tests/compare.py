"""Helpers to compare Spark results with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("stock_prices", "companies", "price_lines", "company_lines")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with one view per input table of ``data_dir``."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time() else v
    if hasattr(v, "__int__") and type(v).__name__ == "Decimal":
        return float(v)
    return v


def normalize(rows, digits: int = 10) -> list[tuple]:
    """Rows as tuples of comparable plain values; doubles rounded to ``digits`` significant digits."""
    return [tuple(_norm(x, digits) for x in r) for r in rows]


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def _sort_key(row):
    return repr(normalize([row], 6)[0])


def diff(spark_rows, sql_rows, digits: int = 10, ordered: bool = False, rel: float = 1e-9) -> str | None:
    """None when the two row lists hold the same rows (in the same order if ``ordered``), else a description.

    Doubles are compared with a relative tolerance, since sums in another order may differ in
    the last bits.
    """
    a, b = normalize(spark_rows, 15), normalize(sql_rows, 15)
    if len(a) == len(b):
        pa, pb = (a, b) if ordered else (sorted(a, key=_sort_key), sorted(b, key=_sort_key))
        if all(_close(x, y, rel) for x, y in zip(pa, pb)):
            return None
    a, b = normalize(spark_rows, digits), normalize(sql_rows, digits)
    if not ordered and Counter(a) == Counter(b):
        return None
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return f"{len(a)} vs {len(b)} rows; only in Spark: {only_a}; only in SQL: {only_b}"
