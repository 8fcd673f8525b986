"""Filters, joins, pivots and ordering on price and listing tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions import in_years, trade_year
from tickerflow.schemas import MISSING_TEXT


def filter_years(prices: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Keep the rows dated inside an inclusive range of calendar years."""
    return prices.where(in_years(start_year, end_year))


def is_known(column: str) -> Column:
    """True when a listing attribute is present: neither null nor the text 'N/A'."""
    c = F.col(column)
    return c.isNotNull() & (c != F.lit(MISSING_TEXT))


def known_sector(companies: DataFrame, column: str = "sector") -> DataFrame:
    """Keep the listings whose sector (or another attribute) is known."""
    return companies.where(is_known(column))


def enrich_prices(prices: DataFrame, companies: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Attach listing attributes to price rows by exact ticker; rows without a listing drop out.

    Every listing row with the ticker gives an output row, so a repeated listing repeats the
    price rows, as an inner join does. Spark broadcasts the listings while they are smaller than
    ``spark.sql.autoBroadcastJoinThreshold``.
    """
    listing_cols = [c for c in companies.columns if c != "ticker"] if columns is None else list(columns)
    dim = companies.select("ticker", *listing_cols)
    return prices.join(dim, "ticker", "inner")


def listing_rows(companies: DataFrame, attribute: str, known_only: bool = True) -> DataFrame:
    """(ticker, attribute) rows of the listing table, repeats kept, optionally known values only."""
    listings = companies.select("ticker", attribute)
    return listings.where(is_known(attribute)) if known_only else listings


# Parts over which the rows of one ticker and date are dealt when they are joined.
SALTS = 8


def rows_at_boundary(prices: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Price rows on each group's first and last date per calendar year, ties and repeats kept.

    Returns ``which`` ('first' or 'last'), the keys, ``year``, ``date`` and ``close``. One
    aggregation finds the bounds, which are turned into two (date, which) rows per group; a
    single equi-join on keys, year and date then picks every row on a boundary date, and a
    group with one date gives its rows once as 'first' and once as 'last'. The join key
    includes the date and a salt by input partition, so neither a group with many rows nor a
    date repeated many times lands in one task.
    """
    dated = prices.withColumn("year", trade_year("date"))
    dealt = dated.withColumn("salt", F.spark_partition_id() % SALTS)
    group = [*keys, "year"]
    bounds = dated.groupBy(*group).agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    ends = F.array(
        F.struct(F.lit("first").alias("which"), F.col("first_date").alias("date")),
        F.struct(F.lit("last").alias("which"), F.col("last_date").alias("date")),
    )
    marks = bounds.select(*group, F.inline(ends)).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return dealt.join(marks, [*group, "date", "salt"]).select("which", *group, "date", "close")


def pivot_years(df: DataFrame, key: str, value: str, years: Sequence[int], prefix: str = "pct_") -> DataFrame:
    """Turn one row per (key, year) into one row per key with a column per year.

    Keys missing any of the years are dropped. Conditional aggregation keeps it to a single
    hash aggregation, with the year list fixed up front.
    """
    aggs = [F.max(F.when(F.col("year") == F.lit(y), F.col(value))).alias(f"{prefix}{y}") for y in years]
    wide = df.groupBy(key).agg(*aggs)
    return wide.dropna(subset=[f"{prefix}{y}" for y in years])


def order_by_change(df: DataFrame, change: str = "pct_change", tie_break: str = "ticker") -> DataFrame:
    """Sort best first: change descending with nulls last, then the tie-break column ascending."""
    return df.orderBy(F.col(change).desc_nulls_last(), F.col(tie_break).asc())


def top_k(df: DataFrame, k: int | None = 10, by: str = "pct_change", tie_break: str = "ticker") -> DataFrame:
    """The k rows with the largest ``by``; ``None`` returns every row, sorted.

    ``orderBy`` followed by ``limit`` plans as a per-partition top-k merged at the end, so only
    k rows per partition move.
    """
    ordered = order_by_change(df, by, tie_break)
    return ordered if k is None else ordered.limit(k)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first n rows, in a repeatable order when ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
