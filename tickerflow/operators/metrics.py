"""Aggregations over daily bars.

Everything here is written as a single ``groupBy().agg()`` whose aggregates all have
fixed-width buffers, so Spark plans a hash aggregation with a map-side partial step. That step
is what keeps a hot ticker harmless: each task folds its rows of the ticker into one row before
the shuffle, whatever share of the table the ticker holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions import pct_change, trade_year
from tickerflow.functions.sums import add_parts, parts_to_double


def exact_total(column: str) -> Column:
    """Sum of whole numbers whose total may outgrow 64 bits."""
    return F.sum(F.col(column).cast("decimal(38,0)"))


def _optional(df: DataFrame, aggs: list[tuple[str, Column]]) -> list[Column]:
    """The aggregates whose input column is present in ``df``."""
    return [agg for column, agg in aggs if column in df.columns]


def boundary_closes(ties: str = "equal") -> tuple[Column, Column]:
    """Aggregates: the close on a group's earliest date and that on its latest.

    With ``ties="equal"`` rows sharing a key and date are taken to be copies. With
    ``ties="extreme"`` rows on a boundary date may differ; the first close is then their smallest
    and the last their largest. Spark then sorts each task's rows to fold them.
    """
    if ties == "equal":
        return F.min_by("close", "date"), F.max_by("close", "date")
    if ties == "extreme":
        # Rows without a close come last on their date, whichever end is sought.
        return F.min(F.struct("date", F.col("close").isNull(), "close"))["close"], F.max(F.struct("date", "close"))["close"]
    raise ValueError(f"ties must be 'equal' or 'extreme', not {ties!r}")


def endpoint_summary(prices: DataFrame, keys: Sequence[str] = ("ticker",), ties: str = "equal") -> DataFrame:
    """Per group: first and last close, price range, volume totals and date range.

    ``first_close`` is the close on the group's earliest date and ``last_close`` on its latest.
    See ``boundary_closes`` for rows that share a key and date. It is one aggregation with one shuffle.

    Columns: keys, ``first_close``, ``last_close``, ``min_low``, ``max_high``, ``volume_sum``,
    ``volume_n``, ``n_rows``, ``first_date``, ``last_date``.
    """
    first, last = boundary_closes(ties)
    return prices.groupBy(*keys).agg(
        first.alias("first_close"),
        last.alias("last_close"),
        *_optional(
            prices,
            [
                ("low", F.min("low").alias("min_low")),
                ("high", F.max("high").alias("max_high")),
                ("volume", exact_total("volume").alias("volume_sum")),
                ("volume", F.count("volume").alias("volume_n")),
            ],
        ),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", trade_year("date"))


def ticker_year_endpoints(prices: DataFrame, ties: str = "equal") -> DataFrame:
    """Per ticker and calendar year: the closes on the first and last trading date."""
    return endpoint_summary(with_year(prices), ("ticker", "year"), ties)


def performance_columns(summary: DataFrame, keys: Sequence[str], unit: str = "percent") -> DataFrame:
    """Job 1 metrics from an endpoint summary: change, price range and mean volume."""
    return summary.select(
        *keys,
        pct_change("first_close", "last_close", unit).alias("pct_change"),
        F.col("min_low"),
        F.col("max_high"),
        F.try_divide(F.col("volume_sum").cast("double"), F.col("volume_n")).alias("avg_volume"),
    )


def price_range(prices: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Lowest low and highest high per group, as stored (nulls ignored)."""
    return prices.groupBy(*keys).agg(F.min("low").alias("min_low"), F.max("high").alias("max_high"))


def volume_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row count, non-null volume count, volume total and mean per group."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("volume").alias("n_volume"),
        exact_total("volume").alias("total_volume"),
    ).withColumns({
        "avg_volume": F.try_divide(F.col("total_volume").cast("double"), F.col("n_volume")),
        "total_volume": F.col("total_volume").cast("bigint"),
    })


def date_bounds(prices: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """First and last date and the number of distinct dates per group."""
    return prices.groupBy(*keys).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("n_days"),
    )


def mean_daily_close(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group and year, the mean over dates of the daily close totals (and the date count).

    The totals are exact sums, added exactly and rounded to a double once, before the division.
    """
    return with_year(daily).groupBy(*keys, "year").agg(
        F.count(F.lit(1)).alias("n_dates"), parts_to_double(add_parts("close_total")).alias("_total")
    ).select(*keys, "year", "n_dates", (F.col("_total") / F.col("n_dates")).alias("avg_daily_close"))
