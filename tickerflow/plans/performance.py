"""Job 1 and its variants: ticker (and company) performance over a range of years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions import pct_change, round_metric, trade_year
from tickerflow.functions.sums import exact_sum
from tickerflow.operators.metrics import endpoint_summary, exact_total, performance_columns, with_year
from tickerflow.operators.ranking import global_rank
from tickerflow.operators.relational import filter_years, is_known, top_k

PERFORMANCE_COLUMNS = ("ticker", "pct_change", "min_low", "max_high", "avg_volume")


def ticker_performance(
    prices: DataFrame,
    start_year: int = 2008,
    end_year: int = 2018,
    top: int | None = 10,
    rounding: str | None = None,
    ties: str = "equal",
) -> DataFrame:
    """Rank tickers by close change over a range of years, with price range and mean volume.

    One scan, one hash aggregation by ticker (partial on the map side) and a top-k. The change
    is ``(last - first) / first * 100`` between the closes on the ticker's earliest and latest
    date in range, null when the first close is 0; ``rounding`` (e.g. ``"floor"``) applies
    before the ranking. ``top=None`` returns every ticker, sorted best first.
    """
    summary = endpoint_summary(filter_years(prices, start_year, end_year), ("ticker",), ties)
    metrics = performance_columns(summary, ("ticker",))
    if rounding is not None:
        metrics = metrics.withColumn("pct_change", round_metric("pct_change", rounding))
    return top_k(metrics, top).select(*PERFORMANCE_COLUMNS)


def ranked_ticker_performance(prices: DataFrame, start_year: int = 2008, end_year: int = 2018) -> DataFrame:
    """Every ticker's Job 1 metrics with its 1-based ``rank`` in best-first order."""
    summary = endpoint_summary(filter_years(prices, start_year, end_year), ("ticker",))
    metrics = performance_columns(summary, ("ticker",))
    ranked = global_rank(metrics, [F.col("pct_change").desc_nulls_last(), F.col("ticker").asc()])
    return ranked.select("rank", *PERFORMANCE_COLUMNS)


def full_span_performance(
    prices: DataFrame, start_year: int = 2008, end_year: int = 2018, top: int | None = 10
) -> DataFrame:
    """Job 1 restricted to tickers traded in both the first and the last year of the range."""
    summary = endpoint_summary(filter_years(prices, start_year, end_year), ("ticker",))
    spanning = summary.where(
        (trade_year("first_date") == F.lit(start_year)) & (trade_year("last_date") == F.lit(end_year))
    )
    return top_k(performance_columns(spanning, ("ticker",)), top).select(*PERFORMANCE_COLUMNS)


def ticker_yearly_performance(prices: DataFrame, start_year: int = 2008, end_year: int = 2018) -> DataFrame:
    """Job 1 metrics per ticker and calendar year."""
    summary = endpoint_summary(with_year(filter_years(prices, start_year, end_year)), ("ticker", "year"))
    return performance_columns(summary, ("ticker", "year"))


def company_performance(
    prices: DataFrame, companies: DataFrame, start_year: int = 2008, end_year: int = 2018
) -> DataFrame:
    """Job 1 rolled up to company names, pooling each name's tickers.

    Tickers are summarized first (one row each), then joined to every listing row of the
    ticker, whatever its sector: the change is between the summed first and last closes, the
    range and mean volume cover every joined price row.
    """
    summary = endpoint_summary(filter_years(prices, start_year, end_year), ("ticker",))
    joined = summary.join(companies.select("ticker", "name"), "ticker")
    per_name = joined.groupBy("name").agg(
        F.count_distinct("ticker").alias("n_tickers"),
        exact_sum("first_close").alias("first_sum"),
        exact_sum("last_close").alias("last_sum"),
        F.min("min_low").alias("min_low"),
        F.max("max_high").alias("max_high"),
        exact_total("volume_sum").alias("volume_sum"),
        F.sum("volume_n").alias("volume_n"),
    )
    out = per_name.select(
        "name",
        "n_tickers",
        pct_change("first_sum", "last_sum").alias("pct_change"),
        "min_low",
        "max_high",
        F.try_divide(F.col("volume_sum").cast("double"), F.col("volume_n")).alias("avg_volume"),
    )
    return top_k(out, None, tie_break="name")


def sector_top_performers(
    prices: DataFrame, companies: DataFrame, start_year: int = 2008, end_year: int = 2018, per_sector: int = 3
) -> DataFrame:
    """The best ``per_sector`` tickers of each known sector by close change over the range.

    A ticker counts once in each distinct known sector of its listings. Ranking runs per
    sector on one row per ticker, so a window partition holds a sector's tickers, never rows.
    """
    summary = endpoint_summary(filter_years(prices, start_year, end_year), ("ticker",))
    metrics = performance_columns(summary, ("ticker",)).select("ticker", "pct_change")
    sectors = companies.where(is_known("sector")).select("ticker", "sector").distinct()
    by_sector = metrics.join(sectors, "ticker")
    w = Window.partitionBy("sector").orderBy(F.col("pct_change").desc_nulls_last(), F.col("ticker").asc())
    ranked = by_sector.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= per_sector).select("sector", "rank", "ticker", "pct_change")
