"""Risk figures beside the performance jobs: volatility, deepest falls and sectors that move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions import pct_change
from tickerflow.functions.sums import exact_sum
from tickerflow.operators.metrics import endpoint_summary
from tickerflow.operators.relational import filter_years, listing_rows

# Drawdowns that differ by less than this many percent are the same.
DRAWDOWN_TIE = 1e-9


def ticker_risk(prices: DataFrame, start_year: int = 2008, end_year: int = 2018) -> DataFrame:
    """Per ticker: volatility of its daily closes and its deepest fall from a peak.

    Closes that are not finite and above 0 are left out. Re-sent rows fold into one close per
    ticker and date before the shuffle, so a ticker's window holds its trading days only.
    """
    quoted = filter_years(prices, start_year, end_year).where((F.col("close") > 0) & (F.col("close") < float("inf")))
    days = quoted.groupBy("ticker", "date").agg(F.max("close").alias("close"))
    by_date = Window.partitionBy("ticker").orderBy("date")
    # The highest close so far and, of the dates that have it, the earliest.
    peak = F.max(F.struct("close", (-F.unix_date("date")).alias("age"))).over(by_date)
    moves = days.select("ticker", "date", "close", pct_change(F.lag("close").over(by_date), "close").alias("change"), peak.alias("peak"))
    falls = moves.withColumn("drawdown", (F.col("peak.close") - F.col("close")) / F.col("peak.close") * 100)
    falls = falls.withColumn("deepest", F.max("drawdown").over(Window.partitionBy("ticker")))
    trough = (F.col("deepest") > 0) & (F.col("drawdown") > F.col("deepest") - DRAWDOWN_TIE)
    first = F.min(F.when(trough, F.struct("date", F.date_from_unix_date(-F.col("peak.age")).alias("peak_date"))))
    out = falls.groupBy("ticker").agg(
        F.count("*").alias("n_days"), F.stddev_samp("change").alias("daily_volatility"), F.max("drawdown").alias("max_drawdown"), first.alias("trough"),
    )
    return out.withColumns({"peak_date": F.col("trough.peak_date"), "trough_date": F.col("trough.date")}).select(
        "ticker", "n_days", "daily_volatility", "max_drawdown", "peak_date", "trough_date",
    )


def sector_correlations(prices: DataFrame, companies: DataFrame, start_year: int = 2008, end_year: int = 2018) -> DataFrame:
    """Per pair of known sectors: correlation of their monthly changes and the months both have.

    A sector's monthly change is that between the summed first and last closes of its listings.
    Prices fold to one row per ticker and month before any join; the pairs are joined on rows per
    sector and month.
    """
    kept = filter_years(prices, start_year, end_year).select("ticker", "close", "date", F.trunc("date", "month").alias("month"))
    ends = endpoint_summary(kept, ("ticker", "month"))
    sums = ends.join(listing_rows(companies, "sector"), "ticker").groupBy("sector", "month").agg(
        exact_sum("first_close").alias("first"), exact_sum("last_close").alias("last"),
    )
    changes = sums.select("month", "sector", pct_change("first", "last", "fraction").alias("change")).where("change IS NOT NULL")
    pairs = changes.toDF("month", "sector_a", "a").join(changes.toDF("month", "sector_b", "b"), "month").where("sector_a < sector_b")
    moving = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    # Spark's own corr fails on sectors that never move when ANSI mode is on.
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return pairs.groupBy("sector_a", "sector_b").agg(F.count("*").alias("n_months"), F.when(moving, correlation).alias("correlation"))
