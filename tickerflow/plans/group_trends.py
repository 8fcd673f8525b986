"""Job 2 and its variants: yearly volume, change and close level per sector (or industry, exchange)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions import pct_change, round_metric
from tickerflow.functions.numbers import round_half_even
from tickerflow.functions.sums import add_parts, exact_sum, parts_to_double, sum_parts
from tickerflow.operators.metrics import boundary_closes, exact_total, mean_daily_close, with_year
from tickerflow.operators.relational import filter_years, listing_rows


def group_year_cells(
    prices: DataFrame, companies: DataFrame, key: str = "sector", start_year: int = 2008, end_year: int = 2018,
    known_only: bool = True, ties: str = "equal",
) -> DataFrame:
    """Job 2 per ``key`` and year, from one scan of the prices and two shuffles.

    1. Price rows in range join the listing multiplicities (one row per ticker and key with
       the number of listing rows, so a listing repeated n times counts n times). Spark
       broadcasts them below its size threshold, so the join happens where the rows are read.
    2. One GROUPING SETS aggregation makes two kinds of cell at once: per (key, year, ticker)
       the first and last close of the year and the volume; per (key, year, date) the exact
       close total. Its map-side partial step folds each task's rows into those cells, so the
       shuffle carries cells, never price rows, and a hot ticker is folded inside each task.
    3. One conditional aggregation folds the cells into one row per key and year.

    With ``ties="equal"`` rows sharing a ticker and date are copies. With ``ties="extreme"``
    they may differ (raw feeds): the first close is then the smallest on the first date and the
    last the largest on the last date.

    Columns: key, ``year``, ``first_close_sum``, ``last_close_sum``, ``volume_sum``,
    ``volume_n``, ``n_rows``, ``n_dates``, ``avg_daily_close``.
    """
    kept = filter_years(prices, start_year, end_year).select("ticker", "date", "close", "volume")
    listings = listing_rows(companies, key, known_only).groupBy("ticker", key).agg(
        F.count(F.lit(1)).alias("listings")
    )
    return fold_cells(with_year(kept).join(listings, "ticker"), key, ["ticker"], ties)


def fold_cells(joined: DataFrame, key: str, ticker_keys: list[str], ties: str = "equal") -> DataFrame:
    """Steps 2 and 3 of ``group_year_cells`` on price rows that carry ``key``, ``year`` and ``listings``.

    ``ticker_keys`` identify one listed series (the ticker, or a listing id and the ticker).
    """
    columns = [key, "year", *ticker_keys, "date"]
    first, last = boundary_closes(ties)
    cells = joined.groupingSets([[key, "year", *ticker_keys], [key, "year", "date"]], *columns).agg(
        F.grouping_id().alias("cell"),
        first.alias("first_close"),
        last.alias("last_close"),
        F.max("listings").alias("listings"),
        exact_total("volume").alias("volume_sum"),
        F.count("volume").alias("volume_n"),
        F.count(F.lit(1)).alias("n_rows"),
        sum_parts("close", "listings").alias("close_total"),
    )
    # grouping_id sets one bit per grouping column a set leaves out, the last column lowest:
    # series cells leave out the date (1), day cells leave out the series keys.
    ticker_cell = F.col("cell") == F.lit(1)
    day_cell = F.col("cell") == F.lit(((1 << len(ticker_keys)) - 1) << 1)

    def per_series(c: str):
        return F.sum(F.when(ticker_cell, F.col(c) * F.col("listings")))

    def per_series_price(c: str):
        return exact_sum(F.when(ticker_cell, F.col(c)), "listings")

    return cells.groupBy(key, "year").agg(
        per_series_price("first_close").alias("first_close_sum"),
        per_series_price("last_close").alias("last_close_sum"),
        per_series("volume_sum").alias("volume_sum"),
        per_series("volume_n").alias("volume_n"),
        per_series("n_rows").alias("n_rows"),
        F.count(F.when(day_cell, F.lit(1))).alias("n_dates"),
        parts_to_double(add_parts(F.when(day_cell, F.col("close_total")))).alias("_total"),
    ).withColumn("avg_daily_close", F.col("_total") / F.col("n_dates")).drop("_total")


def group_daily_totals(
    prices: DataFrame, companies: DataFrame, key: str = "sector", start_year: int = 2008, end_year: int = 2018,
    known_only: bool = True,
) -> DataFrame:
    """Per ``key`` and date: the exact sum of joined closes (``close_total``) and joined rows (``n_rows``).

    Rows join the small listing table where they are read (Spark broadcasts it below its size threshold), and
    the aggregation's map-side partial step folds them into (key, date) totals before the shuffle.
    """
    rows = filter_years(prices, start_year, end_year).select("ticker", "date", "close")
    listings = listing_rows(companies, key, known_only)
    return rows.join(listings, "ticker").groupBy(key, "date").agg(
        sum_parts("close").alias("close_total"), F.count(F.lit(1)).alias("n_rows")
    )


def group_trends(
    prices: DataFrame,
    companies: DataFrame,
    key: str = "sector",
    start_year: int = 2008,
    end_year: int = 2018,
    unit: str = "percent",
    digits: int | None = 2,
    volume_rounding: int | None = None,
    known_only: bool = True,
    ties: str = "equal",
    rounding: str = "half_up",
) -> DataFrame:
    """Per ``key`` and year: ``avg_volume``, ``pct_change`` and ``avg_daily_close``.

    ``pct_change`` is a ratio of sums: the change between the summed first and last closes of
    the group's tickers (null when the first sum is 0), as a percent rounded half away from zero
    to ``digits`` (``unit="fraction", digits=None`` gives the unrounded fraction); with
    ``rounding="half_even"`` exact halves go to the even digit.
    ``avg_daily_close`` is the mean over dates of the group's summed closes, not a mean of
    closes. Rows are sorted by key and year.
    """
    cells = group_year_cells(prices, companies, key, start_year, end_year, known_only, ties)
    change = pct_change("first_close_sum", "last_close_sum", unit)
    if digits is not None:
        change = round_half_even(change, digits) if rounding == "half_even" else round_metric(change, rounding, digits)
    avg_volume = F.try_divide(F.col("volume_sum").cast("double"), F.col("volume_n"))
    if volume_rounding is not None:
        avg_volume = F.round(avg_volume, volume_rounding)
    change_name = "pct_change" if unit == "percent" else "change_fraction"
    return cells.select(
        key, "year", avg_volume.alias("avg_volume"), change.alias(change_name), "avg_daily_close"
    ).orderBy(key, "year")


def sector_trends(prices: DataFrame, companies: DataFrame, start_year: int = 2008, end_year: int = 2018, **kw) -> DataFrame:
    """Job 2: yearly mean volume, change of summed closes and mean daily close total per known sector."""
    return group_trends(prices, companies, "sector", start_year, end_year, **kw)


def group_annual_change(
    prices: DataFrame, companies: DataFrame, key: str = "sector", start_year: int = 2008, end_year: int = 2018
) -> DataFrame:
    """Per key and year: the summed first and last closes and the rounded percent change between them."""
    cells = group_year_cells(prices, companies, key, start_year, end_year)
    change = round_metric(pct_change("first_close_sum", "last_close_sum"), "half_up", 2)
    return cells.select(key, "year", "first_close_sum", "last_close_sum", change.alias("pct_change"))


def group_daily_close(
    prices: DataFrame, companies: DataFrame, key: str = "sector", start_year: int = 2008, end_year: int = 2018
) -> DataFrame:
    """Per key and date: sum of the joined closes (``close_total``) and joined row count."""
    daily = group_daily_totals(prices, companies, key, start_year, end_year)
    return daily.withColumn("close_total", parts_to_double("close_total"))


def group_mean_daily_close(
    prices: DataFrame, companies: DataFrame, key: str = "sector", start_year: int = 2008, end_year: int = 2018
) -> DataFrame:
    """Per key and year: number of dates and mean of the daily close totals."""
    return mean_daily_close(group_daily_totals(prices, companies, key, start_year, end_year), [key])


def group_year_volume(
    prices: DataFrame, companies: DataFrame, key: str = "sector", start_year: int = 2008, end_year: int = 2018
) -> DataFrame:
    """Per key and year: joined row count, non-null volume count, volume total and mean."""
    cells = group_year_cells(prices, companies, key, start_year, end_year)
    return cells.select(
        key,
        "year",
        "n_rows",
        F.col("volume_n").alias("n_volume"),
        F.when(F.col("volume_n") > 0, F.col("volume_sum")).cast("bigint").alias("total_volume"),
        F.try_divide(F.col("volume_sum").cast("double"), F.col("volume_n")).alias("avg_volume"),
    )


def sector_trends_from_joined(rows: DataFrame, key: str = "sector", listing: str = "listing_id") -> DataFrame:
    """Job 2 from price rows already joined to their listings.

    ``rows`` holds one row per price row and listing, with ``key``, ``ticker``, ``date``,
    ``close``, ``volume`` and a ``listing`` id that tells repeated listings apart, so a
    ticker listed twice adds its endpoint closes twice.
    """
    cells = fold_cells(with_year(rows).withColumn("listings", F.lit(1).cast("bigint")), key, [listing, "ticker"])
    return cells.select(
        key,
        "year",
        F.try_divide(F.col("volume_sum").cast("double"), F.col("volume_n")).alias("avg_volume"),
        round_metric(pct_change("first_close_sum", "last_close_sum"), "half_up", 2).alias("pct_change"),
        "avg_daily_close",
    )
