"""Runnable jobs over a data folder.

Each function takes a SparkSession and a folder holding the four input tables as Parquet
(``stock_prices``, ``companies``, ``price_lines``, ``company_lines``) and returns the job's
result as a DataFrame. Jobs that store tables, write reports or keep streaming state put them
in the library's area of the session's shared checkpoint folder (see ``tickerflow.session``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import profiling as prof
from tickerflow.operators.relational import enrich_prices, filter_years, known_sector, preview, rows_at_boundary
from tickerflow.operators.metrics import date_bounds, price_range, ticker_year_endpoints as year_endpoints
from tickerflow.operators.metrics import volume_stats, with_year
from tickerflow.operators.sampling import draw_exact, draw_fraction, replicate, row_counts
from tickerflow.plans import group_trends as g2
from tickerflow.plans import performance as g1
from tickerflow.plans import reports, risk
from tickerflow.plans import trend_groups as g3
from tickerflow.functions import pct_change
from tickerflow.schemas import COMPANY_COLUMNS, COMPANY_SCHEMA, PRICE_COLUMNS, PRICE_SCHEMA
from tickerflow.session import fresh_path, stable_tag, work_path
from tickerflow.sources.company_lines import malformed_company_lines as company_quarantine
from tickerflow.sources.company_lines import missing_as_null, parse_company_lines
from tickerflow.sources.deliveries import apply_delivery, load_bars
from tickerflow.sources.price_lines import malformed_price_lines as price_quarantine
from tickerflow.sources.price_lines import feed_quality, parse_price_lines
from tickerflow.sources.tables import (
    drop_objects,
    load_table,
    publish_table,
    read_companies,
    read_lines,
    read_prices,
    scratch_table,
)
from tickerflow.sources.files import write_csv
from tickerflow.streaming import jobs as streams

DEFAULT_SEED = 42


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _stream_path(data_dir: str, table: str) -> str:
    """The table as a glob, which a streaming file source accepts for a single file or a folder."""
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_prices(spark, _path(data_dir, "stock_prices"))


def companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_companies(spark, _path(data_dir, "companies"))


def price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, _path(data_dir, "price_lines"))


def company_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, _path(data_dir, "company_lines"))


def _best_first(df: DataFrame, key: str = "ticker") -> DataFrame:
    return df.orderBy(F.col("pct_change").desc_nulls_last(), F.col(key).asc())


# Job 1 -------------------------------------------------------------------------------------


def ticker_performance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 tickers by close change over 2008-2018, stored as the table ``ticker_performance``."""
    stored = publish_table(g1.ticker_performance(prices(spark, data_dir)), "ticker_performance")
    return _best_first(stored)


def ticker_performance_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticker's Job 1 metrics over 2008-2018 with its rank, fully sorted."""
    return g1.ranked_ticker_performance(prices(spark, data_dir)).orderBy("rank")


def ticker_performance_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 tickers with the change floored to a whole percent before ranking."""
    return g1.ticker_performance(prices(spark, data_dir), rounding="floor")


def full_span_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 tickers among those traded in both 2008 and 2018."""
    return g1.full_span_performance(prices(spark, data_dir))


def ticker_yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 1 metrics per ticker and year over 2008-2018."""
    return g1.ticker_yearly_performance(prices(spark, data_dir))


def company_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 1 pooled per company name over 2008-2018."""
    return g1.company_performance(prices(spark, data_dir), companies(spark, data_dir))


def sector_top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best tickers of each known sector over 2008-2018."""
    return g1.sector_top_performers(prices(spark, data_dir), companies(spark, data_dir))


def ticker_performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 1 from the raw price lines, written as a one-file text report."""
    return _best_first(reports.ticker_performance_report(price_lines(spark, data_dir)))


def ticker_performance_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-10 Job 1 rows as tab-separated report lines with their position."""
    return reports.ticker_performance_lines(g1.ticker_performance(prices(spark, data_dir))).orderBy("position")


def ticker_performance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 1 maintained by a streaming query over the price table; returns the final result table."""
    source = _path(data_dir, "stock_prices")
    tag = stable_tag("ticker_performance_stream", source)
    table = f"ticker_performance_live_{tag}"
    streams.ticker_performance_stream(
        streams.read_price_stream(spark, _stream_path(data_dir, "stock_prices")), table, work_path(spark, "streams", tag)
    )
    return spark.table(table)


# Job 2 -------------------------------------------------------------------------------------


def sector_trends_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 2 over 2008-2018 with exact halves of the yearly change rounded to the even digit."""
    return g2.sector_trends(prices(spark, data_dir), companies(spark, data_dir), rounding="half_even")


def sector_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each pair of sectors moved together, month by month, over 2008-2018."""
    return risk.sector_correlations(prices(spark, data_dir), companies(spark, data_dir))


def ticker_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility and deepest fall from a peak per ticker over 2008-2018."""
    return risk.ticker_risk(prices(spark, data_dir))


def sector_trends_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 2 over 2008-2018 on the typed tables, stored as the table ``sector_trends``.

    The year-filtered, known-sector joined rows are stored first as a run-scoped table (each
    row tagged with the listing it joined), the job reads that table, and drops it when done.
    """
    p, c = prices(spark, data_dir), companies(spark, data_dir)
    listings = c.withColumn("listing_id", F.monotonically_increasing_id())
    name, enriched = scratch_table(_enriched(p, listings, extra=("listing_id",)), "enriched_prices")
    try:
        stored = publish_table(g2.sector_trends_from_joined(enriched), "sector_trends")
    finally:
        drop_objects(spark, [name])
    return stored.orderBy("sector", "year")


def _enriched(p: DataFrame, c: DataFrame, start_year: int = 2008, end_year: int = 2018, extra=()) -> DataFrame:
    rows = filter_years(p, start_year, end_year).select("ticker", "date", "close", "volume")
    return enrich_prices(rows, known_sector(c), ["name", "sector", *extra]).select(
        "name", "sector", "ticker", "date", "close", "volume", *extra
    )


def sector_trends_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 2 with the change as an unrounded fraction."""
    return g2.sector_trends(prices(spark, data_dir), companies(spark, data_dir), unit="fraction", digits=None)


def industry_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 2 keyed by known industry."""
    return g2.group_trends(prices(spark, data_dir), companies(spark, data_dir), key="industry")


def exchange_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 2 keyed by exchange, over every listing whatever its sector."""
    return g2.group_trends(prices(spark, data_dir), companies(spark, data_dir), key="exchange", known_only=False)


def sector_trends_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 2 from the raw price and listing lines, written as text files that keep sectors whole."""
    return reports.sector_trends_report(price_lines(spark, data_dir), company_lines(spark, data_dir))


def sector_trends_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 2 rows as tab-separated report lines with their position."""
    trends = g2.sector_trends(prices(spark, data_dir), companies(spark, data_dir))
    return reports.sector_trends_lines(trends).orderBy("position")


def sector_trends_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 2 maintained by a streaming query over the price table joined to the static listings."""
    source = _path(data_dir, "stock_prices")
    tag = stable_tag("sector_trends_stream", source, _path(data_dir, "companies"))
    table = f"sector_trends_live_{tag}"
    streams.sector_trends_stream(
        streams.read_price_stream(spark, _stream_path(data_dir, "stock_prices")), companies(spark, data_dir), table, work_path(spark, "streams", tag)
    )
    return spark.table(table)


def sector_annual_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector and year: summed first and last closes and the change between them."""
    return g2.group_annual_change(prices(spark, data_dir), companies(spark, data_dir))


def sector_daily_close_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector and date over 2008-2018: sum of joined closes and joined row count."""
    return g2.group_daily_close(prices(spark, data_dir), companies(spark, data_dir))


def sector_mean_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector and year: mean of the daily close totals."""
    return g2.group_mean_daily_close(prices(spark, data_dir), companies(spark, data_dir))


def sector_year_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector and year: joined rows, volume count, total and mean."""
    return g2.group_year_volume(prices(spark, data_dir), companies(spark, data_dir))


def sector_daily_close_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector close totals per date maintained by a streaming query."""
    source = _path(data_dir, "stock_prices")
    tag = stable_tag("sector_daily_close_stream", source, _path(data_dir, "companies"))
    table = f"sector_daily_close_live_{tag}"
    streams.sector_daily_close_stream(
        streams.read_price_stream(spark, _stream_path(data_dir, "stock_prices")), companies(spark, data_dir), table, work_path(spark, "streams", tag)
    )
    return spark.table(table)


# Job 3 -------------------------------------------------------------------------------------


def trend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of companies with equal rounded yearly changes (halves up) in 2016-2018."""
    return g3.trend_groups(prices(spark, data_dir), companies(spark, data_dir))


def trend_groups_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 3 with halves rounded to the even neighbour."""
    return g3.trend_groups(prices(spark, data_dir), companies(spark, data_dir), rounding="half_even")


def company_trend_groups_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 3 over 2016-2018 within each known sector."""
    return g3.trend_groups_by_sector(prices(spark, data_dir), companies(spark, data_dir))


def trend_groups_by_ticker_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 3 on per-ticker change lists, from a stored joined table; stored as ``trend_groups_by_ticker``."""
    p, c = prices(spark, data_dir), companies(spark, data_dir)
    name, enriched = scratch_table(_enriched(p, c, 2016, 2018), "enriched_prices_2016")
    try:
        stored = publish_table(g3.trend_groups_of_joined_prices(enriched, 3), "trend_groups_by_ticker")
    finally:
        drop_objects(spark, [name])
    return stored


def trend_groups_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 3 from the raw lines, written as one text line per group."""
    return reports.trend_groups_report(price_lines(spark, data_dir), company_lines(spark, data_dir))


def trend_groups_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 3 groups as report lines with their position."""
    groups = g3.trend_groups(prices(spark, data_dir), companies(spark, data_dir))
    return reports.trend_groups_lines(groups).orderBy("position")


def company_annual_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company name and year of 2016-2018: rounded pooled close change."""
    return g3.company_annual_change(prices(spark, data_dir), companies(spark, data_dir))


def company_change_by_year_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per company with its 2016, 2017 and 2018 changes side by side."""
    return g3.company_change_by_year_wide(prices(spark, data_dir), companies(spark, data_dir))


def company_trend_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company name: its year-ordered rounded changes over 2008-2018."""
    return g3.company_trend_vectors(prices(spark, data_dir), companies(spark, data_dir))


def complete_company_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company trend vectors of 2016-2018 with a change in every year."""
    return g3.complete_company_trends(prices(spark, data_dir), companies(spark, data_dir))


def ticker_change_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company name and year of 2016-2018: its tickers' changes, sorted and comma-joined."""
    return g3.company_ticker_change_lists(prices(spark, data_dir), companies(spark, data_dir))


def rolling_trend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 3 for every three-year window from 2008-2010 to 2016-2018."""
    return g3.rolling_trend_groups(prices(spark, data_dir), companies(spark, data_dir))


# Building blocks ---------------------------------------------------------------------------


def prices_in_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows dated 2008-2018."""
    return filter_years(prices(spark, data_dir), 2008, 2018)


def companies_with_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with a known sector."""
    return known_sector(companies(spark, data_dir))


def prices_with_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows with their listing attributes; rows without a listing drop out."""
    joined = enrich_prices(prices(spark, data_dir), companies(spark, data_dir))
    return joined.select(*PRICE_COLUMNS, "exchange", "name", "sector", "industry")


def enriched_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2008-2018 price rows joined to known-sector listings, stored as ``enriched_prices``."""
    return publish_table(_enriched(prices(spark, data_dir), companies(spark, data_dir)), "enriched_prices")


def boundary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows on each ticker's first and last date of every year."""
    return rows_at_boundary(prices(spark, data_dir))


def ticker_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest low and highest high per ticker and year."""
    return price_range(with_year(prices(spark, data_dir)), ("ticker", "year"))


def ticker_volume_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume total, count and mean per ticker over 2008-2018."""
    return volume_stats(filter_years(prices(spark, data_dir), 2008, 2018), ["ticker"])


def ticker_year_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last date and distinct trading days per ticker and year."""
    return date_bounds(with_year(prices(spark, data_dir)), ("ticker", "year"))


def ticker_year_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last close per ticker and year, and the change between them."""
    ends = year_endpoints(prices(spark, data_dir))
    return ends.select(
        "ticker", "year", "first_close", "last_close", pct_change("first_close", "last_close").alias("pct_change")
    )


def price_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five price rows by ticker and date."""
    return preview(prices(spark, data_dir), 5, ["ticker", "date"])


# Sources -----------------------------------------------------------------------------------


def read_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed price rows of the valid raw lines, with their line ids."""
    return parse_price_lines(price_lines(spark, data_dir))


def malformed_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined raw price lines with the first reason each fails, stored as ``price_line_quarantine``."""
    return publish_table(price_quarantine(price_lines(spark, data_dir)), "price_line_quarantine")


def price_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw price file: valid, blank and header lines and quarantined lines per reason."""
    return feed_quality(price_lines(spark, data_dir))


def read_company_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings parsed from the raw quoted company lines, with their line ids."""
    return parse_company_lines(company_lines(spark, data_dir))


def malformed_company_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company lines that do not parse, stored as ``company_line_quarantine``."""
    return publish_table(company_quarantine(company_lines(spark, data_dir)), "company_line_quarantine")


def read_companies_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings read as a profiling tool would: the text 'N/A' read as missing in every column."""
    return missing_as_null(parse_company_lines(company_lines(spark, data_dir), keep=()))


def load_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid raw price lines into the typed table ``prices``, replacing its contents."""
    return load_table(parse_price_lines(price_lines(spark, data_dir), keep=()), "prices", PRICE_SCHEMA)


def load_company_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the parsed raw listing lines into the typed table ``listings``, replacing its contents."""
    return load_table(parse_company_lines(company_lines(spark, data_dir), keep=()), "listings", COMPANY_SCHEMA)


def update_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the newest price file to the stored table of current bars, one per ticker and day.

    The table is first loaded from all earlier files. The delivery then reads only its own lines
    and the stored months it touches.
    """
    lines = price_lines(spark, data_dir)
    newest = F.lit(lines.agg(F.max("file")).first()[0])
    table = f"current_prices_{stable_tag(_path(data_dir, 'price_lines'))}"
    load_bars(parse_price_lines(lines.where(F.col("file") < newest)), table)
    return apply_delivery(parse_price_lines(lines.where(F.col("file") == newest)), table)


def price_line_validation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw price lines with a streaming query; returns the typed rows with line ids."""
    source = _path(data_dir, "price_lines")
    tag = stable_tag("price_line_validation_stream", source)
    rows, quarantine = f"price_stream_rows_{tag}", f"price_stream_quarantine_{tag}"
    streams.price_line_validation_stream(
        streams.read_line_stream(spark, _stream_path(data_dir, "price_lines")), rows, quarantine, work_path(spark, "streams", tag)
    )
    return spark.table(rows).select("line_id", *PRICE_COLUMNS)


# Profiling ---------------------------------------------------------------------------------


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of both inputs and of their join on ticker."""
    p, c = prices(spark, data_dir), companies(spark, data_dir)
    shapes = [prof.table_shape(p, "stock_prices"), prof.table_shape(c, "companies"), prof.joined_shape(p, c, "ticker", "joined")]
    return reduce(DataFrame.unionByName, shapes)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts per column of both inputs; in listings the text 'N/A' counts as null."""
    p, c = prices(spark, data_dir), companies(spark, data_dir)
    return prof.null_profile(p, "stock_prices").unionByName(prof.null_profile(c, "companies", COMPANY_COLUMNS))


def rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings missing their sector or industry, with 'N/A' shown as null."""
    return prof.rows_with_nulls(companies(spark, data_dir), ["sector", "industry"])


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count against distinct key count for prices (ticker, date) and listings (ticker)."""
    p, c = prices(spark, data_dir), companies(spark, data_dir)
    return prof.duplicate_keys(p, ["ticker", "date"], "stock_prices").unionByName(
        prof.duplicate_keys(c, ["ticker"], "companies")
    )


def approx_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count against an estimated count of distinct (ticker, date) keys."""
    return prof.approx_duplicate_keys(prices(spark, data_dir), ["ticker", "date"])


def _priced(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.priced_listings(companies(spark, data_dir), prices(spark, data_dir))


FANOUT_MEASURES = ("ticker", "sector", "exchange")


def company_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company name: distinct tickers, sectors and exchanges among priced listings."""
    return prof.distinct_per_group(_priced(spark, data_dir), "name", FANOUT_MEASURES)


def approx_company_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company name: estimated distinct tickers, sectors and exchanges among priced listings."""
    return prof.approx_distinct_per_group(_priced(spark, data_dir), "name", FANOUT_MEASURES)


def max_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """For tickers, sectors and exchanges: the company name with the most distinct values."""
    return prof.max_fanout(company_fanout(spark, data_dir), "name", FANOUT_MEASURES)


def company_listings(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """The distinct priced (ticker, sector, exchange) of a company, by default the one with the most tickers."""
    priced = _priced(spark, data_dir)
    if name is not None:
        return priced.where(F.col("name") == F.lit(name)).select("ticker", "sector", "exchange").distinct()
    top = max_fanout(spark, data_dir).where(F.col("measure") == F.lit("ticker")).select("name")
    return priced.join(top, "name", "left_semi").select("ticker", "sector", "exchange").distinct()


def dropped_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tickers that sector and company reports leave out, why, and the price rows lost with each."""
    return prof.dropped_tickers(prices(spark, data_dir), companies(spark, data_dir))


def suspect_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price bars whose values cannot be right, with every rule they break."""
    return prof.suspect_prices(prices(spark, data_dir))


def profile_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, columns, rows with missing values and distinct keys of both inputs and their join."""
    p, c = prices(spark, data_dir), companies(spark, data_dir)
    return prof.profile_join(p, c, "ticker", "date", ("stock_prices", "companies", "joined"), ["sector", "industry"])


# Scaling -----------------------------------------------------------------------------------


def sample_prices_exact(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly min(n, N) price rows drawn uniformly without replacement, repeatable for the seed."""
    rows = prices(spark, data_dir)
    return draw_exact(rows, row_counts(rows), n, seed)


def sample_prices_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each price row kept independently with probability ``fraction``."""
    rows = prices(spark, data_dir)
    return draw_fraction(rows, row_counts(rows), fraction, seed)


def downsample_prices(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Half-size and third-size exact samples of the prices, each written as CSV with a header.

    Returns both samples, read back from the written files, labelled by ``sample``.
    """
    rows = prices(spark, data_dir)
    counts, total = row_counts(rows), rows.count()
    out_root = fresh_path(spark, "downsample")
    parts = []
    for label, size in (("half", total // 2), ("third", total // 3)):
        folder = f"{out_root}/{label}"
        write_csv(draw_exact(rows, counts, size, seed, salt=label), folder)
        back = spark.read.csv(folder, header=True, schema=PRICE_SCHEMA)
        parts.append(back.select(F.lit(label).alias("sample"), *PRICE_COLUMNS))
    return parts[0].unionByName(parts[1])


def replicate_prices(spark: SparkSession, data_dir: str, extra_copies: int = 3) -> DataFrame:
    """The price table plus ``extra_copies`` copies, written as CSV with a header and read back."""
    folder = fresh_path(spark, "replicate")
    write_csv(replicate(prices(spark, data_dir), extra_copies), folder)
    return spark.read.csv(folder, header=True, schema=PRICE_SCHEMA)


# Entry point -------------------------------------------------------------------------------


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three job reports from the raw lines in one run; returns each report's row count."""
    return reports.run_all_reports(price_lines(spark, data_dir), company_lines(spark, data_dir))
