"""Every job whose result SQL can state, compared with that SQL run in DuckDB on the same tables.

Runs on the smallest scale and on the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from compare import diff, duckdb_rows
from tickerflow import jobs
from tickerflow.operators import profiling_sql as prof_sql
from tickerflow.operators import relational_sql as rel_sql
from tickerflow.plans import group_trends_sql as g2_sql
from tickerflow.plans import performance_sql as g1_sql
from tickerflow.plans import risk_sql
from tickerflow.plans import trend_groups_sql as g3_sql
from tickerflow.sources import lines_sql

CASES = [
    (jobs.ticker_performance_table, g1_sql.TOP_TICKERS_BY_CHANGE, True),
    (jobs.ticker_performance_all, g1_sql.RANKED_TICKERS_BY_CHANGE, True),
    (jobs.ticker_performance_floor, g1_sql.TOP_TICKERS_BY_FLOORED_CHANGE, True),
    (jobs.full_span_performance, g1_sql.TOP_FULL_SPAN_TICKERS, True),
    (jobs.ticker_yearly_performance, g1_sql.TICKER_YEAR_PERFORMANCE, False),
    (jobs.company_performance, g1_sql.COMPANY_PERFORMANCE, True),
    (jobs.sector_top_performers, g1_sql.SECTOR_TOP_TICKERS, False),
    (jobs.ticker_performance_report, g1_sql.TOP_TICKERS_FROM_LINES, True),
    (jobs.ticker_performance_lines, g1_sql.TOP_TICKER_LINES, True),
    (jobs.ticker_performance_stream, g1_sql.ALL_TICKER_PERFORMANCE, False),
    (jobs.sector_trends_table, g2_sql.SECTOR_TRENDS, True),
    (jobs.sector_trends_fraction, g2_sql.SECTOR_TRENDS_AS_FRACTION, True),
    (jobs.industry_trends, g2_sql.INDUSTRY_TRENDS, True),
    (jobs.exchange_trends, g2_sql.EXCHANGE_TRENDS, True),
    (jobs.sector_trends_report, g2_sql.SECTOR_TRENDS_FROM_LINES, True),
    (jobs.sector_trends_lines, g2_sql.SECTOR_TREND_LINES, True),
    (jobs.sector_trends_stream, g2_sql.SECTOR_TRENDS, False),
    (jobs.sector_annual_change, g2_sql.SECTOR_ANNUAL_CHANGE, False),
    (jobs.sector_daily_close_total, g2_sql.SECTOR_DAILY_CLOSE_TOTAL, False),
    (jobs.sector_mean_daily_close, g2_sql.SECTOR_MEAN_DAILY_CLOSE, False),
    (jobs.sector_year_volume, g2_sql.SECTOR_YEAR_VOLUME, False),
    (jobs.sector_daily_close_stream, g2_sql.SECTOR_DAILY_CLOSE_TOTAL, False),
    (jobs.trend_groups, g3_sql.TREND_GROUPS, False),
    (jobs.trend_groups_half_even, g3_sql.TREND_GROUPS_HALF_EVEN, False),
    (jobs.trend_groups_by_ticker_table, g3_sql.TREND_GROUPS_BY_TICKER, False),
    (jobs.trend_groups_report, g3_sql.TREND_GROUPS_FROM_LINES, False),
    (jobs.trend_groups_lines, g3_sql.TREND_GROUP_LINES, True),
    (jobs.company_annual_change, g3_sql.COMPANY_ANNUAL_CHANGE, False),
    (jobs.company_change_by_year_wide, g3_sql.COMPANY_CHANGES_WIDE, False),
    (jobs.company_trend_vectors, g3_sql.COMPANY_TREND_VECTORS, False),
    (jobs.complete_company_trends, g3_sql.COMPLETE_COMPANY_TRENDS, False),
    (jobs.ticker_change_lists, g3_sql.TICKER_CHANGE_LISTS, False),
    (jobs.rolling_trend_groups, g3_sql.ROLLING_TREND_GROUPS, False),
    (jobs.ticker_risk_report, risk_sql.TICKER_RISK, False),
    (jobs.sector_correlations, risk_sql.SECTOR_CORRELATIONS, False),
    (jobs.prices_in_years, rel_sql.PRICES_2008_2018, False),
    (jobs.companies_with_sector, rel_sql.LISTINGS_WITH_SECTOR, False),
    (jobs.prices_with_company, rel_sql.PRICES_WITH_LISTING, False),
    (jobs.enriched_price_table, rel_sql.ENRICHED_PRICES, False),
    (jobs.boundary_rows, rel_sql.YEAR_BOUNDARY_ROWS, False),
    (jobs.ticker_price_range, rel_sql.TICKER_YEAR_PRICE_RANGE, False),
    (jobs.ticker_volume_stats, rel_sql.TICKER_VOLUME_STATS, False),
    (jobs.ticker_year_date_bounds, rel_sql.TICKER_YEAR_DATE_BOUNDS, False),
    (jobs.ticker_year_endpoints, rel_sql.TICKER_YEAR_ENDPOINTS, False),
    (jobs.price_preview, rel_sql.PRICE_PREVIEW, True),
    (jobs.read_price_lines, lines_sql.VALID_PRICE_LINES, False),
    (jobs.malformed_price_lines, lines_sql.QUARANTINED_PRICE_LINES, False),
    (jobs.price_feed_quality, lines_sql.PRICE_FEED_QUALITY, False),
    (jobs.read_company_lines, lines_sql.VALID_COMPANY_LINES, False),
    (jobs.malformed_company_lines, lines_sql.QUARANTINED_COMPANY_LINES, False),
    (jobs.read_companies_inferred, lines_sql.COMPANIES_WITH_MISSING_AS_NULL, False),
    (jobs.load_price_table, lines_sql.LOADED_PRICE_ROWS, False),
    (jobs.update_price_table, lines_sql.CURRENT_PRICE_BARS, False),
    (jobs.load_company_table, lines_sql.LOADED_COMPANY_ROWS, False),
    (jobs.price_line_validation_stream, lines_sql.VALID_PRICE_LINES, False),
    (jobs.table_shape, prof_sql.TABLE_SHAPES, False),
    (jobs.null_profile, prof_sql.NULL_PROFILE, False),
    (jobs.dropped_tickers, prof_sql.DROPPED_TICKERS, False),
    (jobs.suspect_prices, prof_sql.SUSPECT_PRICES, False),
    (jobs.rows_with_nulls, prof_sql.LISTINGS_MISSING_SECTOR_OR_INDUSTRY, False),
    (jobs.duplicate_keys, prof_sql.KEY_UNIQUENESS, False),
    (jobs.company_fanout, prof_sql.COMPANY_FANOUT, False),
    (jobs.max_fanout, prof_sql.MAX_FANOUT, False),
    (jobs.company_listings, prof_sql.TOP_COMPANY_LISTINGS, False),
    (jobs.profile_inputs, prof_sql.INPUT_PROFILE, False),
    (jobs.replicate_prices, rel_sql.PRICES_FOUR_TIMES, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, job, sql, ordered):
    data_dir = request.getfixturevalue(which)
    df = job(spark, data_dir)
    rows = df.collect()
    names, expected = duckdb_rows(sql, data_dir)
    assert list(df.columns) == names
    problem = diff(rows, expected, ordered=ordered)
    assert problem is None, problem
