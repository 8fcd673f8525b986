"""Reference SQL (DuckDB) stating what the Job 2 plans return, over ``stock_prices`` and ``companies``."""

from tickerflow.functions.sums_sql import as_double, exact_sum, exact_total
from tickerflow.plans.performance_sql import report_number
from tickerflow.sources.lines_sql import LOADED_COMPANY_ROWS, LOADED_PRICE_ROWS


def _group_parts(key: str, listing_filter: str, prices: str = "stock_prices", companies: str = "companies") -> str:
    """CTEs ``annual`` (per key and year: summed endpoints, volume) and ``level`` (mean daily total)."""
    return f"""
WITH kept AS (
    SELECT * FROM {prices} WHERE date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31'
), l AS (
    SELECT ticker, {key} AS k FROM {companies} WHERE {listing_filter}
), b AS (
    SELECT ticker, CAST(year(date) AS INTEGER) AS year, min(date) AS fd, max(date) AS ld,
           sum(volume) AS vs, count(volume) AS vn
    FROM kept GROUP BY ticker, year(date)
), ty AS (
    SELECT b.ticker, b.year, b.vs, b.vn,
           min(k.close) FILTER (WHERE k.date = b.fd) AS f, max(k.close) FILTER (WHERE k.date = b.ld) AS la
    FROM kept k JOIN b ON b.ticker = k.ticker AND CAST(year(k.date) AS INTEGER) = b.year
    GROUP BY b.ticker, b.year, b.vs, b.vn
), annual AS (
    SELECT l.k, ty.year, {exact_sum('ty.f')} AS f,
           {exact_sum('ty.la')} AS la, sum(ty.vs) AS vs, sum(ty.vn) AS vn
    FROM ty JOIN l ON l.ticker = ty.ticker GROUP BY l.k, ty.year
), daily AS (
    SELECT l.k, kept.date, {exact_total('kept.close')} AS total, count(*) AS n_rows
    FROM kept JOIN l ON l.ticker = kept.ticker GROUP BY l.k, kept.date
), level AS (
    SELECT k, CAST(year(date) AS INTEGER) AS year, count(*) AS n_dates,
           {as_double('sum(total)')} / count(*) AS avg_daily_close
    FROM daily GROUP BY k, year(date)
)
"""


_KNOWN_SECTOR = "sector IS NOT NULL AND sector <> 'N/A'"
_KNOWN_INDUSTRY = "industry IS NOT NULL AND industry <> 'N/A'"


def _trends(key: str, listing_filter: str, change: str, change_name: str, **kw) -> str:
    return _group_parts(key, listing_filter, **kw) + f"""
SELECT a.k AS {key}, a.year,
       CASE WHEN a.vn = 0 THEN NULL ELSE a.vs / a.vn END AS avg_volume,
       CASE WHEN a.f = 0 THEN NULL ELSE {change} END AS {change_name},
       v.avg_daily_close
FROM annual a JOIN level v ON v.k = a.k AND v.year = a.year
ORDER BY 1, 2
"""


_PERCENT_2 = "round((a.la - a.f) / a.f * 100, 2) + 0.0"

# Job 2 per known sector and year.
SECTOR_TRENDS = _trends("sector", _KNOWN_SECTOR, _PERCENT_2, "pct_change")

# Job 2 with the change as an unrounded fraction.
SECTOR_TRENDS_AS_FRACTION = _trends("sector", _KNOWN_SECTOR, "(a.la - a.f) / a.f", "change_fraction")

# Job 2 per known industry.
INDUSTRY_TRENDS = _trends("industry", _KNOWN_INDUSTRY, _PERCENT_2, "pct_change")

# Job 2 per exchange text, over every listing.
EXCHANGE_TRENDS = _trends("exchange", "true", _PERCENT_2, "pct_change")

# Job 2 from the raw price and company lines.
SECTOR_TRENDS_FROM_LINES = _trends(
    "sector", _KNOWN_SECTOR, _PERCENT_2, "pct_change",
    prices=f"({LOADED_PRICE_ROWS})", companies=f"({LOADED_COMPANY_ROWS})",
)

# Per sector and year: summed first and last closes and the rounded change.
SECTOR_ANNUAL_CHANGE = _group_parts("sector", _KNOWN_SECTOR) + f"""
SELECT a.k AS sector, a.year, a.f AS first_close_sum, a.la AS last_close_sum,
       CASE WHEN a.f = 0 THEN NULL ELSE {_PERCENT_2} END AS pct_change
FROM annual a
"""

# Per sector and date: sum of the joined closes and joined rows.
SECTOR_DAILY_CLOSE_TOTAL = _group_parts("sector", _KNOWN_SECTOR) + f"""
SELECT k AS sector, date, {as_double('total')} AS close_total, n_rows FROM daily
"""

# Per sector and year: mean of the daily close totals.
SECTOR_MEAN_DAILY_CLOSE = _group_parts("sector", _KNOWN_SECTOR) + """
SELECT k AS sector, year, n_dates, avg_daily_close FROM level
"""

# Per sector and year: joined rows, non-null volumes, their total and mean.
SECTOR_YEAR_VOLUME = """
SELECT c.sector, CAST(year(p.date) AS INTEGER) AS year, count(*) AS n_rows, count(p.volume) AS n_volume,
       CAST(sum(p.volume) AS BIGINT) AS total_volume, avg(p.volume) AS avg_volume
FROM stock_prices p JOIN companies c ON c.ticker = p.ticker
WHERE p.date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31' AND c.sector IS NOT NULL AND c.sector <> 'N/A'
GROUP BY c.sector, year(p.date)
"""

# Job 2 rows as tab-separated report lines with their position.
SECTOR_TREND_LINES = f"""
WITH t AS ({SECTOR_TRENDS})
SELECT CAST(row_number() OVER (ORDER BY sector, year) AS INTEGER) AS position,
       sector || chr(9) || CAST(year AS VARCHAR) || chr(9) || ({report_number('avg_volume')}) || chr(9)
       || ({report_number('pct_change')}) || chr(9) || ({report_number('avg_daily_close')}) AS line
FROM t ORDER BY position
"""
