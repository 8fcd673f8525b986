"""Reference SQL (DuckDB) stating what the Job 1 plans return, over ``stock_prices`` and ``companies``."""

from tickerflow.functions.sums_sql import exact_sum
from tickerflow.sources.lines_sql import LOADED_PRICE_ROWS

# Per ticker over 2008-2018: closes on the first and last date, price range, mean volume.
_TICKER_SUMMARY = """
WITH kept AS (
    SELECT * FROM stock_prices WHERE date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31'
), t AS (
    SELECT ticker, arg_min(close, date) AS first_close, arg_max(close, date) AS last_close,
           min(low) AS min_low, max(high) AS max_high, avg(volume) AS avg_volume,
           min(date) AS first_date, max(date) AS last_date
    FROM kept GROUP BY ticker
), perf AS (
    SELECT ticker,
           CASE WHEN first_close = 0 THEN NULL ELSE (last_close - first_close) / first_close * 100 END AS pct_change,
           min_low, max_high, avg_volume, first_date, last_date
    FROM t
)
"""

# Top 10 tickers by close change, best first.
TOP_TICKERS_BY_CHANGE = _TICKER_SUMMARY + """
SELECT ticker, pct_change, min_low, max_high, avg_volume
FROM perf ORDER BY pct_change DESC NULLS LAST, ticker LIMIT 10
"""

# Every ticker with its rank.
RANKED_TICKERS_BY_CHANGE = _TICKER_SUMMARY + """
SELECT CAST(row_number() OVER (ORDER BY pct_change DESC NULLS LAST, ticker) AS INTEGER) AS rank,
       ticker, pct_change, min_low, max_high, avg_volume
FROM perf ORDER BY rank
"""

# Every ticker's metrics, unranked (the streaming job's final table).
ALL_TICKER_PERFORMANCE = _TICKER_SUMMARY + """
SELECT ticker, pct_change, min_low, max_high, avg_volume FROM perf
"""

# Top 10 with the change floored to a whole percent before ranking.
TOP_TICKERS_BY_FLOORED_CHANGE = _TICKER_SUMMARY + """
SELECT ticker, CAST(floor(pct_change) AS BIGINT) AS pct_change, min_low, max_high, avg_volume
FROM perf ORDER BY floor(pct_change) DESC NULLS LAST, ticker LIMIT 10
"""

# Top 10 among tickers traded in both 2008 and 2018.
TOP_FULL_SPAN_TICKERS = _TICKER_SUMMARY + """
SELECT ticker, pct_change, min_low, max_high, avg_volume
FROM perf WHERE year(first_date) = 2008 AND year(last_date) = 2018
ORDER BY pct_change DESC NULLS LAST, ticker LIMIT 10
"""

# Job 1 metrics per ticker and year.
TICKER_YEAR_PERFORMANCE = """
WITH t AS (
    SELECT ticker, CAST(year(date) AS INTEGER) AS year,
           arg_min(close, date) AS f, arg_max(close, date) AS l,
           min(low) AS min_low, max(high) AS max_high, avg(volume) AS avg_volume
    FROM stock_prices WHERE date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31'
    GROUP BY ticker, year(date)
)
SELECT ticker, year, CASE WHEN f = 0 THEN NULL ELSE (l - f) / f * 100 END AS pct_change,
       min_low, max_high, avg_volume
FROM t
"""

# Job 1 pooled per company name over every listing of its tickers.
COMPANY_PERFORMANCE = f"""
WITH kept AS (
    SELECT * FROM stock_prices WHERE date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31'
), t AS (
    SELECT ticker, arg_min(close, date) AS f, arg_max(close, date) AS l FROM kept GROUP BY ticker
), ends AS (
    SELECT c.name, {exact_sum('t.f')} AS f,
           {exact_sum('t.l')} AS l, count(DISTINCT t.ticker) AS n_tickers
    FROM t JOIN companies c ON c.ticker = t.ticker GROUP BY c.name
), rows AS (
    SELECT c.name, min(k.low) AS min_low, max(k.high) AS max_high, avg(k.volume) AS avg_volume
    FROM kept k JOIN companies c ON c.ticker = k.ticker GROUP BY c.name
)
SELECT e.name, e.n_tickers,
       CASE WHEN e.f = 0 THEN NULL ELSE (e.l - e.f) / e.f * 100 END AS pct_change,
       r.min_low, r.max_high, r.avg_volume
FROM ends e JOIN rows r ON r.name = e.name
ORDER BY pct_change DESC NULLS LAST, e.name
"""

# The three best tickers of each known sector.
SECTOR_TOP_TICKERS = _TICKER_SUMMARY + """
, s AS (
    SELECT DISTINCT ticker, sector FROM companies WHERE sector IS NOT NULL AND sector <> 'N/A'
), r AS (
    SELECT s.sector, p.ticker, p.pct_change,
           row_number() OVER (PARTITION BY s.sector ORDER BY p.pct_change DESC NULLS LAST, p.ticker) AS rank
    FROM perf p JOIN s ON s.ticker = p.ticker
)
SELECT sector, CAST(rank AS INTEGER) AS rank, ticker, pct_change FROM r WHERE rank <= 3
"""

# Job 1 from the raw price lines, where rows on a boundary date may differ: the first close is
# the smallest on the first date and the last the largest on the last date.
TOP_TICKERS_FROM_LINES = f"""
WITH kept AS (
    SELECT * FROM ({LOADED_PRICE_ROWS}) p WHERE date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31'
), b AS (
    SELECT ticker, min(date) AS fd, max(date) AS ld, min(low) AS min_low, max(high) AS max_high,
           avg(volume) AS avg_volume
    FROM kept GROUP BY ticker
), e AS (
    SELECT k.ticker, min(k.close) FILTER (WHERE k.date = b.fd) AS f, max(k.close) FILTER (WHERE k.date = b.ld) AS l
    FROM kept k JOIN b ON b.ticker = k.ticker GROUP BY k.ticker
)
SELECT b.ticker, CASE WHEN e.f = 0 THEN NULL ELSE (e.l - e.f) / e.f * 100 END AS pct_change,
       b.min_low, b.max_high, b.avg_volume
FROM b JOIN e ON e.ticker = b.ticker
ORDER BY pct_change DESC NULLS LAST, b.ticker LIMIT 10
"""


def report_number(x: str) -> str:
    """SQL printing a double as the text reports do (12 significant digits, at least one decimal)."""
    g = f"printf('%.12g', {x})"
    return (
        f"CASE WHEN {x} IS NULL THEN 'NULL' "
        f"WHEN contains({g}, '.') OR contains({g}, 'e') OR contains({g}, 'n') THEN {g} "
        f"ELSE {g} || '.0' END"
    )


# The top 10 as tab-separated report lines with their position.
TOP_TICKER_LINES = _TICKER_SUMMARY + f"""
, top AS (
    SELECT * FROM perf ORDER BY pct_change DESC NULLS LAST, ticker LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY pct_change DESC NULLS LAST, ticker) AS INTEGER) AS position,
       ticker || chr(9) || ({report_number('pct_change')}) || '%' || chr(9) || ({report_number('min_low')})
       || chr(9) || ({report_number('max_high')}) || chr(9) || ({report_number('avg_volume')}) AS line
FROM top ORDER BY position
"""
