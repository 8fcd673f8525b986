"""Reference SQL (DuckDB) for the row-level building blocks and per-ticker metrics."""

# Price rows dated 2008-2018.
PRICES_2008_2018 = """
SELECT * FROM stock_prices WHERE date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31'
"""

# Listings whose sector is known (neither null nor exactly 'N/A').
LISTINGS_WITH_SECTOR = """
SELECT * FROM companies WHERE sector IS NOT NULL AND sector <> 'N/A'
"""

# Price rows with their listing attributes; one row per matching pair.
PRICES_WITH_LISTING = """
SELECT p.ticker, p.open, p.close, p.adj_close, p.low, p.high, p.volume, p.date,
       c.exchange, c.name, c.sector, c.industry
FROM stock_prices p JOIN companies c ON c.ticker = p.ticker
"""

# 2008-2018 price rows joined to known-sector listings.
ENRICHED_PRICES = """
SELECT c.name, c.sector, p.ticker, p.date, p.close, p.volume
FROM stock_prices p JOIN companies c ON c.ticker = p.ticker
WHERE p.date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31' AND c.sector IS NOT NULL AND c.sector <> 'N/A'
"""

# Rows on each ticker's first and last date of every year, ties and repeats kept.
YEAR_BOUNDARY_ROWS = """
WITH p AS (SELECT *, CAST(year(date) AS INTEGER) AS year FROM stock_prices),
b AS (SELECT ticker, year, min(date) AS fd, max(date) AS ld FROM p GROUP BY ticker, year)
SELECT 'first' AS which, p.ticker, p.year, p.date, p.close FROM p JOIN b ON b.ticker = p.ticker AND b.year = p.year AND p.date = b.fd
UNION ALL
SELECT 'last' AS which, p.ticker, p.year, p.date, p.close FROM p JOIN b ON b.ticker = p.ticker AND b.year = p.year AND p.date = b.ld
"""

# Lowest low and highest high per ticker and year.
TICKER_YEAR_PRICE_RANGE = """
SELECT ticker, CAST(year(date) AS INTEGER) AS year, min(low) AS min_low, max(high) AS max_high
FROM stock_prices GROUP BY ticker, year(date)
"""

# Volume total, count and mean per ticker over 2008-2018.
TICKER_VOLUME_STATS = """
SELECT ticker, count(*) AS n_rows, count(volume) AS n_volume, CAST(sum(volume) AS BIGINT) AS total_volume,
       avg(volume) AS avg_volume
FROM stock_prices WHERE date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31' GROUP BY ticker
"""

# First and last date and distinct dates per ticker and year.
TICKER_YEAR_DATE_BOUNDS = """
SELECT ticker, CAST(year(date) AS INTEGER) AS year, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS n_days
FROM stock_prices GROUP BY ticker, year(date)
"""

# Closes on the first and last date per ticker and year, and the change.
TICKER_YEAR_ENDPOINTS = """
WITH t AS (
    SELECT ticker, CAST(year(date) AS INTEGER) AS year, arg_min(close, date) AS f, arg_max(close, date) AS l
    FROM stock_prices GROUP BY ticker, year(date)
)
SELECT ticker, year, f AS first_close, l AS last_close,
       CASE WHEN f = 0 THEN NULL ELSE (l - f) / f * 100 END AS pct_change
FROM t
"""

# The first five price rows by ticker and date.
PRICE_PREVIEW = """
SELECT * FROM stock_prices ORDER BY ticker, date LIMIT 5
"""

# The price table followed by three more copies of itself.
PRICES_FOUR_TIMES = """
SELECT * FROM stock_prices UNION ALL SELECT * FROM stock_prices
UNION ALL SELECT * FROM stock_prices UNION ALL SELECT * FROM stock_prices
"""
