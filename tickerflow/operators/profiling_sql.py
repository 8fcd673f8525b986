"""Reference SQL (DuckDB) for the profiling jobs over ``stock_prices`` and ``companies``."""

_PRICE_COLUMNS = ("ticker", "open", "close", "adj_close", "low", "high", "volume", "date")
_COMPANY_COLUMNS = ("ticker", "exchange", "name", "sector", "industry")

# Row and column counts of both inputs and of their join.
TABLE_SHAPES = """
SELECT 'stock_prices' AS table_name, count(*) AS n_rows, 8 AS n_columns FROM stock_prices
UNION ALL SELECT 'companies', count(*), 5 FROM companies
UNION ALL SELECT 'joined', count(*), 12 FROM stock_prices p JOIN companies c ON c.ticker = p.ticker
"""

# Null counts per column; in companies the text 'N/A' counts as null.
DROPPED_TICKERS = """
WITH p AS (SELECT ticker, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date FROM stock_prices GROUP BY ticker),
     c AS (SELECT ticker, bool_or(coalesce(sector <> 'N/A', false)) AS known FROM companies GROUP BY ticker)
SELECT coalesce(p.ticker, c.ticker) AS ticker,
       CASE WHEN p.ticker IS NULL THEN 'no_prices' WHEN c.ticker IS NULL THEN 'no_listing' ELSE 'no_sector' END AS reason,
       coalesce(n_rows, 0) AS n_rows, first_date, last_date
FROM p FULL JOIN c ON p.ticker = c.ticker
WHERE p.ticker IS NULL OR c.ticker IS NULL OR NOT known
"""

SUSPECT_PRICES = """
SELECT ticker, date, close, low, high, volume,
       list_filter([CASE WHEN close <= 0 THEN 'close_not_positive' END, CASE WHEN low > high THEN 'low_above_high' END,
                    CASE WHEN (close < low AND close < high) OR (close > low AND close > high) THEN 'close_outside_range' END,
                    CASE WHEN volume < 0 THEN 'negative_volume' END], lambda r: r IS NOT NULL) AS reasons,
       count(*) AS n_rows
FROM stock_prices GROUP BY ALL HAVING len(reasons) > 0
"""

NULL_PROFILE = "\nUNION ALL\n".join(
    [
        f"SELECT 'stock_prices' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"count(*) FILTER (WHERE {c} IS NULL) > 0 AS has_nulls FROM stock_prices"
        for c in _PRICE_COLUMNS
    ]
    + [
        f"SELECT 'companies', '{c}', count(*) FILTER (WHERE {c} IS NULL OR {c} = 'N/A'), "
        f"count(*) FILTER (WHERE {c} IS NULL OR {c} = 'N/A') > 0 FROM companies"
        for c in _COMPANY_COLUMNS
    ]
)

# Listings missing their sector or industry, with 'N/A' returned as null.
LISTINGS_MISSING_SECTOR_OR_INDUSTRY = """
SELECT ticker, exchange, name, NULLIF(sector, 'N/A') AS sector, NULLIF(industry, 'N/A') AS industry
FROM companies
WHERE sector IS NULL OR sector = 'N/A' OR industry IS NULL OR industry = 'N/A'
"""

# Row count against distinct key count for both inputs.
KEY_UNIQUENESS = """
WITH p AS (SELECT count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT ticker, date FROM stock_prices)) AS n_keys FROM stock_prices),
c AS (SELECT count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT ticker FROM companies)) AS n_keys FROM companies)
SELECT 'stock_prices' AS table_name, 'ticker,date' AS key_columns, n_rows, n_keys, n_rows - n_keys AS extra_rows,
       n_rows = n_keys AS is_unique FROM p
UNION ALL
SELECT 'companies', 'ticker', n_rows, n_keys, n_rows - n_keys, n_rows = n_keys FROM c
"""

# Per company name: distinct tickers, sectors and exchanges among priced listings.
_PRICED = "(SELECT * FROM companies WHERE ticker IN (SELECT ticker FROM stock_prices))"

COMPANY_FANOUT = f"""
SELECT name,
       count(DISTINCT ticker) FILTER (WHERE ticker IS NOT NULL AND ticker <> 'N/A') AS n_tickers,
       count(DISTINCT sector) FILTER (WHERE sector IS NOT NULL AND sector <> 'N/A') AS n_sectors,
       count(DISTINCT exchange) FILTER (WHERE exchange IS NOT NULL AND exchange <> 'N/A') AS n_exchanges
FROM {_PRICED} l GROUP BY name
"""

# For each measure: the name with the most distinct values, ties to the smallest name.
MAX_FANOUT = f"""
WITH f AS ({COMPANY_FANOUT})
SELECT * FROM (SELECT 'ticker' AS measure, name, n_tickers AS n FROM f ORDER BY n_tickers DESC, name LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'sector', name, n_sectors FROM f ORDER BY n_sectors DESC, name LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'exchange', name, n_exchanges FROM f ORDER BY n_exchanges DESC, name LIMIT 1)
"""

# Distinct priced (ticker, sector, exchange) of the name with the most tickers.
TOP_COMPANY_LISTINGS = f"""
WITH m AS ({MAX_FANOUT})
SELECT DISTINCT ticker, sector, exchange FROM {_PRICED} l
WHERE name = (SELECT name FROM m WHERE measure = 'ticker')
"""

# Size, columns, rows with missing values and distinct keys of both inputs and their join.
INPUT_PROFILE = """
WITH j AS (
    SELECT p.*, c.exchange, c.name, c.sector, c.industry FROM stock_prices p JOIN companies c ON c.ticker = p.ticker
)
SELECT 'stock_prices' AS table_name, count(*) AS n_rows, 8 AS n_columns,
       count(*) FILTER (WHERE ticker IS NULL OR open IS NULL OR close IS NULL OR adj_close IS NULL OR low IS NULL
                        OR high IS NULL OR volume IS NULL OR date IS NULL) AS rows_with_null,
       (SELECT count(*) FROM (SELECT DISTINCT ticker, date FROM stock_prices)) AS distinct_keys
FROM stock_prices
UNION ALL
SELECT 'companies', count(*), 5,
       count(*) FILTER (WHERE ticker IS NULL OR exchange IS NULL OR name IS NULL OR sector IS NULL OR sector = 'N/A'
                        OR industry IS NULL OR industry = 'N/A'),
       (SELECT count(DISTINCT ticker) FROM companies)
FROM companies
UNION ALL
SELECT 'joined', count(*), 12,
       count(*) FILTER (WHERE ticker IS NULL OR open IS NULL OR close IS NULL OR adj_close IS NULL OR low IS NULL
                        OR high IS NULL OR volume IS NULL OR date IS NULL OR exchange IS NULL OR name IS NULL
                        OR sector IS NULL OR sector = 'N/A' OR industry IS NULL OR industry = 'N/A'),
       (SELECT count(*) FROM (SELECT DISTINCT ticker, date FROM j))
FROM j
"""
