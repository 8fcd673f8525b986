"""Reference SQL (DuckDB) stating what the risk plans return, over ``stock_prices`` and ``companies``."""

# Per ticker: days, volatility of daily changes, deepest fall from a peak and its dates.
TICKER_RISK = """
WITH d AS (
    SELECT ticker, date, max(close) AS close FROM stock_prices
    WHERE date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31' AND close > 0 AND isfinite(close)
    GROUP BY ticker, date
), m AS (
    SELECT *, (close - lag(close) OVER w) / lag(close) OVER w * 100 AS change, max(close) OVER w AS peak
    FROM d WINDOW w AS (PARTITION BY ticker ORDER BY date)
), f AS (
    SELECT *, (peak - close) / peak * 100 AS fall FROM m
), t AS (
    SELECT ticker, count(*) AS n_days, stddev_samp(change) AS daily_volatility, max(fall) AS max_drawdown FROM f GROUP BY ticker
), lows AS (
    SELECT f.ticker, min(f.date) AS trough_date, arg_min(f.peak, f.date) AS peak
    FROM f JOIN t ON t.ticker = f.ticker AND t.max_drawdown > 0 AND f.fall > t.max_drawdown - 1e-9 GROUP BY f.ticker
), highs AS (
    SELECT d.ticker, min(d.date) AS peak_date FROM d JOIN lows ON lows.ticker = d.ticker AND lows.peak = d.close GROUP BY d.ticker
)
SELECT t.*, highs.peak_date, lows.trough_date
FROM t LEFT JOIN lows ON lows.ticker = t.ticker LEFT JOIN highs ON highs.ticker = t.ticker
"""

# Per pair of known sectors: shared months and correlation of monthly changes.
SECTOR_CORRELATIONS = """
WITH e AS (
    SELECT ticker, date_trunc('month', date) AS month, arg_min(close, date) AS f, arg_max(close, date) AS l
    FROM stock_prices WHERE date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31' GROUP BY ALL
), s AS (
    SELECT c.sector, e.month, sum(e.f) AS f, sum(e.l) AS l FROM e JOIN companies c ON c.ticker = e.ticker
    WHERE c.sector IS NOT NULL AND c.sector <> 'N/A' GROUP BY ALL
), m AS (
    SELECT sector, month, (l - f) / f AS change FROM s WHERE f <> 0
)
SELECT a.sector AS sector_a, b.sector AS sector_b, count(*) AS n_months,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM m a JOIN m b ON a.month = b.month AND a.sector < b.sector GROUP BY a.sector, b.sector
"""
