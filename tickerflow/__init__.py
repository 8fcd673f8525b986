"""tickerflow: analytics of daily stock prices on Spark.

Ranks tickers by performance over a range of years (Job 1), follows yearly volume, price change
and price level per sector (Job 2) and finds companies whose prices moved alike year after year
(Job 3). Around them: ingestion and validation of raw CSV lines, table loading, text reports,
data-quality profiling, exact-size sampling, replication and streaming versions of the jobs.
All functions take and return DataFrames built from Spark's own expressions.
"""

__version__ = "0.1.0"
