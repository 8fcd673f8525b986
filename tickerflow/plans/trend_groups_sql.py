"""Reference SQL (DuckDB) stating what the Job 3 plans return, over ``stock_prices`` and ``companies``."""

from tickerflow.functions.sums_sql import exact_sum
from tickerflow.sources.lines_sql import LOADED_COMPANY_ROWS, LOADED_PRICE_ROWS


def _name_year_changes(first: int, last: int, rounding: str = "round", prices: str = "stock_prices",
                       companies: str = "companies") -> str:
    """CTE ``c``: per company name and year, the rounded change of its tickers' pooled closes."""
    return f"""
WITH kept AS (
    SELECT * FROM {prices} WHERE date BETWEEN DATE '{first}-01-01' AND DATE '{last}-12-31'
), b AS (
    SELECT ticker, CAST(year(date) AS INTEGER) AS year, min(date) AS fd, max(date) AS ld
    FROM kept GROUP BY ticker, year(date)
), ty AS (
    SELECT b.ticker, b.year,
           min(k.close) FILTER (WHERE k.date = b.fd) AS f, max(k.close) FILTER (WHERE k.date = b.ld) AS l
    FROM kept k JOIN b ON b.ticker = k.ticker AND CAST(year(k.date) AS INTEGER) = b.year
    GROUP BY b.ticker, b.year
), ls AS (
    SELECT ticker, name FROM {companies} WHERE sector IS NOT NULL AND sector <> 'N/A'
), ny AS (
    SELECT ls.name, ty.year, {exact_sum('ty.f')} AS f,
           {exact_sum('ty.l')} AS l FROM ty JOIN ls ON ls.ticker = ty.ticker
    GROUP BY ls.name, ty.year
), c AS (
    SELECT name, year, CAST({rounding}((l - f) / f * 100, 0) AS BIGINT) AS pct_change FROM ny WHERE f <> 0
)
"""


def _groups(first: int, last: int, rounding: str = "round", **kw) -> str:
    n = last - first + 1
    return _name_year_changes(first, last, rounding, **kw) + f"""
, v AS (
    SELECT name, list({{'year': year, 'pct_change': pct_change}} ORDER BY year) AS trend
    FROM c GROUP BY name HAVING count(*) = {n}
)
SELECT list(name ORDER BY name) AS companies, trend, count(*) AS n_companies
FROM v GROUP BY trend HAVING count(*) >= 2
"""


# Per company name and year of 2016-2018: the rounded pooled close change.
COMPANY_ANNUAL_CHANGE = _name_year_changes(2016, 2018) + "SELECT name, year, pct_change FROM c"

# Groups of names with equal rounded changes (halves away from zero) in 2016-2018.
TREND_GROUPS = _groups(2016, 2018)

# The same with halves rounded to the even neighbour.
TREND_GROUPS_HALF_EVEN = _groups(2016, 2018, "round_even")

# Job 3 from the raw price and company lines.
TREND_GROUPS_FROM_LINES = _groups(
    2016, 2018, prices=f"({LOADED_PRICE_ROWS})", companies=f"({LOADED_COMPANY_ROWS})"
)

# One row per name with all three changes side by side.
COMPANY_CHANGES_WIDE = _name_year_changes(2016, 2018) + """
SELECT name, max(pct_change) FILTER (WHERE year = 2016) AS pct_2016,
       max(pct_change) FILTER (WHERE year = 2017) AS pct_2017,
       max(pct_change) FILTER (WHERE year = 2018) AS pct_2018
FROM c GROUP BY name HAVING count(*) = 3
"""

# Per name: its year-ordered changes over 2008-2018 and their count.
COMPANY_TREND_VECTORS = _name_year_changes(2008, 2018) + """
SELECT name, list({'year': year, 'pct_change': pct_change} ORDER BY year) AS trend,
       CAST(count(*) AS INTEGER) AS n_years
FROM c GROUP BY name
"""

# Names with a change in each of 2016-2018, with their vectors.
COMPLETE_COMPANY_TRENDS = _name_year_changes(2016, 2018) + """
SELECT name, list({'year': year, 'pct_change': pct_change} ORDER BY year) AS trend
FROM c GROUP BY name HAVING count(*) = 3
"""

# Job 3 for each three-year window starting 2008 to 2016.
ROLLING_TREND_GROUPS = _name_year_changes(2008, 2018) + """
, w AS (
    SELECT CAST(s.range AS INTEGER) AS window_start, c.name, c.year, c.pct_change
    FROM c JOIN range(2008, 2017) s ON c.year BETWEEN s.range AND s.range + 2
), v AS (
    SELECT window_start, name, list({'year': year, 'pct_change': pct_change} ORDER BY year) AS trend
    FROM w GROUP BY window_start, name HAVING count(*) = 3
)
SELECT window_start, list(name ORDER BY name) AS companies, trend, count(*) AS n_companies
FROM v GROUP BY window_start, trend HAVING count(*) >= 2
"""

# Per distinct (name, ticker) listing with a known sector and year: the ticker's rounded change.
_LISTING_CHANGES = """
WITH kept AS (
    SELECT * FROM stock_prices WHERE date BETWEEN DATE '2016-01-01' AND DATE '2018-12-31'
), ty AS (
    SELECT ticker, CAST(year(date) AS INTEGER) AS year, arg_min(close, date) AS f, arg_max(close, date) AS l
    FROM kept GROUP BY ticker, year(date)
), ls AS (
    SELECT DISTINCT name, ticker FROM companies WHERE sector IS NOT NULL AND sector <> 'N/A'
), lc AS (
    SELECT ls.name, ty.ticker, ty.year, CAST(round((ty.l - ty.f) / ty.f * 100) AS BIGINT) AS pct_change
    FROM ty JOIN ls ON ls.ticker = ty.ticker WHERE ty.f <> 0
), lists AS (
    SELECT name, year, string_agg(CAST(pct_change AS VARCHAR), ',' ORDER BY pct_change) AS pct_changes,
           count(*) AS n_tickers
    FROM lc GROUP BY name, year
)
"""

# Per name and year: its tickers' changes, numerically sorted and comma-joined.
TICKER_CHANGE_LISTS = _LISTING_CHANGES + "SELECT name, year, pct_changes, n_tickers FROM lists"

# Groups of names whose per-ticker change lists match in each of 2016-2018.
TREND_GROUPS_BY_TICKER = _LISTING_CHANGES + """
, v AS (
    SELECT name, list({'year': year, 'pct_changes': pct_changes} ORDER BY year) AS trend
    FROM lists GROUP BY name HAVING count(*) = 3
)
SELECT list(name ORDER BY name) AS companies, trend, count(*) AS n_companies
FROM v GROUP BY trend HAVING count(*) >= 2
"""

# Job 3 groups as report lines, ordered by the changes in year order.
TREND_GROUP_LINES = f"""
WITH g AS ({TREND_GROUPS})
SELECT CAST(row_number() OVER (ORDER BY trend) AS INTEGER) AS position,
       array_to_string(list_concat(list_transform(companies, lambda x: x || ','),
                                   list_transform(trend, lambda t: CAST(t.year AS VARCHAR) || ': '
                                                  || CAST(t.pct_change AS VARCHAR) || '%')), chr(9)) AS line
FROM g ORDER BY position
"""
