"""Reference SQL (DuckDB) stating what the raw-line parsers return.

Each constant is a query over tables named ``price_lines`` and ``company_lines``; the tests run
them next to the Spark parsers and compare the rows.
"""

# Every price line with its fields trimmed and split, the outcome and the first failure reason.
PRICE_LINE_OUTCOMES = r"""
WITH split AS (
    SELECT line_id, file, line_no, line,
           trim(line, ' ' || chr(9) || chr(13)) AS t,
           string_split_regex(trim(line, ' ' || chr(9) || chr(13)), '[ \t\r]*,[ \t\r]*') AS f
    FROM price_lines
), checked AS (
    SELECT *, len(f) AS n,
           coalesce(regexp_full_match(f[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                AND regexp_full_match(f[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                AND regexp_full_match(f[4], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                AND regexp_full_match(f[5], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                AND regexp_full_match(f[6], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                AND regexp_full_match(f[7], '[+-]?[0-9]+')
                AND TRY_CAST(f[2] AS DOUBLE) IS NOT NULL AND TRY_CAST(f[3] AS DOUBLE) IS NOT NULL
                AND TRY_CAST(f[4] AS DOUBLE) IS NOT NULL AND TRY_CAST(f[5] AS DOUBLE) IS NOT NULL
                AND TRY_CAST(f[6] AS DOUBLE) IS NOT NULL AND TRY_CAST(f[7] AS BIGINT) IS NOT NULL, false) AS numbers_ok,
           CASE WHEN regexp_full_match(f[8], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[8] AS DATE) END AS d
    FROM split
), reasoned AS (
    SELECT *,
           CASE WHEN n <> 8 THEN 'field_count'
                WHEN f[1] = '' THEN 'empty_ticker'
                WHEN NOT numbers_ok THEN 'bad_number'
                WHEN d IS NULL THEN 'bad_date' END AS why
    FROM checked
)
SELECT line_id, file, line_no, line,
       CASE WHEN t = '' THEN 'blank'
            WHEN n = 8 AND f[1] = 'ticker' THEN 'header'
            WHEN why IS NOT NULL THEN 'malformed'
            ELSE 'valid' END AS status,
       CASE WHEN t <> '' AND NOT (n = 8 AND f[1] = 'ticker') THEN why END AS reason,
       f[1] AS ticker, TRY_CAST(f[2] AS DOUBLE) AS open, TRY_CAST(f[3] AS DOUBLE) AS close,
       TRY_CAST(f[4] AS DOUBLE) AS adj_close, TRY_CAST(f[5] AS DOUBLE) AS low, TRY_CAST(f[6] AS DOUBLE) AS high,
       TRY_CAST(f[7] AS BIGINT) AS volume, d AS date
FROM reasoned
"""

# Typed rows of the valid price lines, with their line ids.
VALID_PRICE_LINES = f"""
SELECT line_id, ticker, open, close, adj_close, low, high, volume, date
FROM ({PRICE_LINE_OUTCOMES}) v WHERE status = 'valid'
"""

# The same rows without line ids: the contents of the loaded typed price table.
LOADED_PRICE_ROWS = f"""
SELECT ticker, open, close, adj_close, low, high, volume, date
FROM ({PRICE_LINE_OUTCOMES}) v WHERE status = 'valid'
"""

# The current bar of each ticker and date: the valid line with the greatest id.
CURRENT_PRICE_BARS = f"""
SELECT ticker, date, open, close, adj_close, low, high, volume, line_id
FROM ({VALID_PRICE_LINES}) v
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY line_id DESC) = 1
"""

# Non-blank, non-header price lines that fail validation, with the first reason.
QUARANTINED_PRICE_LINES = f"""
SELECT line_id, file, line_no, line, reason
FROM ({PRICE_LINE_OUTCOMES}) v WHERE status = 'malformed'
"""

# One quoted-or-plain CSV field, and a whole line of exactly five of them.
_FIELD = r'("(?:[^"]|"")*"|[^,"]*)'
_FIVE = "^" + ",".join([_FIELD] * 5) + "$"


def _decoded(raw: str) -> str:
    return (
        f"NULLIF(CASE WHEN starts_with({raw}, '\"') "
        f"THEN replace(substring({raw}, 2, length({raw}) - 2), '\"\"', '\"') ELSE {raw} END, '')"
    )


# Every company line with its outcome, reason and the five decoded fields.
COMPANY_LINE_OUTCOMES = f"""
WITH x AS (
    SELECT line_id, file, line_no, line,
           regexp_matches(line, '{_FIVE}') AS parses,
           {_decoded(f"regexp_extract(line, '^{_FIELD}', 1)")} AS first_field,
           contains(regexp_replace(line, '"(?:[^"]|"")*"', '', 'g'), '"') AS open_quote
    FROM company_lines
)
SELECT line_id, file, line_no, line,
       CASE WHEN trim(line) = '' THEN 'blank'
            WHEN coalesce(first_field = 'ticker', false) THEN 'header'
            WHEN parses THEN 'valid'
            ELSE 'malformed' END AS status,
       CASE WHEN open_quote THEN 'open_quote' ELSE 'field_count' END AS why,
       {_decoded(f"regexp_extract(line, '{_FIVE}', 1)")} AS ticker,
       {_decoded(f"regexp_extract(line, '{_FIVE}', 2)")} AS exchange,
       {_decoded(f"regexp_extract(line, '{_FIVE}', 3)")} AS name,
       {_decoded(f"regexp_extract(line, '{_FIVE}', 4)")} AS sector,
       {_decoded(f"regexp_extract(line, '{_FIVE}', 5)")} AS industry
FROM x
"""

# Listings parsed from the company lines, with their line ids.
VALID_COMPANY_LINES = f"""
SELECT line_id, ticker, exchange, name, sector, industry
FROM ({COMPANY_LINE_OUTCOMES}) v WHERE status = 'valid'
"""

# The loaded typed company table.
LOADED_COMPANY_ROWS = f"""
SELECT ticker, exchange, name, sector, industry
FROM ({COMPANY_LINE_OUTCOMES}) v WHERE status = 'valid'
"""

# Listings as a profiling read gives them: the text 'N/A' read as missing everywhere.
COMPANIES_WITH_MISSING_AS_NULL = f"""
SELECT NULLIF(ticker, 'N/A') AS ticker, NULLIF(exchange, 'N/A') AS exchange, NULLIF(name, 'N/A') AS name,
       NULLIF(sector, 'N/A') AS sector, NULLIF(industry, 'N/A') AS industry
FROM ({COMPANY_LINE_OUTCOMES}) v WHERE status = 'valid'
"""

# Company lines that do not parse, with the reason.
QUARANTINED_COMPANY_LINES = f"""
SELECT line_id, file, line_no, line, why AS reason
FROM ({COMPANY_LINE_OUTCOMES}) v WHERE status = 'malformed'
"""

# Per price file: valid, blank and header lines and quarantined lines per reason.
PRICE_FEED_QUALITY = f"""
SELECT file, count(*) AS n_lines,
       count(*) FILTER (WHERE status = 'valid') AS n_valid,
       count(*) FILTER (WHERE status = 'blank') AS n_blank,
       count(*) FILTER (WHERE status = 'header') AS n_header,
       count(*) FILTER (WHERE reason = 'field_count') AS n_field_count,
       count(*) FILTER (WHERE reason = 'empty_ticker') AS n_empty_ticker,
       count(*) FILTER (WHERE reason = 'bad_number') AS n_bad_number,
       count(*) FILTER (WHERE reason = 'bad_date') AS n_bad_date
FROM ({PRICE_LINE_OUTCOMES}) v
GROUP BY file
"""
