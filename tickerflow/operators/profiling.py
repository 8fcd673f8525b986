"""Data-quality profiling of any DataFrame: shape, nulls, key uniqueness and fan-out.

Each profile is one aggregation pass over the table (plus a small unpivot), never a collect.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.schemas import MISSING_TEXT


def _missing(column: str, missing_text: bool) -> Column:
    c = F.col(column)
    return (c.isNull() | (c == F.lit(MISSING_TEXT))) if missing_text else c.isNull()


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row: ``table_name``, ``n_rows`` (repeats included) and ``n_columns``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table_name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
    )


def joined_shape(left: DataFrame, right: DataFrame, key: str, table_name: str) -> DataFrame:
    """The shape of the inner join of two tables on ``key``, from their row counts per key: no rows are joined."""
    counts = [df.groupBy(key).agg(F.count(F.lit(1)).alias(name)) for df, name in ((left, "n_left"), (right, "n_right"))]
    rows = F.coalesce(F.sum(F.col("n_left") * F.col("n_right")), F.lit(0).cast("bigint"))
    return counts[0].join(counts[1], key).agg(rows.alias("n_rows")).select(
        F.lit(table_name).alias("table_name"), "n_rows", F.lit(len(left.columns) + len(right.columns) - 1).alias("n_columns")
    )


def null_profile(df: DataFrame, table_name: str, missing_text_columns: Sequence[str] = ()) -> DataFrame:
    """One row per column: ``null_count`` and ``has_nulls``.

    Columns listed in ``missing_text_columns`` also count the text 'N/A' as null. All counts come
    from one aggregation; ``stack`` turns the single wide row into one row per column.
    """
    counts = df.agg(
        *[F.count_if(_missing(c, c in missing_text_columns)).alias(f"n{i}") for i, c in enumerate(df.columns)]
    )
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(df.columns))
    stacked = counts.selectExpr(f"stack({len(df.columns)}, {pairs}) as (column_name, null_count)")
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        (F.col("null_count") > 0).alias("has_nulls"),
    )


def rows_with_nulls(df: DataFrame, columns: Sequence[str], missing_text: bool = True) -> DataFrame:
    """Rows in which any listed column is null (or 'N/A'), with 'N/A' returned as null."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | _missing(c, missing_text)
    out = df.where(cond)
    if missing_text:
        out = out.select(*[F.nullif(F.col(c), F.lit(MISSING_TEXT)).alias(c) if c in columns else F.col(c) for c in df.columns])
    return out


def any_null(columns: Sequence[str], missing_text_columns: Sequence[str] = ()) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | _missing(c, c in missing_text_columns)
    return cond


def profile_join(
    rows: DataFrame, listings: DataFrame, key: str, within: str, names: Sequence[str], missing_text_columns: Sequence[str] = ()
) -> DataFrame:
    """Size, columns, rows with missing values and distinct keys of two tables and their join on ``key``.

    ``rows`` are keyed by (``key``, ``within``), as their join is, and ``listings`` by ``key``. ``names`` label the three
    results. Each table is folded to one line per key; the join's figures follow from these lines, since a
    joined row lacks a value if either side does.
    """
    def folded(df: DataFrame, keys: list[str], side: str) -> DataFrame:
        null = any_null(df.columns, [c for c in missing_text_columns if c in df.columns])
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.count_if(null).alias("n_null"))
        sums = {"n": F.sum("n"), "null": F.sum("n_null"), "keys": F.count(F.lit(1))}
        return per_key.groupBy(key).agg(*[total.alias(f"{side}_{name}") for name, total in sums.items()])

    left, right = folded(rows, [key, within], "l"), folded(listings, [key], "r")
    complete = (F.col("l_n") - F.col("l_null")) * (F.col("r_n") - F.col("r_null"))
    pairs = F.col("l_n") * F.col("r_n")
    parts = [
        (left, "l_n", "l_null", "l_keys", len(rows.columns)),
        (right, "r_n", "r_null", "r_keys", len(listings.columns)),
        (left.join(right, key), pairs, pairs - complete, "l_keys", len(rows.columns) + len(listings.columns) - 1),
    ]
    out = [
        df.agg(*[F.coalesce(F.sum(x), F.lit(0).cast("bigint")).alias(c) for x, c in ((n, "n_rows"), (null, "rows_with_null"), (keys, "distinct_keys"))])
        .select(F.lit(name).alias("table_name"), "n_rows", F.lit(width).alias("n_columns"), "rows_with_null", "distinct_keys")
        for name, (df, n, null, keys, width) in zip(names, parts)
    ]
    return reduce(DataFrame.unionByName, out)


def duplicate_keys(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Row count against distinct key count: ``n_rows``, ``n_keys``, ``extra_rows``, ``is_unique``.

    Distinct keys are counted by grouping on the keys first (a shuffle of at most one row per
    key and task), then counting groups, which avoids a single-task distinct aggregate.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    totals = per_key.agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_keys"))
    return totals.select(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(keys)).alias("key_columns"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.col("n_keys").cast("bigint").alias("n_keys"),
        (F.coalesce(F.col("n_rows"), F.lit(0)) - F.col("n_keys")).cast("bigint").alias("extra_rows"),
        (F.coalesce(F.col("n_rows"), F.lit(0)) == F.col("n_keys")).alias("is_unique"),
    )


def approx_duplicate_keys(df: DataFrame, keys: Sequence[str], rsd: float = 0.005) -> DataFrame:
    """Exact row count against a HyperLogLog++ estimate of the distinct keys.

    ``rsd`` is the relative standard deviation of the estimate: 0.005 keeps a 2% error four
    standard deviations away. The sketch is tens of kilobytes per task whatever the table
    size, so the check is one pass with no shuffle of rows.
    """
    est = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(F.struct(*keys), rsd).alias("n_keys_estimate"),
    )
    return est.select(
        F.col("n_rows").cast("bigint"),
        F.col("n_keys_estimate").cast("bigint"),
        F.greatest(F.col("n_rows") - F.col("n_keys_estimate"), F.lit(0)).cast("bigint").alias("extra_rows_estimate"),
    )


def priced_listings(companies: DataFrame, prices: DataFrame) -> DataFrame:
    """Listings whose ticker occurs in the price table.

    A left-semi join against the distinct priced tickers: the price side is first reduced to
    its tickers (partial aggregation), so the join never widens or repeats price rows.
    """
    tickers = prices.select("ticker").distinct()
    return companies.join(tickers, "ticker", "left_semi")


def distinct_per_group(df: DataFrame, key: str, columns: Sequence[str], missing_text: bool = True) -> DataFrame:
    """Per ``key``: distinct non-missing values of each column, as ``n_<column>s``.

    Counts are exact: the (key, column, value) triples are made distinct first (a grouped
    shuffle), then counted per key, which keeps a company with many listings from needing one
    large set in memory. Missing values stay as null triples so that every key keeps a row.
    """
    triples = df.select(
        key,
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("measure"), F.when(~_missing(c, missing_text), F.col(c)).alias("value")) for c in columns])
        ),
    )
    counts = triples.distinct().groupBy(key).agg(
        *[F.count_if((F.col("measure") == F.lit(c)) & F.col("value").isNotNull()).alias(f"n_{c}s") for c in columns]
    )
    return counts.select(key, *[F.col(f"n_{c}s").cast("bigint").alias(f"n_{c}s") for c in columns])


def approx_distinct_per_group(df: DataFrame, key: str, columns: Sequence[str], rsd: float = 0.02) -> DataFrame:
    """Per ``key``: HyperLogLog++ estimates of the distinct non-missing values of each column.

    Each estimate keeps a fixed register array per group, so ``rsd`` trades memory per group
    for accuracy; 0.02 keeps a few kilobytes per estimate and small counts are near exact.
    """
    return df.groupBy(key).agg(
        *[
            F.approx_count_distinct(F.when(~_missing(c, True), F.col(c)), rsd).cast("bigint").alias(f"n_{c}s")
            for c in columns
        ]
    )


def max_fanout(fanout: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Per measure: the largest count and the key holding it, ties to the smallest key.

    The counts are unpivoted to (measure, key, n) in one pass and ranked per measure; a filter
    on rank 1 lets Spark keep only each partition's leader before the shuffle, so a handful of
    rows move whatever the number of keys.
    """
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"n_{m}s").cast("bigint").alias("n")) for m in measures])
    long = fanout.select(F.col(key).alias("name"), F.inline(cells))
    w = Window.partitionBy("measure").orderBy(F.col("n").desc(), F.col("name").asc())
    return long.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).select("measure", "name", "n")


def dropped_tickers(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Tickers without prices or without a listing of known sector: reason, price rows and their dates.

    Both tables are reduced to one row per ticker before they meet.
    """
    priced = prices.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    listed = companies.groupBy("ticker").agg(F.max(~_missing("sector", True)).alias("known"))
    reason = F.when(F.col("n_rows").isNull(), "no_prices").when(F.col("known").isNull(), "no_listing").when(~F.col("known"), "no_sector")
    out = priced.join(listed, "ticker", "full").select(
        "ticker", reason.alias("reason"), F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows"), "first_date", "last_date"
    )
    return out.where(F.col("reason").isNotNull())


def suspect_prices(prices: DataFrame) -> DataFrame:
    """Bars that break a rule, with all the rules they break; a rule that needs a missing value holds.

    Rows of a ticker and date are copies and count as one bar.
    """
    close, low, high, volume = (F.when(~F.isnan(c), F.col(c)) if c != "volume" else F.col(c) for c in ("close", "low", "high", "volume"))
    rules = {
        "close_not_positive": close <= 0,
        "low_above_high": low > high,
        "close_outside_range": ((close < low) & (close < high)) | ((close > low) & (close > high)),
        "negative_volume": volume < 0,
    }
    broken = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    marked = prices.select("ticker", "date", "close", "low", "high", "volume", broken.alias("reasons")).where(F.size("reasons") > 0)
    return marked.groupBy("ticker", "date", "close", "low", "high", "volume", "reasons").agg(F.count(F.lit(1)).alias("n_rows"))
