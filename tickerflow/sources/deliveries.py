"""A stored price table kept current as price files are delivered: one bar per ticker and day.

The table is partitioned by month. A delivery rewrites only the months it touches, together with
their stored bars; all other months keep their files. Every delivery makes a new version of the
table, which lists the folders of its months, and a view under the table's own name shows the
current version. One catalog change moves the view, so readers see the table either before or
after a delivery, and a run that fails anywhere leaves the former contents.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.schemas import PRICE_SCHEMA
from tickerflow.session import fresh_path
from tickerflow.sources.tables import ddl

KEYS = ("ticker", "date")
VALUES = ("open", "close", "adj_close", "low", "high", "volume")
BAR_SCHEMA = T.StructType([PRICE_SCHEMA[c] for c in (*KEYS, *VALUES)] + [T.StructField("line_id", T.LongType())])
BAR_COLUMNS = tuple(BAR_SCHEMA.names)


def latest_bars(rows: DataFrame) -> DataFrame:
    """One bar per ticker and date: the values of the row with the greatest ``line_id``.

    Rows are folded within each task before the shuffle, so repeated bars of a busy ticker
    don't travel.
    """
    values = [F.max_by(c, "line_id").alias(c) for c in VALUES]
    return rows.groupBy(*KEYS).agg(*values, F.max("line_id").alias("line_id")).select(*BAR_COLUMNS)


def _month():
    return F.date_format("date", "yyyy-MM").alias("month")


def _store_version(bars: DataFrame, months: list[str], kept: dict[str, str], table: str) -> DataFrame:
    """Write ``bars`` by month and show them, with the ``kept`` month folders, as ``table``.

    The version before stays in the catalog for running readers; older entries are dropped. Files
    are left alone, as later versions share them.
    """
    spark = bars.sparkSession
    path = fresh_path(spark, "tables", table)
    bars.select("*", _month()).hint("rebalance", "month").write.partitionBy("month").parquet(path)

    numbers = sorted(int(t.name.rsplit("_v", 1)[1]) for t in spark.catalog.listTables(pattern=f"{table}_v*"))
    number = numbers[-1] + 1 if numbers else 1
    version = f"{table}_v{number}"
    spark.sql(f"CREATE TABLE {version} ({ddl(BAR_SCHEMA)}, month string) USING parquet PARTITIONED BY (month) LOCATION '{path}'")
    folders = kept | {month: f"{path}/month={month}" for month in months}
    if folders:
        partitions = " ".join(f"PARTITION (month = '{month}') LOCATION '{folder}'" for month, folder in sorted(folders.items()))
        spark.sql(f"ALTER TABLE {version} ADD {partitions}")
    change = "ALTER" if spark.catalog.tableExists(table) else "CREATE"
    spark.sql(f"{change} VIEW {table} AS SELECT * FROM {version}")
    for old in numbers[:-1]:
        spark.sql(f"DROP TABLE {table}_v{old}")
    return spark.table(table).select(*BAR_COLUMNS)


def _months(rows: DataFrame) -> list[str]:
    return [r["month"] for r in rows.select(_month()).distinct().collect()]


def load_bars(rows: DataFrame, table: str) -> DataFrame:
    """Replace the whole contents of ``table`` by the current bars of ``rows`` (typed bars with ``line_id``)."""
    return _store_version(latest_bars(rows), _months(rows), {}, table)


def apply_delivery(rows: DataFrame, table: str) -> DataFrame:
    """Merge delivered bars into ``table`` and return it.

    For each ticker and date the row with the greatest ``line_id`` stays, whether it was stored or
    delivered; so deliveries may come in any order or more than once. Only the stored bars of the
    delivered months are read. Apply one delivery at a time.
    """
    spark = rows.sparkSession
    months = _months(rows)
    stored = spark.table(table)
    touched = stored.where(F.col("month").isin(months)).select(*BAR_COLUMNS)
    merged = latest_bars(touched.unionByName(rows.select(*BAR_COLUMNS)))
    folders = {unquote(f).rsplit("/", 1)[0] for f in stored.inputFiles()}
    kept = {folder.rsplit("month=", 1)[1]: folder for folder in folders}
    return _store_version(merged, months, {m: f for m, f in kept.items() if m not in months}, table)
