"""Structured Streaming versions of the jobs: results kept current as price rows arrive.

Each job is one streaming query with a checkpoint folder, so a stopped job resumes from its
saved offsets and aggregation state without losing or double-counting rows.

* The aggregating jobs keep their state at the smallest grain that still gives exact results
  (per ticker, per sector and date, per sector/ticker/year) and run in complete mode; each
  micro-batch replaces the result table with the current answer. A replayed micro-batch
  writes the same answer again, so the table is exactly-once.
* Line ingestion appends each micro-batch to tables partitioned by batch id, overwriting only
  that batch's partition, so a replayed batch replaces its own earlier attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickerflow.functions import in_years, pct_change, round_metric, trade_year
from tickerflow.functions.sums import add_parts, exact_sum, parts_to_double, sum_parts
from tickerflow.operators.metrics import exact_total, performance_columns
from tickerflow.operators.relational import is_known
from tickerflow.schemas import LINE_SCHEMA, PRICE_COLUMNS, PRICE_SCHEMA
from tickerflow.sources.price_lines import classify_price_lines
from tickerflow.sources.tables import ensure_partitioned_table, load_table, open_table


def read_price_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet price files arriving under ``path`` (a folder or a file)."""
    reader = spark.readStream.schema(PRICE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream raw line files (line_id, file, line_no, line) arriving under ``path``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(spark: SparkSession, query: StreamingQuery, wait: bool, tables: tuple[str, ...] = ()) -> StreamingQuery:
    """Wait for an available-now run to finish, then refresh the tables it wrote.

    Micro-batches write through the stream's own copy of the session, so the caller's session
    may still hold the file listing of an earlier read; refreshing makes the next read see the
    new files.
    """
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
        for table in tables:
            spark.catalog.refreshTable(table)
    return query


def _complete_into_table(agg: DataFrame, finish, table: str, checkpoint: str, available_now: bool, wait: bool) -> StreamingQuery:
    open_table(agg.sparkSession, table, finish(agg).schema)

    def publish(batch: DataFrame, batch_id: int) -> None:
        load_table(finish(batch), table, schema=None)

    writer = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return _run(agg.sparkSession, writer.start(), wait, (table,))


def ticker_performance_stream(
    prices: DataFrame, table: str, checkpoint: str, start_year: int = 2008, end_year: int = 2018,
    available_now: bool = True, wait: bool = True,
) -> StreamingQuery:
    """Keep Job 1's per-ticker metrics current in ``table`` as price rows arrive.

    State is one row per ticker: the first and last close by date (late rows still move them),
    lowest low, highest high and the volume total and count.
    """
    agg = prices.where(in_years(start_year, end_year)).groupBy("ticker").agg(
        F.min_by("close", "date").alias("first_close"),
        F.max_by("close", "date").alias("last_close"),
        F.min("low").alias("min_low"),
        F.max("high").alias("max_high"),
        exact_total("volume").alias("volume_sum"),
        F.count("volume").alias("volume_n"),
    )
    return _complete_into_table(agg, lambda b: performance_columns(b, ("ticker",)), table, checkpoint, available_now, wait)


def sector_daily_close_stream(
    prices: DataFrame, companies: DataFrame, table: str, checkpoint: str, start_year: int = 2008,
    end_year: int = 2018, available_now: bool = True, wait: bool = True,
) -> StreamingQuery:
    """Keep the sum of closes per known sector and date current in ``table``.

    Each arriving row joins the static listing table (Spark broadcasts it below its size threshold); a listing
    repeated n times counts n times. State is one row per sector and date.
    """
    listings = companies.where(is_known("sector")).select("ticker", "sector")
    joined = prices.where(in_years(start_year, end_year)).join(listings, "ticker")
    agg = joined.groupBy("sector", "date").agg(
        sum_parts("close").alias("close_total"), F.count(F.lit(1)).alias("n_rows")
    )
    return _complete_into_table(agg, _as_double_totals, table, checkpoint, available_now, wait)


def _as_double_totals(cells: DataFrame) -> DataFrame:
    return cells.withColumn("close_total", parts_to_double("close_total"))


def _sector_trends_from_cells(cells: DataFrame) -> DataFrame:
    """Job 2's sector-year rows from the two kinds of state cells of ``sector_trends_stream``."""
    tickers = cells.where(F.col("kind") == F.lit("ticker")).groupBy("sector", "year").agg(
        exact_sum("first_close", "listings").alias("first_close_sum"),
        exact_sum("last_close", "listings").alias("last_close_sum"),
        F.sum(F.col("volume_sum") * F.col("listings")).alias("volume_sum"),
        F.sum(F.col("volume_n") * F.col("listings")).alias("volume_n"),
    )
    days = cells.where(F.col("kind") == F.lit("day")).groupBy("sector", "year").agg(
        (parts_to_double(add_parts("close_total")) / F.count(F.lit(1))).alias("avg_daily_close")
    )
    return tickers.join(days, ["sector", "year"]).select(
        "sector",
        "year",
        F.try_divide(F.col("volume_sum").cast("double"), F.col("volume_n")).alias("avg_volume"),
        round_metric(pct_change("first_close_sum", "last_close_sum"), "half_up", 2).alias("pct_change"),
        "avg_daily_close",
    )


def sector_trends_stream(
    prices: DataFrame, companies: DataFrame, table: str, checkpoint: str, start_year: int = 2008,
    end_year: int = 2018, available_now: bool = True, wait: bool = True,
) -> StreamingQuery:
    """Keep Job 2's sector-year rows current in ``table`` as price rows arrive.

    A streaming query allows one aggregation, and Job 2 needs two grains: ticker endpoints per
    year and close totals per date. Each joined row therefore feeds two kinds of state cell
    in a single aggregation, a 'ticker' cell keyed by (sector, year, ticker) with the first and
    last close by date and the volume, and a 'day' cell keyed by (sector, year, date) with the
    close total. State stays at sectors x (tickers x years + dates), far below the row count,
    and each micro-batch folds the cells into sector-year rows.
    """
    listings = companies.where(is_known("sector")).groupBy("ticker", "sector").agg(
        F.count(F.lit(1)).alias("listings")
    )
    joined = prices.where(in_years(start_year, end_year)).join(listings, "ticker")
    kind = F.explode(F.array(F.lit("ticker"), F.lit("day")))
    cells = joined.select("*", trade_year("date").alias("year"), kind.alias("kind")).select(
        "sector",
        "year",
        "kind",
        F.when(F.col("kind") == F.lit("ticker"), F.col("ticker")).alias("cell_ticker"),
        F.when(F.col("kind") == F.lit("day"), F.col("date")).alias("cell_date"),
        "date",
        "close",
        "volume",
        "listings",
    )
    agg = cells.groupBy("sector", "year", "kind", "cell_ticker", "cell_date").agg(
        F.min_by("close", "date").alias("first_close"),
        F.max_by("close", "date").alias("last_close"),
        F.max("listings").alias("listings"),
        sum_parts("close", "listings").alias("close_total"),
        exact_total("volume").alias("volume_sum"),
        F.count("volume").alias("volume_n"),
    )
    return _complete_into_table(agg, _sector_trends_from_cells, table, checkpoint, available_now, wait)


def price_line_validation_stream(
    lines: DataFrame, rows_table: str, quarantine_table: str, checkpoint: str, available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Ingest raw price lines continuously: typed rows to ``rows_table``, malformed lines to ``quarantine_table``.

    Both tables are partitioned by micro-batch id. A micro-batch is classified once and written
    with dynamic partition overwrite, so a batch replayed after a failure replaces its own
    earlier attempt and every line lands exactly once.
    """
    spark = lines.sparkSession
    batch_field = T.StructField("batch_id", T.LongType())
    rows_schema = T.StructType([T.StructField("line_id", T.LongType()), *PRICE_SCHEMA.fields, batch_field])
    bad_schema = T.StructType([*LINE_SCHEMA.fields, T.StructField("reason", T.StringType()), batch_field])
    ensure_partitioned_table(spark, rows_table, rows_schema, "batch_id")
    ensure_partitioned_table(spark, quarantine_table, bad_schema, "batch_id")
    classified = classify_price_lines(lines)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        # Micro-batches run in the stream's own copy of the session, so this setting stays
        # with the stream: an overwrite replaces only the partitions the batch writes.
        batch.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        batch.persist()
        try:
            b = F.lit(batch_id).cast("bigint").alias("batch_id")
            valid = batch.where(F.col("status") == F.lit("valid")).select("line_id", *PRICE_COLUMNS, b)
            bad = batch.where(F.col("status") == F.lit("malformed")).select(
                "line_id", "file", "line_no", "line", "reason", b
            )
            for df, table in ((valid, rows_table), (bad, quarantine_table)):
                df.write.insertInto(table, overwrite=True)
        finally:
            batch.unpersist()

    writer = classified.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return _run(spark, writer.start(), wait, (rows_table, quarantine_table))
