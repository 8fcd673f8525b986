"""Streaming jobs: results after a stop and a resume equal the batch answer, each row counted once."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from compare import diff
from tickerflow import jobs
from tickerflow.plans.group_trends import group_daily_close, sector_trends
from tickerflow.plans.performance import ticker_performance
from tickerflow.streaming import jobs as streams


def _arrive(table, folder, first, last, chunks=6):
    """Write row slices [first, last) of ``table`` as separate Parquet files, in row order."""
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // chunks)
    for i in range(first, last):
        pq.write_table(table.slice(i * size, size), f"{folder}/part-{i:03d}.parquet")


def test_price_streams_resume_without_loss(spark, small_dir, scratch_dir):
    table = pq.read_table(f"{small_dir}/stock_prices.parquet")
    src, state = f"{scratch_dir}/incoming", f"{scratch_dir}/state"
    companies = jobs.companies(spark, small_dir)

    def run_all():
        streams.ticker_performance_stream(
            streams.read_price_stream(spark, src, 2), "perf_live", f"{state}/perf")
        streams.sector_trends_stream(
            streams.read_price_stream(spark, src, 2), companies, "trends_live", f"{state}/trends")
        streams.sector_daily_close_stream(
            streams.read_price_stream(spark, src, 2), companies, "daily_live", f"{state}/daily")

    _arrive(table, src, 0, 3)
    run_all()
    _arrive(table, src, 3, 6)
    run_all()

    prices = jobs.prices(spark, small_dir)
    assert diff(spark.table("perf_live").collect(), ticker_performance(prices, top=None).collect()) is None
    assert diff(spark.table("trends_live").collect(), sector_trends(prices, companies).collect()) is None
    assert diff(spark.table("daily_live").collect(), group_daily_close(prices, companies).collect()) is None
