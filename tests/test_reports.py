"""Report files: content and layout of what the end-to-end jobs write."""

from __future__ import annotations

import glob
import os
from urllib.parse import urlparse

from tickerflow import jobs


def _files(spark, table):
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()[0]["data_type"]
    folder = urlparse(location).path
    return sorted(f for f in glob.glob(os.path.join(folder, "part-*")))


def test_ticker_report_is_one_ordered_file(spark, small_dir):
    rows = jobs.ticker_performance_report(spark, small_dir).collect()
    files = _files(spark, "ticker_performance_report")
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert [line.split("\t")[0] for line in lines] == [r["ticker"] for r in rows]
    assert all(line.split("\t")[1].endswith("%") for line in lines)


def test_sector_report_keeps_each_sector_in_one_sorted_file(spark, mid_dir):
    rows = jobs.sector_trends_report(spark, mid_dir).collect()
    files = _files(spark, "sector_trends_report")
    seen = {}
    total = 0
    for f in files:
        keys = [tuple(line.split("\t")[:2]) for line in open(f).read().splitlines()]
        total += len(keys)
        assert keys == sorted(keys, key=lambda k: (k[0], int(k[1])))
        for sector, _ in keys:
            assert seen.setdefault(sector, f) == f
    assert total == len(rows)


def test_run_all_reports_counts_what_it_wrote(spark, small_dir):
    counts = {r["job"]: r["n_rows"] for r in jobs.run_all_reports(spark, small_dir).collect()}
    assert set(counts) == {"ticker_performance", "sector_trends", "trend_groups"}
    assert counts["ticker_performance"] == len(open(_files(spark, "ticker_performance_report")[0]).read().splitlines())
    again = {r["job"]: r["n_rows"] for r in jobs.run_all_reports(spark, small_dir).collect()}
    assert again == counts
    leftovers = [t.name for t in spark.catalog.listTables() if t.name.startswith("tf_parsed")]
    assert leftovers == []
