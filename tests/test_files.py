"""Reading raw CSV files from disk and writing CSV, as round trips on files the test writes."""

from __future__ import annotations

import os

from compare import diff
from tickerflow import jobs
from tickerflow.sources.files import (
    company_file_quarantine,
    price_file_quarantine,
    read_company_files,
    read_csv_inferred,
    read_price_files,
    write_csv,
)
from tickerflow.schemas import PRICE_SCHEMA

# Made-up feed: good rows, a repeated header, a short line and a bad number.
PRICE_TEXT = """ticker,open,close,adj_close,low,high,volume,date
AAA,1,2,2,1,3,10,2016-01-04
BBB,4.5,5,5,4,6,3000000000,2016-01-05
ticker,open,close,adj_close,low,high,volume,date
CCC,1,2
DDD,1,oops,2,1,3,10,2016-01-04
"""

COMPANY_TEXT = '''ticker,exchange,name,sector,industry
AAA,NYSE,"ALPHA, INC.",TECHNOLOGY,SOFTWARE
BBB,NASDAQ,BETA,N/A,N/A
CCC,NYSE
'''


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)
    return folder


def test_price_and_company_files(spark, scratch_dir):
    prices = read_price_files(spark, _write(f"{scratch_dir}/prices", "a.csv", PRICE_TEXT))
    rows = {r["ticker"]: r for r in prices.collect()}
    assert set(rows) == {"AAA", "BBB"} and rows["BBB"]["volume"] == 3_000_000_000
    bad = {r["line"]: r["reason"] for r in price_file_quarantine(spark, f"{scratch_dir}/prices").collect()}
    assert bad == {"CCC,1,2": "field_count", "DDD,1,oops,2,1,3,10,2016-01-04": "bad_number"}
    companies = read_company_files(spark, _write(f"{scratch_dir}/companies", "c.csv", COMPANY_TEXT))
    assert {r["ticker"]: r["name"] for r in companies.collect()} == {"AAA": "ALPHA, INC.", "BBB": "BETA"}
    assert [r["reason"] for r in company_file_quarantine(spark, f"{scratch_dir}/companies").collect()] == ["field_count"]


def test_inferred_read_marks_missing_text_null(spark, scratch_dir):
    folder = _write(f"{scratch_dir}/inferred", "c.csv", COMPANY_TEXT.replace("CCC,NYSE\n", ""))
    df = read_csv_inferred(spark, folder, ["ticker", "sector"])
    assert {r["ticker"]: r["sector"] for r in df.collect()} == {"AAA": "TECHNOLOGY", "BBB": None}


def test_csv_round_trip_keeps_values_and_nulls(spark, small_dir, scratch_dir):
    prices = spark.read.parquet(f"{small_dir}/stock_prices.parquet")
    write_csv(prices, f"{scratch_dir}/out")
    back = spark.read.csv(f"{scratch_dir}/out", header=True, schema=PRICE_SCHEMA)
    assert diff(back.collect(), prices.collect(), digits=15) is None


def test_listings_of_a_named_company(spark, small_dir):
    companies = spark.read.parquet(f"{small_dir}/companies.parquet")
    priced = companies.join(spark.read.parquet(f"{small_dir}/stock_prices.parquet").select("ticker").distinct(), "ticker", "left_semi")
    name = priced.orderBy("name").first()["name"]
    got = jobs.company_listings(spark, small_dir, name=name).collect()
    want = {(r["ticker"], r["sector"], r["exchange"]) for r in priced.collect() if r["name"] == name}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_crlf_feeds_over_several_files(spark, scratch_dir):
    # Made-up feed split over two files with Windows line endings and a blank line.
    folder = f"{scratch_dir}/crlf"
    _write(folder, "a.csv", "ticker,open,close,adj_close,low,high,volume,date\r\nAAA,1,2,2,1,3,10,2016-01-04\r\n\r\n")
    _write(folder, "b.csv", "ticker,open,close,adj_close,low,high,volume,date\r\nBBB,1,2,2,1,3,10,2016-01-05\r\nCCC,1\r\n")
    rows = {r["ticker"]: r for r in read_price_files(spark, folder).collect()}
    assert set(rows) == {"AAA", "BBB"} and str(rows["BBB"]["date"]) == "2016-01-05"
    bad = price_file_quarantine(spark, folder).collect()
    assert [(r["line"].rstrip("\r"), r["reason"]) for r in bad] == [("CCC,1", "field_count")]
    assert bad[0]["file"].endswith("b.csv")
