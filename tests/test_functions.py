"""Column functions on small rows built by the test, including nulls and boundary values."""

from __future__ import annotations

import datetime as dt


from tickerflow.functions import in_years, pct_change, round_metric, trade_date, trade_year
from tickerflow.functions.numbers import is_decimal_text, is_integer_text


def test_pct_change_and_rounding(spark):
    rows = [(100.0, 112.5), (100.0, 87.5), (0.0, 5.0), (None, 1.0), (40.0, 38.0), (100.0, 100.0)]
    df = spark.createDataFrame(rows, "first double, last double").select(
        pct_change("first", "last").alias("p"),
        pct_change("first", "last", "fraction").alias("f"),
        round_metric(pct_change("first", "last"), "half_up").alias("up"),
        round_metric(pct_change("first", "last"), "half_even").alias("even"),
        round_metric(pct_change("first", "last"), "floor").alias("floor"),
        round_metric(pct_change("first", "last"), "half_up", 2).alias("two"),
    )
    got = [tuple(r) for r in df.collect()]
    assert got[0] == (12.5, 0.125, 13, 12, 12, 12.5)
    assert got[1] == (-12.5, -0.125, -13, -12, -13, -12.5)
    assert got[2] == (None, None, None, None, None, None)
    assert got[3] == (None, None, None, None, None, None)
    assert got[4][2:5] == (-5, -5, -5)
    assert got[5][:3] == (0.0, 0.0, 0)


def test_dates_and_year_ranges(spark):
    texts = ["2016-01-04", "2016/01/04", "20160104", "2015-13-01", "2015-02-29", "2016-02-29", None]
    got = [r["d"] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(trade_date("t").alias("d")).collect()]
    assert got == [dt.date(2016, 1, 4), None, None, None, None, dt.date(2016, 2, 29), None]
    days = [dt.date(2007, 12, 31), dt.date(2008, 1, 1), dt.date(2018, 12, 31), dt.date(2019, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "date date")
    assert [r["y"] for r in df.select(trade_year("date").alias("y")).collect()] == [2007, 2008, 2018, 2019]
    assert [r["date"] for r in df.where(in_years(2008, 2018)).collect()] == days[1:3]


def test_numeric_text_checks(spark):
    texts = ["1", "-1.5", "+2.", ".5", "1.2.3", "oops", "N/A", "", "1e5", "NaN", "99999999999999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", is_decimal_text("t").alias("dec"), is_integer_text("t").alias("int")
    )
    got = {r["t"]: (r["dec"], r["int"]) for r in df.collect()}
    assert got["1"] == (True, True) and got["-1.5"] == (True, False) and got["+2."] == (True, False)
    assert got[".5"] == (True, False) and got["99999999999999999999"] == (True, False)
    assert all(not got[t][0] for t in ("1.2.3", "oops", "N/A", "", "1e5", "NaN"))
