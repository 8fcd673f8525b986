"""Exact sums: equal to the sum of fractions in any order, with tiny values and repeated listings."""

from __future__ import annotations

import datetime as dt
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tickerflow.functions.sums import add_parts, exact_sum, parts_to_double, sum_parts
from tickerflow.plans.group_trends import group_annual_change, group_mean_daily_close, sector_trends
from tickerflow.schemas import COMPANY_SCHEMA, PRICE_SCHEMA


@pytest.mark.parametrize("seed", range(4))
def test_sums_equal_fractions_in_any_order(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.choice("ab"), rng.choice([1, -1]) * 10 ** rng.uniform(-14, [3, 12, -5, 15][seed]), rng.randint(1, 99)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, v double, n bigint")
    for parts in (1, 7):
        dealt = df.repartition(parts, F.rand(parts))
        once = {r["k"]: (r["one"], r["many"]) for r in dealt.groupBy("k").agg(exact_sum("v").alias("one"), exact_sum("v", "n").alias("many")).collect()}
        steps = dealt.groupBy("k", "n").agg(sum_parts("v").alias("s")).groupBy("k").agg(parts_to_double(add_parts("s")).alias("s")).collect()
        for k in "ab":
            assert once[k] == (math.fsum(v for g, v, _ in rows if g == k), float(sum(Fraction(v) * n for g, v, n in rows if g == k)))
        assert {r["k"]: r["s"] for r in steps} == {k: one for k, (one, _) in once.items()}


def test_sums_leave_out_missing_values(spark):
    rows = [("a", None), ("b", 0.1), ("b", None), ("b", float("nan")), ("b", 0.2), ("b", float("inf"))]
    got = spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(exact_sum("v").alias("s")).collect()
    assert {r["k"]: r["s"] for r in got} == {"a": None, "b": math.fsum([0.1, 0.2])}


def test_tiny_closes_and_a_listing_repeated_100_000_times(spark):
    closes = [0.00123456789012345, 3.3e-9, 0.1, 18274.99]  # made-up closes
    rows = [(f"T{i}", c, c * f, c, c, c, 1, day) for i, c in enumerate(closes) for f, day in ((1.0, dt.date(2016, 1, 4)), (3.0, dt.date(2016, 9, 1)))]
    prices = spark.createDataFrame(rows, PRICE_SCHEMA).repartition(3)
    once = [(f"T{i}", "NYSE", f"N{i}", "S", "I") for i in range(4)]
    companies = spark.createDataFrame(once, COMPANY_SCHEMA).union(
        spark.range(99_999).select(F.lit("T0"), F.lit("NYSE"), F.lit("N0"), F.lit("S"), F.lit("I")))
    counts = [100_000, 1, 1, 1]
    first, last = (float(sum(Fraction(c * f) * n for c, n in zip(closes, counts))) for f in (1.0, 3.0))
    r = group_annual_change(prices, companies).first()
    assert (r["first_close_sum"], r["last_close_sum"]) == (first, last)
    assert group_mean_daily_close(prices, companies).first()["avg_daily_close"] == pytest.approx((first + last) / 2, rel=1e-15)


def test_conflicting_closes_of_raw_feeds_give_the_outer_ends(spark):
    days = [(dt.date(2016, 1, 4), 8.0), (dt.date(2016, 1, 4), 5.0), (dt.date(2016, 5, 2), 1.0), (dt.date(2016, 9, 1), 7.0), (dt.date(2016, 9, 1), 10.0)]
    prices = spark.createDataFrame([("T", c, c, c, c, c, 1, d) for d, c in days], PRICE_SCHEMA)
    companies = spark.createDataFrame([("T", "NYSE", "N", "S", "I")], COMPANY_SCHEMA)
    assert sector_trends(prices, companies, ties="extreme").first()["pct_change"] == 100.0
