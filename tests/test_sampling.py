"""Exact and fractional sampling and replication, checked against brute force and by their laws."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickerflow import jobs
from tickerflow.operators import sampling
from tickerflow.plans.performance import ticker_performance
from tickerflow.schemas import PRICE_SCHEMA
from tickerflow.operators.sampling import replicate, row_key, sample_exact, sample_fraction


def _table(spark, n=5000):
    # Made-up rows: a unique position plus a payload with many repeated values.
    return spark.range(n).select(F.col("id").alias("pos"), (F.col("id") % 7).alias("v")).repartition(5)


def _brute_force(df, n, seed, position, salt=""):
    keyed = [(r["_k"], r["pos"]) for r in df.select(row_key(seed, position, salt).alias("_k"), "pos").collect()]
    return sorted(p for _, p in sorted(keyed)[:n])


@pytest.mark.parametrize("n", [0, 1, 1234, 4999, 5000, 7000])
def test_sample_exact_equals_smallest_keys(spark, n):
    df = _table(spark)
    got = sorted(r["pos"] for r in sample_exact(df.withColumn("p", F.col("pos")), n, 7, ("p",)).collect())
    assert len(got) == min(n, 5000)
    assert got == _brute_force(df.withColumn("p", F.col("pos")), n, 7, ("p",))


def test_sample_exact_refines_through_several_levels(spark, monkeypatch):
    monkeypatch.setattr(sampling, "BUCKET_BITS", 4)
    monkeypatch.setattr(sampling, "CUT_BUCKET_ROWS", 3)
    df = _table(spark).withColumn("p", F.col("pos"))
    got = sorted(r["pos"] for r in sample_exact(df, 2500, 3, ("p",)).collect())
    assert got == _brute_force(df, 2500, 3, ("p",))


def test_sample_exact_ignores_partitioning_and_depends_on_seed(spark):
    df = _table(spark).withColumn("p", F.col("pos"))
    a = sorted(r["pos"] for r in sample_exact(df.repartition(2), 300, 11, ("p",)).collect())
    b = sorted(r["pos"] for r in sample_exact(df.repartition(9), 300, 11, ("p",)).collect())
    c = sorted(r["pos"] for r in sample_exact(df, 300, 12, ("p",)).collect())
    assert a == b and a != c


def test_sample_fraction_size_and_repeatability(spark):
    df = _table(spark, 20000).withColumn("p", F.col("pos"))
    a = sample_fraction(df, 0.1, 5, ("p",))
    n = a.count()
    assert abs(n - 2000) <= 4 * (20000 * 0.1 * 0.9) ** 0.5
    b = sample_fraction(df.repartition(3), 0.1, 5, ("p",))
    assert sorted(r["pos"] for r in a.collect()) == sorted(r["pos"] for r in b.collect())


def test_replicate_multiplies_every_row(spark):
    df = _table(spark, 300)
    counts = Counter(tuple(r) for r in replicate(df, 3).collect())
    assert set(counts.values()) == {4} and len(counts) == 300


def test_price_samples_are_exact_sub_multisets(spark, small_dir):
    prices = jobs.prices(spark, small_dir)
    total = Counter(tuple(r) for r in prices.collect())
    n = sum(total.values())
    sample = jobs.sample_prices_exact(spark, small_dir, n=1000, seed=1)
    got = Counter(tuple(r) for r in sample.collect())
    assert sum(got.values()) == 1000
    assert all(got[k] <= total[k] for k in got)
    again = Counter(tuple(r) for r in jobs.sample_prices_exact(spark, small_dir, n=1000, seed=1).collect())
    assert got == again
    both = jobs.downsample_prices(spark, small_dir, seed=1)
    sizes = {r["sample"]: r["count"] for r in both.groupBy("sample").count().collect()}
    assert sizes == {"half": n // 2, "third": n // 3}
    half = Counter(tuple(r)[1:] for r in both.where("sample = 'half'").collect())
    assert all(half[k] <= total[k] for k in half)


def test_estimates_stay_close_to_exact_counts(spark, mid_dir):
    from tickerflow.operators.profiling import approx_distinct_per_group, approx_duplicate_keys, distinct_per_group

    prices = jobs.prices(spark, mid_dir)
    exact = prices.select("ticker", "date").distinct().count()
    row = approx_duplicate_keys(prices, ["ticker", "date"]).collect()[0]
    assert row["n_rows"] == prices.count()
    assert abs(row["n_keys_estimate"] - exact) <= 0.02 * exact
    assert row["extra_rows_estimate"] == max(row["n_rows"] - row["n_keys_estimate"], 0)
    companies = jobs.companies(spark, mid_dir)
    cols = ("ticker", "sector", "exchange")
    exact_fan = {r["name"]: r for r in distinct_per_group(companies, "name", cols).collect()}
    est_fan = {r["name"]: r for r in approx_distinct_per_group(companies, "name", cols).collect()}
    assert set(exact_fan) == set(est_fan)
    close = sum(all(abs(est_fan[n][f"n_{c}s"] - exact_fan[n][f"n_{c}s"]) <= 0.05 * exact_fan[n][f"n_{c}s"] for c in cols)
                for n in exact_fan)
    assert close >= 0.95 * len(exact_fan)


def test_price_samples_depend_only_on_rows_and_seed(spark, small_dir, scratch_dir):
    prices = spark.read.parquet(f"{small_dir}/stock_prices.parquet")
    prices.repartition(3).write.parquet(f"{scratch_dir}/three/stock_prices.parquet")
    prices.orderBy("volume").coalesce(1).write.parquet(f"{scratch_dir}/one/stock_prices.parquet")
    for job in (lambda d: jobs.sample_prices_exact(spark, d, n=500), lambda d: jobs.sample_prices_fraction(spark, d)):
        samples = [Counter(map(tuple, job(d).collect())) for d in (small_dir, f"{scratch_dir}/three", f"{scratch_dir}/one")]
        assert samples[0] == samples[1] == samples[2]


def test_volumes_beyond_64_bits_have_a_mean(spark):
    rows = [("AAA", 1.0, 1.0, 1.0, 1.0, 1.0, 6 * 10**18, dt.date(2010, 1, d)) for d in (4, 5)]  # made-up volumes
    prices = spark.createDataFrame(rows, PRICE_SCHEMA)
    assert ticker_performance(prices).first()["avg_volume"] == 6e18
