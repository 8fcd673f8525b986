"""Global positions computed without a single-partition window, against a plain sort."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickerflow.operators.ranking import global_rank


def test_global_rank_matches_sorted_order(spark):
    # Made-up rows with many ties on the first sort key and nulls in it.
    df = spark.range(2000).select(
        F.when(F.col("id") % 13 == 0, None).otherwise(F.col("id") % 17).alias("score"),
        F.format_string("k%05d", "id").alias("key"),
    ).repartition(6)
    ranked = global_rank(df, [F.col("score").desc_nulls_last(), F.col("key").asc()], partitions=5).collect()
    expected = sorted(
        ((r["score"], r["key"]) for r in df.collect()),
        key=lambda t: (t[0] is None, -(t[0] or 0), t[1]),
    )
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in by_rank] == list(range(1, 2001))
    assert [(r["score"], r["key"]) for r in by_rank] == expected


def test_global_rank_of_empty_input(spark):
    df = spark.range(0).select(F.col("id").alias("x"))
    assert global_rank(df, [F.col("x")]).count() == 0
