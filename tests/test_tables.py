"""Replacing stored tables and reports, and merging deliveries: failed runs keep the former contents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from tickerflow.sources.tables import load_table, open_table, publish_table


def _failing(df, column):
    """The rows of ``df``, whose evaluation fails at the last one."""
    broken = F.when(F.col("n") == 4, F.raise_error(F.lit("made-up failure"))).otherwise(F.col(column))
    return df.withColumn(column, broken)


def _numbers(spark):
    return spark.range(5).select(F.col("id").cast("int").alias("n"), F.col("id").cast("string").alias("line"))


def test_earlier_readers_keep_their_rows_and_columns_may_change(spark):
    before = publish_table(_numbers(spark), "changing")
    publish_table(_numbers(spark).where("n = 0"), "changing")
    assert before.count() == 5 and spark.table("changing").count() == 1
    assert publish_table(_numbers(spark).drop("line"), "changing").columns == ["n"]


def test_loaded_table_is_found_without_its_catalog_entry(spark):
    schema = _numbers(spark).schema
    assert open_table(spark, "found_again", schema).count() == 0
    for limit in (5, 3):
        load_table(_numbers(spark).where(F.col("n") < limit), "found_again", schema=None)
    spark.sql("DROP TABLE found_again")
    assert open_table(spark, "found_again", schema).count() == 3


def _lines(spark, rows):
    return spark.createDataFrame(rows, "line_id bigint, file string, line_no int, line string")


def _feed(seed):
    """Made-up price lines of four files with corrections, repeats, broken lines and a busy ticker."""
    rng, out = random.Random(seed), []
    for i in range(600):
        day = f"201{rng.randint(6, 7)}-{rng.randint(1, 12):02d}-{rng.randint(1, 3):02d}"
        ticker = rng.choice(["HOT"] * 5 + ["AAA", "aaa", "BBB"])
        line = f"{ticker},1,{rng.randint(1, 99)}.5,2,1,3,{i},{day}"
        out.append((i, f"file{i // 150}", i % 150, rng.choice([line] * 9 + ["", "AAA,1,2"])))
    return out


def _current(rows):
    """The latest valid line per ticker and date, by brute force."""
    out = {}
    for line_id, _, _, line in sorted(rows):
        f = line.split(",")
        if len(f) == 8:
            out[f[0], f[7]] = (float(f[2]), int(f[6]), line_id)
    return out


def _stored(df):
    return {(r["ticker"], str(r["date"])): (r["close"], r["volume"], r["line_id"]) for r in df.collect()}
