"""Global 1-based positions in a sort order, computed without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.session import checkpoint_root


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order``, which must be a total order.

    A window without ``partitionBy`` would funnel every row through one task. Instead the rows
    are range-partitioned on the order, each tagged with its range, and that layout is
    checkpointed to the shared checkpoint folder so it cannot change between passes. One small
    aggregation counts the rows per range; the position is the running count of the ranges
    before a row's own plus its row number within its range (a window per range, so each
    window holds one balanced range, never the whole table).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    counts = {r["_part"]: r["n"] for r in laid_out.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    parts = sorted(counts)
    starts = [0, *accumulate(counts[p] for p in parts)][:-1]
    if parts:
        offsets = F.create_map(*[x for p, s in zip(parts, starts) for x in (F.lit(p), F.lit(s))])
        offset = offsets[F.col("_part")]
    else:
        offset = F.lit(0)
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return laid_out.withColumn(rank_col, (offset + local).cast("int")).drop("_part")
