"""First and last closes of a year where boundary dates hold many or disagreeing rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from tickerflow.operators.metrics import endpoint_summary
from tickerflow.operators.relational import rows_at_boundary


def test_disagreeing_closes_take_one_shuffle(spark):
    first, last = date(2010, 1, 4), date(2010, 12, 30)
    rows = [("A", first, 5.0), ("A", first, 4.0), ("A", first, None), ("A", last, 7.0), ("A", last, 9.0), ("A", last, None)]
    out = endpoint_summary(spark.createDataFrame(rows, "ticker string, date date, close double"), ties="extreme")
    assert [(r.first_close, r.last_close, r.n_rows) for r in out.collect()] == [(4.0, 9.0, 6)]
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1


def test_boundary_rows_of_a_hot_date_are_joined_in_many_tasks(spark):
    """One ticker trades on two dates only, each repeated 4,000 times; listings are too big to broadcast."""
    rows = spark.range(8000, numPartitions=32).selectExpr("'HOT' AS ticker", "date_add(date'2016-03-01', CAST(id % 2 AS int)) AS date", "1.0D + id % 2 AS close")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        placed = rows_at_boundary(rows).groupBy("which", F.spark_partition_id().alias("task")).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in placed) == 8000 and {r["which"] for r in placed} == {"first", "last"}
    tasks = {r["task"]: sum(x["count"] for x in placed if x["task"] == r["task"]) for r in placed}
    assert len(tasks) > 3 and max(tasks.values()) < 4000
