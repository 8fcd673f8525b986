"""Typed tables: reading them, publishing intermediates and replacing catalog tables."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerflow.schemas import COMPANY_COLUMNS, PRICE_COLUMNS, PRICE_SCHEMA
from tickerflow.session import fresh_path, stable_tag, work_path


def read_prices(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed daily price table (Parquet)."""
    return spark.read.parquet(path).select(*PRICE_COLUMNS)


def read_companies(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed company listing table (Parquet)."""
    return spark.read.parquet(path).select(*COMPANY_COLUMNS)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of raw file lines (line_id, file, line_no, line)."""
    return spark.read.parquet(path).select("line_id", "file", "line_no", "line")


def settle(df: DataFrame, columns: dict) -> DataFrame:
    """Add computed columns that later steps see as plain values.

    The columns are produced by a one-row generator. Filters on them then stay above it
    instead of being rewritten into the expressions that define them, and the optimizer does
    not carry large parsing expressions into the constraints of every later join: each
    expression runs once per row and planning stays fast.
    """
    one = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(one)))


def point_table(spark: SparkSession, table: str, path: str, schema: StructType, source: str = "parquet") -> DataFrame:
    """Let ``table`` show the finished files under ``path`` instead of its earlier contents.

    A table with the same columns is switched by one catalog change, so readers see either the old
    rows or the new ones. Only a table whose columns changed is dropped and created anew.
    """
    if spark.catalog.tableExists(table):
        if ddl(spark.table(table).schema) == ddl(schema):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
            return spark.table(table)
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path, source=source, schema=schema)
    return spark.table(table)


def publish_table(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` to a new folder, then point ``table`` at it; return the stored table.

    The table is switched only after the write has succeeded: a failed run leaves the earlier
    contents readable. The files of earlier versions stay, for readers that still use them.

    Each publish writes to a new folder in the library's area of the shared checkpoint folder,
    so a rerun (in this process or a new one) never collides with or deletes an earlier
    version's files. Reading the stored table back cuts the lineage: later steps start from
    files and survive the loss of the executors that computed ``df``.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "tables", table)
    df.write.parquet(path)
    return point_table(spark, table, path, df.schema)


def scratch_table(df: DataFrame, purpose: str) -> tuple[str, DataFrame]:
    """Store an intermediate result as a managed table with a name unique to this run.

    Its database lies in the shared checkpoint folder, which every executor can reach. Returns the
    name (give it to ``drop_objects`` when done, which removes the files) and the stored table.
    """
    spark = df.sparkSession
    folder = work_path(spark, "scratch")
    database = f"tickerflow_scratch_{stable_tag(folder)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}'")
    name = f"{database}.tf_{purpose}_{uuid.uuid4().hex[:12]}"
    df.write.format("parquet").saveAsTable(name)
    return name, spark.table(name)


def drop_objects(spark: SparkSession, names: Iterable[str]) -> None:
    """Remove the named temporary views and tables, ignoring those that do not exist."""
    for name in names:
        if spark.catalog.dropTempView(name):
            continue
        if spark.catalog.tableExists(name):
            kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
            spark.sql(f"DROP {kind} IF EXISTS {name}")


def ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_partitioned_table(spark: SparkSession, table: str, schema: StructType, by: str) -> str:
    """Register ``table``, partitioned by ``by``, at its fixed folder if the catalog lacks it.

    The folder is the same for every process, so a new session finds the data an earlier one
    wrote (partitions included). Returns the folder.
    """
    location = work_path(spark, "tables", table, "current")
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl(schema)}) USING parquet PARTITIONED BY ({by}) LOCATION '{location}'")
        # A folder left by an earlier process holds partitions the new catalog entry does
        # not list yet; a brand-new table has no folder, and nothing to recover.
        spark.sql(f"INSERT INTO {table} SELECT * FROM {table} WHERE false")
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return location


def _versions(spark: SparkSession, table: str) -> str:
    return work_path(spark, "tables", table, "versions")


def load_table(df: DataFrame, table: str, schema: StructType | None = PRICE_SCHEMA) -> DataFrame:
    """Create the typed ``table`` if absent and replace its whole contents with ``df``.

    The rows are written to a new folder first; then one catalog change shows them. A failed run
    leaves the earlier contents, and a rerun leaves exactly the rows of ``df``. The folder is also
    noted beside the table's data, so that ``open_table`` finds it when a later process starts
    with an empty catalog.
    """
    spark = df.sparkSession
    schema = df.schema if schema is None else schema
    path = fresh_path(spark, "tables", table)
    df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.parquet(path)
    version = spark.createDataFrame([(time.time_ns(), path)], "written_at bigint, path string")
    version.coalesce(1).write.mode("append").parquet(_versions(spark, table))
    return point_table(spark, table, path, schema)


def open_table(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The table that ``load_table`` wrote last, also in a process whose catalog lacks it; else an empty one."""
    if spark.catalog.tableExists(table):
        return spark.table(table)
    try:
        versions = spark.read.parquet(_versions(spark, table))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return load_table(spark.createDataFrame([], schema), table, schema)
    return point_table(spark, table, versions.agg(F.max_by("path", "written_at")).first()[0], schema)
