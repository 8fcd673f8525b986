"""Raw CSV files on disk (local, HDFS or object storage): reading them as lines or typed rows, writing CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.sources.company_lines import classify_company_lines, parse_company_lines
from tickerflow.sources.price_lines import classify_price_lines, parse_price_lines


def read_raw_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every line of the text files under ``path`` (one path or several), with the file it came from (``file``, ``line``).

    Files are split across tasks by size, so a large feed is read in parallel.
    """
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def read_price_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Typed daily bars from unquoted price CSV files; blank, header and malformed lines are skipped."""
    return parse_price_lines(read_raw_lines(spark, path), keep=())


def read_company_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Listings from quoted company CSV files; blank, header and unparsable lines are skipped."""
    return parse_company_lines(read_raw_lines(spark, path), keep=())


def price_file_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the price files that fail validation, with the file and the first reason."""
    classified = classify_price_lines(read_raw_lines(spark, path))
    return classified.where(F.col("status") == F.lit("malformed")).select("file", "line", "reason")


def company_file_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the company files that do not parse into five fields, with the reason."""
    classified = classify_company_lines(read_raw_lines(spark, path))
    return classified.where(F.col("status") == F.lit("malformed")).select("file", "line", "reason")


def read_csv_inferred(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read CSV files with a header and inferred column types, the text 'N/A' read as missing.

    Inference costs an extra pass over the files; use it for exploration, not for jobs.
    """
    df = spark.read.csv(path, header=True, inferSchema=True, nullValue="N/A", escape='"')
    return df.select(*columns) if columns else df


def write_csv(df: DataFrame, path: str) -> None:
    """Write a dataset as CSV files with a header row, each task writing its own file in parallel.

    ``path`` must not exist yet: an earlier output is never removed.
    """
    df.write.mode("errorifexists").csv(path, header=True, escape='"')
