"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns what it keeps; its result is written as
Parquet and read again by the next stage. All but the last return the columns of ``docs``.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm import decontamination, line_dedup, near_dedup, packing, quality_rules
from tickerflow.llm.queries import tokenizer_file
from tickerflow.llm.text import stored, stripped


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject, those without text among them."""
    return quality_rules.judge_quality(docs, "text", lang="lang").where("kept").select("row.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take repeated lines out of the texts; every document stays, if need be with an empty text."""
    cleaned = line_dedup.drop_repeated_lines(docs, "doc_id", "text")
    row = F.col("row").withField("text", F.col("kept_text")).withField("n_chars", F.char_length("kept_text").cast("bigint"))
    return cleaned.select(row.alias("row")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates.

    Documents without words, such as copies that lost all their lines, count as one group.
    """
    groups = near_dedup.group_near_duplicates(docs, "doc_id", "text")
    wordless = F.coalesce(stripped(F.col("text")), F.lit("")) == ""
    first = docs.where(wordless).agg(F.min("doc_id")).first()[0]
    distinct = docs.join(groups.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti")
    return distinct.where(~wordless | (F.col("doc_id") == F.lit(first)))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = decontamination.find_benchmark_passages(docs, "doc_id", "text", benchmark, "item_id", "text")
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the tokens of all documents out in training sequences."""
    return packing.pack_documents(docs, "doc_id", "text", tokenizer_file("byte_bpe_50k.json").read_text())


STAGES = [
    ("quality_rules", keep_good_texts),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the placement of every piece."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
