"""The corpus operators applied to a folder of tables, one function per job."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm import (
    decontamination, fill_in_middle, license_scan, line_dedup, near_dedup, packing, quality_model, quality_rules, sharding, similarity_join,
    token_counts, url_filter,
)

SHARDS = tuple(f"shard-{i:03d}" for i in range(256))

# Hosts and path prefixes with their verdicts; the longest entry that covers a URL decides.
URL_RULES = (
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str) -> Path:
    """A vocabulary file in the folder that TOKENIZER_DIR names; read by Spark's driver only."""
    return Path(os.environ["TOKENIZER_DIR"]) / name


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its number of tokens under a public vocabulary of 32,000 pieces."""
    vocabulary = token_counts.ranked_vocabulary(tokenizer_file("piece_bpe_32k.model").read_bytes())
    return token_counts.count_tokens(documents(spark, data_dir), "doc_id", "text", vocabulary)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the quality score of the weakly supervised classifier and its decision."""
    return quality_model.score_quality(documents(spark, data_dir), "doc_id", "text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its group of near duplicates by two-word shingles."""
    return near_dedup.group_near_duplicates(documents(spark, data_dir), "doc_id", "text", size=2)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold a passage of a benchmark item, with the item and the overlap."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.find_benchmark_passages(documents(spark, data_dir), "doc_id", "text", benchmark, "item_id", "text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per piece of a document, the training sequence and offset where its tokens lie."""
    tokenizer = tokenizer_file("byte_bpe_50k.json").read_text()
    return packing.pack_documents(documents(spark, data_dir), "doc_id", "text", tokenizer)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the licence phrases and notices found in it."""
    found = license_scan.scan_licenses(documents(spark, data_dir), "doc_id", "text")

    def labels(*spans: str):
        names = F.concat(*[F.transform(s, lambda x: x["label"]) for s in spans])
        return F.array_join(F.array_sort(F.array_distinct(names)), ",")

    firsts = F.transform("phrases", lambda x: x["first_word"])
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(firsts).alias("first_word"), F.array_max(firsts).alias("last_word"),
        labels("phrases").alias("base_labels"), labels("phrases", "notices").alias("labels"), "score", "notices",
    )


def line_dedup_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many lines repeat elsewhere and are dropped, and a digest of what stays."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    out = line_dedup.drop_repeated_lines(docs, "doc_id", "text")
    return out.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its counts and whether the quality rules keep it."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang")
    return quality_rules.judge_quality(docs, "text", lang="lang").select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, the parts of its URL, the rule that covers it and the verdict."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(pages, "page_id", "url", rules)


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the training shard that holds it."""
    return sharding.place_on_shards(documents(spark, data_dir), "doc_id", SHARDS)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the component of those whose three-word n-grams are at least 90 % alike."""
    return similarity_join.join_similar(documents(spark, data_dir), "doc_id", "text", size=3, percent=90)


def middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how its text is cut for fill-in-the-middle training, and digests of the output and the text restored from it."""
    moved = fill_in_middle.move_middles(documents(spark, data_dir), "doc_id", "text")
    return fill_in_middle.restore_texts(moved).select(
        "doc_id", F.col("n_chars").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )
