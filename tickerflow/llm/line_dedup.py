"""Removal of lines that repeat across many documents.

Texts are split into lines; the key of a line is its text without surrounding white space,
A-Z lower-cased. A key that is long enough and occurs in enough documents is boilerplate: its
lines go from every document except the last one (largest id) that holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.text import ascii_lower, stored, stripped

MIN_CHARS = 40
MIN_DOCUMENTS = 5


def _hashes(line: Column) -> list[Column]:
    """Two 64-bit hashes that stand for a key, so that its text need not travel."""
    return [F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b")]


def repeated_line_positions(docs: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    """(doc, version, dropped): the 0-based positions of the lines that each document loses.

    ``docs`` has doc, version and lines. Counts are pre-aggregated in each task, so a line that a
    third of the documents share is no hot spot. The common keys are stored before they are joined
    back: between two plain shuffles, adaptive execution can split the rows of a hot line.
    """
    keys = F.transform("lines", lambda line: stripped(line))
    long_keys = F.filter(keys, lambda line: F.char_length(line) >= min_chars)
    once = docs.select("doc", F.explode(F.array_distinct(F.transform(long_keys, ascii_lower))).alias("line"))
    counts = once.select("doc", *_hashes(F.col("line"))).groupBy("a", "b").agg(F.count("*").alias("n"), F.max("doc").alias("last"))
    common = stored(counts.where(F.col("n") >= min_documents).select("a", "b", "last"), "common-lines")
    placed = docs.select("doc", "version", F.posexplode(keys).alias("pos", "line")).where(F.char_length("line") >= min_chars)
    placed = placed.select("doc", "version", "pos", *_hashes(ascii_lower(F.col("line"))))
    lost = placed.join(common, ["a", "b"]).where(F.col("doc") != F.col("last"))
    return lost.groupBy("doc", "version").agg(F.sort_array(F.collect_set("pos")).alias("dropped"))


def drop_repeated_lines(docs: DataFrame, key: str, text: str, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """One row per input row: ``row`` (all its columns), ``kept_text``, ``n_lines`` and ``n_dropped``.

    A null or empty text is one empty line. Rows that share an id count as separate documents
    and, if theirs is the largest id, all keep the line; a row without an id keeps all its lines.
    """
    split = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    lined = docs.select(F.struct("*").alias("row"), F.col(key).alias("doc"), F.xxhash64(text).alias("version"), split.alias("lines"))
    dropped = repeated_line_positions(lined.select("doc", "version", "lines"), min_chars, min_documents)
    source = docs.select(F.struct("*").alias("row"), F.col(key).alias("doc"), F.xxhash64(text).alias("version"))
    joined = source.join(dropped, ["doc", "version"], "left").select(
        "row", F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
        F.split(F.coalesce(F.col("row")[text], F.lit("")), "\n").alias("lines"),
    )
    # The stretches between dropped positions, put together again in order.
    ends = F.concat("dropped", F.array(F.size("lines")))
    before = F.concat(F.array(F.lit(-1)), "dropped")
    stretches = F.zip_with(before, ends, lambda a, b: F.slice(F.col("lines"), a + 2, b - a - 1))
    kept = F.when(F.size("dropped") == 0, F.col("row")[text]).otherwise(F.array_join(F.flatten(stretches), "\n"))
    return joined.select(
        "row", F.coalesce(kept, F.lit("")).alias("kept_text"),
        F.size("lines").cast("bigint").alias("n_lines"), F.size("dropped").cast("bigint").alias("n_dropped"),
    )
