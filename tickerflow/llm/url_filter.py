"""Filtering of web pages by a list of canonical URL prefixes.

An entry of the list is a host and the start of a path, with a verdict. It covers the host, all
its subdomains and every path that starts with the entry's. Each URL is turned into the few list
keys that could cover it. A blocked Bloom filter, one 64-bit word per block, discards nearly all
keys that are not listed; an exact hash join on the rest removes its false positives. Pages without
a possible hit get the default verdict where they are read and are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.text import ascii_lower, stored

# The filter has a block of 8 bytes for so many entries. It is shipped to every task, so it ends at
# 8 MB; beyond four million entries, more false positives reach the exact join.
ENTRIES_PER_BLOCK = 4
MOST_BLOCKS = 1 << 20
BITS_PER_KEY = 4


def url_parts(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and the path of a URL; both empty for null or without '://'."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + F.lit(3), F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    return ascii_lower(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _block(hashed: Column, blocks: int) -> Column:
    return F.pmod(hashed, F.lit(blocks)).cast("int")


def _mask(hashed: Column) -> Column:
    """The bits that a key sets in the word of its block."""
    mask = F.lit(0).cast("bigint")
    for i in range(BITS_PER_KEY):
        bit = F.shiftrightunsigned(hashed, 20 + 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
    return mask


def bloom_words(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """One row with ``words``: the filter's words in block order."""
    hashed = F.xxhash64(key)
    words = keys.select(_block(hashed, blocks).alias("block"), _mask(hashed).alias("word"))
    every = keys.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"), F.lit(0).cast("bigint").alias("word"))
    words = words.unionByName(every).groupBy("block").agg(F.bit_or("word").alias("word"))
    ordered = F.sort_array(F.collect_list(F.struct("block", "word")))
    return words.agg(F.transform(ordered, lambda w: w["word"]).alias("words"))


def judge_urls(pages: DataFrame, key: str, url: str, listed: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every page by the longest list entry that covers its URL.

    ``listed`` has host, path and verdict; it may be large, only the filter is shipped whole.
    Returns key, host, path, ``rule`` (the entry's host and path, null if none covers the URL) and
    ``verdict`` (``default`` without an entry). Of entries of equal length the one with the
    longer host wins, then 'block'. Repeated rows stay repeated; null URLs and URLs without a
    host get empty parts and the default. Without pages the result is empty; without entries
    every page gets the default.
    """
    host, path = url_parts(F.col(url))
    entries = stored(listed.where(F.length("host") > 0).select(
        F.concat_ws("/", "host", F.regexp_replace("path", "^/", "")).alias("entry"),
        F.length("host").alias("entry_host"), "verdict",
    ).groupBy("entry", "entry_host").agg(F.max("verdict").alias("entry_verdict")), "url-entries")
    blocks = min(MOST_BLOCKS, 1 + entries.count() // ENTRIES_PER_BLOCK)
    # Path lengths that occur in the list: at most one per possible URL length.
    lengths = entries.agg(F.sort_array(F.collect_set(F.length("entry") - F.col("entry_host"))).alias("n"))
    parts = pages.select(F.col(key).alias("page"), host.alias("host"), path.alias("path"))
    labels = F.split("host", "\\.")
    ends = F.when(F.col("host") != "", F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )).otherwise(F.array().cast("array<string>"))
    could = F.flatten(F.transform(ends, lambda h: F.transform(
        F.filter(F.col("lengths"), lambda n: n <= F.length("path")),
        lambda n: F.concat(h, F.substring(F.col("path"), F.lit(1), n)),
    )))
    words = bloom_words(entries, "entry", blocks)
    tested = parts.withColumn("lengths", lengths.scalar()).withColumn("words", words.scalar())

    def possible(entry: Column) -> Column:
        hashed = F.xxhash64(entry)
        return F.get(F.col("words"), _block(hashed, blocks)).bitwiseAND(_mask(hashed)) == _mask(hashed)

    tested = tested.select("page", "host", "path", F.filter(could, possible).alias("possible"))
    hits = tested.where(F.size("possible") > 0).select("page", "host", "path", F.posexplode("possible").alias("n", "entry"))
    best = F.struct(F.length("entry"), F.col("entry_host"), F.col("entry_verdict"), F.col("entry"))
    found = hits.join(entries, "entry", "left").groupBy("page", "host", "path").agg(
        F.max(F.when(F.col("entry_verdict").isNotNull(), best)).alias("best"),
        F.count_if(F.col("n") == 0).cast("int").alias("copies"),
    )
    judged = found.select(
        F.col("page").alias(key), "host", "path", F.col("best.entry").alias("rule"),
        F.coalesce(F.col("best.entry_verdict"), F.lit(default)).alias("verdict"),
        F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy"),
    ).drop("copy")
    unlisted = tested.where(F.size("possible") == 0)
    return judged.union(unlisted.select("page", "host", "path", F.lit(None).cast("string"), F.lit(default)))
