"""Packing of tokenised documents into training sequences of a fixed length.

Documents are cut into full sequences and a rest. The rests form a histogram of lengths, at most
one bin per length class, so the cutting-stock problem "which mixes of lengths fill a sequence,
and how often is each used" has the same size for any corpus. A linear program over patterns is
solved by column generation: a knapsack over the current prices proposes the next pattern. The
rounded pattern counts become a small table that maps the n-th piece of a class to its sequence.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.llm.text import WordMemory, id_type, stored

SEQUENCE = 2048
# Tokens per length class. A piece is treated as long as its class, which wastes half a class on
# average and keeps the linear program at SEQUENCE / CLASS constraints.
CLASS = 8
END_ID = 1
RANK_BUCKETS = 64
# Patterns are added until the plan is proven to use at most this much more than the best one.
SLACK = 0.0005
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def fast_encoding(tokenizer_json: str):
    """An encoder with the ids of a byte-level BPE tokenizer file, whose ids follow merge order."""
    import tiktoken

    model, letters = json.loads(tokenizer_json), byte_letters()
    special = {t["content"] for t in model["added_tokens"]}
    ranks = {bytes(letters[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class WordIds(WordMemory):
    """Token ids of words as little-endian unsigned 32-bit numbers."""

    most = 400_000

    def __init__(self, encoding):
        self.encode = encoding.encode_ordinary

    def value_of(self, word: str) -> bytes:
        return np.array(self.encode(word), "<u4").tobytes()


def document_ids(text: str, words: WordIds) -> bytes:
    """The ids of a whole text. It is cut before single blanks, where no token spans the cut."""
    if re.search(r"\s | \s", text):
        return np.array(words.encode(text), "<u4").tobytes()
    head, *rest = text.split(" ")
    return b"".join([words[head], *[words[" " + w] for w in rest]])


def cut_pieces(docs: DataFrame, key: str, text: str, tokenizer_json: str, keep_ids: bool = False) -> DataFrame:
    """One row per piece: key, start, length, ids_crc32, doc_tokens and, if asked, its ``ids``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    ids_of = id_type(docs, key)
    schema = f"key {ids_of}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint" + ", ids binary" * keep_ids
    names = [part.split()[0] for part in schema.split(", ")]
    end = np.array([END_ID], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(fast_encoding(shared.value))
        for batch in batches:
            out = []
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = document_ids(value.as_py() or "", words) + end
                n = len(ids) // 4
                for start in range(0, n, SEQUENCE):
                    part = ids[4 * start : 4 * (start + SEQUENCE)]
                    out.append((doc, start, len(part) // 4, zlib.crc32(part), n, part)[: len(names)])
            columns = list(zip(*out)) or [[]] * len(names)
            types = {"key": batch.column(0).type, "ids": pa.binary()}
            yield pa.RecordBatch.from_arrays([pa.array(c, types.get(n, pa.int64())) for n, c in zip(names, columns)], names)

    return docs.select(F.col(key).cast(ids_of), F.col(text)).mapInArrow(pieces, schema)


def best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The mix of sizes within ``room`` that is worth most (an unbounded knapsack)."""
    value, taken = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        value[space] = value[space - 1]
        fits = int(np.searchsorted(sizes, space, "right"))
        if fits:
            worth = value[space - sizes[:fits]] + prices[:fits]
            i = int(worth.argmax())
            if worth[i] > value[space] + 1e-12:
                value[space], taken[space] = worth[i], i
    mix, space = np.zeros(len(sizes)), room
    while space > 0:
        if taken[space] < 0:
            space -= 1
        else:
            mix[taken[space]] += 1
            space -= sizes[taken[space]]
    return float(value[room]), mix


def inverted(matrix: np.ndarray) -> np.ndarray:
    """The inverse by plain row operations: at this size as fast as a threaded linear-algebra
    library, whose threads do not get along with the process that starts Spark's JVM."""
    n = len(matrix)
    rows = np.hstack([matrix, np.eye(n)])
    for i in range(n):
        best = i + int(np.abs(rows[i:, i]).argmax())
        rows[[i, best]] = rows[[best, i]]
        rows[i] /= rows[i, i]
        factors = rows[:, i].copy()
        factors[i] = 0
        rows -= factors[:, None] * rows[i]
    return rows[:, n:]


def largest_first(wanted: np.ndarray, sizes: np.ndarray, room: int) -> np.ndarray:
    """One pattern per size, as columns: fill up largest first and use the pattern until a size runs out.

    Each pattern lacks the sizes that ran out before it, so together they are a basis.
    """
    left, columns = wanted.copy(), np.zeros((len(sizes), len(sizes)))
    for step in range(len(sizes)):
        space = room
        for i in np.flatnonzero(left)[::-1]:
            columns[i, step] = space // sizes[i]
            space -= columns[i, step] * sizes[i]
            if not space:
                break
        used = np.flatnonzero(columns[:, step])
        times = left[used] / columns[used, step]
        left = np.maximum(left - columns[:, step] * times.min(), 0)
        left[used[times.argmin()]] = 0
    return columns


def fill_patterns(sizes: np.ndarray, demand: np.ndarray, room: int, steps: int = 5000) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that ``demand`` pieces of each size find a place.

    ``sizes`` ascend. Revised simplex from the largest-first plan: each step adds the pattern with
    the best worth at current prices. Counts are rounded down and the few pieces left over are
    packed largest first, so stopping early costs padding, never pieces.
    """
    m = len(sizes)
    wanted = demand + np.random.default_rng(0).uniform(1e-6, 2e-6, m)  # breaks ties, which could make the steps cycle
    basis, cost = largest_first(wanted, sizes, room), np.ones(m)
    inverse = inverted(basis)
    uses = inverse @ wanted
    for _ in range(steps):
        prices = (cost[:, None] * inverse).sum(0)
        worth, column = best_pattern(np.maximum(prices, 0), sizes, room)
        price = 1.0
        if prices.min() < -1e-9:  # making too many of a size pays: let it run over
            column, price = -np.eye(m)[int(prices.argmin())], 0.0
        elif worth <= 1 + SLACK:  # no pattern improves the plan, and none can be better by more than this
            break
        direction = (inverse * column).sum(1)
        ratios = np.where(direction > 1e-9, uses / np.where(direction > 1e-9, direction, 1), np.inf)
        out = int(ratios.argmin())
        if not np.isfinite(ratios[out]):
            break
        basis[:, out], cost[out] = column, price
        row = inverse[out] / direction[out]
        inverse -= direction[:, None] * row
        inverse[out] = row
        uses = np.maximum(uses - direction * ratios[out], 0)
        uses[out] = ratios[out]
    uses = np.floor(uses + 1e-3).astype(int)
    plan = [(basis[:, i].astype(int), int(uses[i])) for i in range(m) if cost[i] and uses[i]]
    left = demand - sum((p * n for p, n in plan), np.zeros(m, int))
    while (left > 0).any():
        mix, space = np.zeros(m, int), room
        for i in range(m - 1, -1, -1):
            mix[i] = min(max(left[i], 0), space // sizes[i])
            space -= mix[i] * sizes[i]
        times = int(min(left[i] // mix[i] for i in range(m) if mix[i]))
        plan.append((mix, times))
        left = left - mix * times
    return plan


def place_table(counts: dict[int, int], room: int) -> list[tuple[int, int, int, int, int]]:
    """(class, first rank, one past the last, pieces per sequence, first sequence)."""
    if not counts:
        return []
    sizes = np.array(sorted(counts))
    next_rank, sequence, rows = dict.fromkeys(counts, 0), 0, []
    for mix, times in fill_patterns(sizes, np.array([counts[s] for s in sizes]), room):
        for size, each in zip(sizes.tolist(), mix.tolist()):
            if each:
                first = next_rank[size]
                next_rank[size] = first + each * times
                rows.append((size, first, next_rank[size], each, sequence))
        sequence += times
    return rows


def pack_documents(docs: DataFrame, key: str, text: str, tokenizer_json: str, keep_ids: bool = False) -> DataFrame:
    """Place every token of every document in exactly one sequence of at most SEQUENCE tokens.

    Returns per piece: key, start, length, ids_crc32, doc_tokens, sequence_id, offset and, if
    asked, its ids as little-endian 32-bit numbers. Sequence ids are unique, with gaps. A null or empty text is its end id alone; an
    empty table gives no pieces; repeated rows are packed each.
    """
    size = F.ceil(F.col("length") / CLASS).cast("int")
    cut = cut_pieces(docs, key, text, tokenizer_json, keep_ids).withColumn("row", F.monotonically_increasing_id())
    every = stored(cut, "pieces").withColumn("class", size)
    alone = F.col("class") == SEQUENCE // CLASS  # nothing else fits beside these
    pieces = every.where(~alone).drop("row")
    # Ranks within a class come from small buckets plus the buckets' offsets, so a length that a
    # third of the pieces share is still ranked by many tasks.
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("key", "start"), F.lit(RANK_BUCKETS)).cast("int"))
    sizes = pieces.groupBy("class", "bucket").agg(F.count("*").alias("n"))
    tally = sorted(sizes.collect())  # at most SEQUENCE / CLASS * RANK_BUCKETS rows
    counts: dict[int, int] = {}
    before = []
    for row in tally:
        before.append((row["class"], row["bucket"], counts.get(row["class"], 0)))
        counts[row["class"]] = counts.get(row["class"], 0) + row["n"]
    spark = docs.sparkSession
    before = spark.createDataFrame(before, "class int, bucket int, before bigint")
    table = place_table(counts, SEQUENCE // CLASS)
    shared = max((first + -(-(end - start) // each) for _, start, end, each, first in table), default=0)
    places = spark.createDataFrame(table, "class int, first bigint, last bigint, each bigint, sequence bigint")
    order = Window.partitionBy("class", "bucket").orderBy("key", "start", "length", "ids_crc32")
    ranked = pieces.withColumn("nth", F.row_number().over(order)).join(F.broadcast(before), ["class", "bucket"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("nth") - 1).drop("before", "nth", "bucket")
    inside = (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))
    placed = ranked.join(F.broadcast(places.withColumnRenamed("class", "of")), (F.col("class") == F.col("of")) & inside)
    placed = placed.withColumn("sequence_id", F.expr("sequence + (rank - first) div each"))
    row = Window.partitionBy("sequence_id").orderBy(F.desc("class"), "rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumn("offset", F.sum("length").over(row) - F.col("length"))
    columns = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * keep_ids]
    full = every.where(alone).withColumns({"sequence_id": F.col("row") + shared, "offset": F.lit(0).cast("bigint")})
    return placed.select(F.col("key").alias(key), *columns).union(full.select("key", *columns))
