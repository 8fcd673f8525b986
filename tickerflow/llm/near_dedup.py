"""Groups of near-duplicate documents by word shingles.

Documents are sketched with SuperMinHash: every shingle spreads one random permutation over the
slots of the signature, and a slot keeps its smallest value. Values grow from step to step, so the
work on a text ends as soon as no slot can improve. Signatures are cut into bands; documents that
agree on a band are candidates, and the full shingle sets decide.

Large groups of copies are never expanded into pairs: equal shingle sets collapse into one representative,
and ``linking`` compares the documents that share a band with few others each.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.linking import connect, meetings
from tickerflow.llm.text import WordMemory, id_type, stored

# 32 bands of 5 slots: two documents with a similarity of 0.8 miss each other with probability
# (1 - 0.8 ** 5) ** 32, three in a million.
BANDS, ROWS = 32, 5
SLOTS = BANDS * ROWS
# Shingles of a text that are sketched at once; each takes SLOTS bytes.
SKETCHED_AT_ONCE = 50_000
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
BAND_FACTORS = np.arange(1, ROWS + 1, dtype=np.uint64) * GOLDEN | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(WordMemory):
    def value_of(self, word: bytes) -> int:
        return int.from_bytes(blake2b(word, digest_size=8).digest(), "little")


def shingles(text: bytes, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of ``size`` words, A-Z lower-cased.

    A shorter text is one shingle; a text without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    out = each[: len(each) - size + 1]
    for i in range(1, size):
        out = mixed(out * GOLDEN + each[i : len(each) - size + 1 + i])
    return np.unique(out)


def signature(elements: np.ndarray) -> np.ndarray:
    """The SuperMinHash signature of a set of 64-bit hashes."""
    best = np.full(SLOTS, np.inf)
    for start in range(0, len(elements), SKETCHED_AT_ONCE):
        part = elements[start : start + SKETCHED_AT_ONCE]
        rows = np.arange(len(part))
        order = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(part), 1))
        for step in range(SLOTS):
            draw = mixed(part + np.uint64(int(GOLDEN) * (step + 1) % 2**64))
            other = step + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(SLOTS - step) >> np.uint64(32)).astype(np.int64)
            slot = order[rows, other]
            order[rows, other] = order[:, step]
            np.minimum.at(best, slot, step + (draw >> np.uint64(32)) / 2**32)
            if best.max() < step + 1:
                break
    return best


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; equal keys mean equal slots in the same band."""
    slots = mixed(sketch.view(np.uint64)).reshape(BANDS, ROWS)
    return mixed((slots * BAND_FACTORS).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def sketched(docs: DataFrame, size: int) -> DataFrame:
    """(doc, n, print, bands) of every document; ``print`` identifies its shingle set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, prints, bands = [], [], []
            for value in batch.column(1):
                elements = shingles(value.as_py() or b"", size, hashes)
                sizes.append(len(elements))
                prints.append(blake2b(elements.tobytes(), digest_size=16).digest())
                bands.append(band_keys(signature(elements)) if len(elements) else None)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n", "print", "bands"])

    return docs.mapInArrow(sketch, f"doc {id_type(docs, 'doc')}, n bigint, print binary, bands array<bigint>")


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """(doc, set): the full shingle set of each document as packed 64-bit numbers."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingles(value.as_py() or b"", size, hashes).tobytes() for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc", "set"])

    return docs.mapInArrow(collect, f"doc {id_type(docs, 'doc')}, set binary")


def group_near_duplicates(docs: DataFrame, key: str, text: str, size: int = 5, percent: int = 80) -> DataFrame:
    """Per row: key, n_shingles, component_id (smallest id of its group) and kept (the id is that one).

    Documents are linked when their sets of ``size``-word shingles have at least ``percent`` % of
    their union in common. Null texts and texts without words have no shingles and stay alone.
    Repeated rows belong to the same group; an empty table gives an empty result.
    """
    texts = docs.select(F.col(key).cast(id_type(docs, key)).alias("doc"), F.col(text).cast("binary").alias("text"))
    sketches = stored(sketched(texts, size), "sketches")
    filled = sketches.where(F.col("n") > 0)
    # Equal sets: one representative each.
    classes = filled.groupBy("print").agg(F.min("doc").alias("doc"))
    leaders = filled.join(classes, ["print", "doc"], "left_semi").dropDuplicates(["doc"])
    members = meetings(leaders.select("doc", F.explode("bands").alias("key")))
    sets = stored(shingle_sets(texts.join(members.select("doc").distinct(), "doc", "left_semi"), size).dropDuplicates(["doc"]), "sets")
    united = connect(members, sets, percent)

    # Read from files, so that adaptive execution can split the copies of one text over several tasks.
    groups = stored(classes.join(united, "doc", "left").select("print", F.coalesce("component", "doc").alias("component")), "groups")
    out = sketches.select("doc", "n", F.when(F.col("n") > 0, F.col("print")).alias("print")).join(groups, "print", "left")
    component = F.coalesce("component", "doc")
    return out.select(F.col("doc").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(F.col("doc") == component, F.lit(True)).alias("kept"))
