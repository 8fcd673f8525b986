"""Documents linked by the Jaccard similarity of their word n-grams, without missing a link.

Documents only meet if they can be linked at all. Each one's n-grams are hashed into groups. A link allows
few n-grams of difference, so with more groups than that, some group must be the same in both documents:
its contents are the key under which they meet, and ``linking`` compares their full sets. Small groups
would bring strangers together; as many groups are added as small ones are left out, which keeps the
promise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.linking import connect, meetings
from tickerflow.llm.near_dedup import WordHashes, mixed, shingle_sets, shingles
from tickerflow.llm.text import id_type, stored

# Set sizes fall into classes that grow by this ratio; members of one class use the same groups.
CLASS_RATIO = 1.25


def class_limit(c: int) -> int:
    """The largest set size in class ``c``."""
    return int(CLASS_RATIO**c)


def group_plan(c: int, percent: int) -> tuple[int, int]:
    """How many groups sets of class ``c`` have, and how many of the smallest are left out."""
    differing = 2 * class_limit(c) * (100 - percent) // (100 + percent)
    skipped = 1 + differing // 6 if differing else 0
    return differing + 1 + skipped, skipped


def group_keys(elements: np.ndarray, percent: int) -> np.ndarray:
    """The keys under which a set meets all sets that are at least ``percent`` % like it."""
    n, keys = len(elements), []
    c = next(c for c in range(int(np.log(n) / np.log(CLASS_RATIO)), 1 << 30) if n <= class_limit(c))
    # A partner may be larger by so much that it lies in the next class.
    for each in (c, c + 1) if 100 * n > percent * class_limit(c) else (c,):
        groups, skipped = group_plan(each, percent)
        group = (elements >> np.uint64(33)).astype(np.int64) % groups
        counts = np.bincount(group, minlength=groups)
        contents = np.zeros(groups, np.uint64)
        np.add.at(contents, group, mixed(elements))
        used = np.lexsort([np.arange(groups), counts])[skipped:]
        used = used[counts[used] > 0]
        keys.append(mixed(contents[used] + mixed(used.astype(np.uint64) + np.uint64(each << 32))))
    return np.unique(np.concatenate(keys)).view(np.int64)


def _sketched(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc, n, print, keys) of every document; ``print`` identifies its set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, prints, keys = [], [], []
            for value in batch.column(1):
                elements = shingles(value.as_py() or b"", size, hashes)
                sizes.append(len(elements))
                prints.append(int(mixed(elements).sum(dtype=np.uint64)).to_bytes(8, "little") + int(mixed(~elements).sum(dtype=np.uint64)).to_bytes(8, "little"))
                keys.append(group_keys(elements, percent) if len(elements) else None)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n", "print", "keys"])

    return docs.mapInArrow(sketch, f"doc {id_type(docs, 'doc')}, n bigint, print binary, keys array<bigint>")


def join_similar(docs: DataFrame, key: str, text: str, size: int = 5, percent: int = 80) -> DataFrame:
    """Per row: key, n_shingles and component_id, the smallest id reachable by links.

    Documents are linked when their sets of ``size``-word n-grams (A-Z lower-cased) have at least
    ``percent`` % of their union in common; no link is missed. A shorter text is one n-gram. Null texts
    and texts without words have none and stay alone. Repeated rows belong to the same component; an
    empty table gives an empty result.
    """
    texts = docs.select(F.col(key).cast(id_type(docs, key)).alias("doc"), F.col(text).cast("binary").alias("text"))
    sketches = stored(_sketched(texts, size, percent), "sketches")
    filled = sketches.where(F.col("n") > 0)
    classes = filled.groupBy("print").agg(F.min("doc").alias("doc"))
    points = filled.join(classes, ["print", "doc"], "left_semi").dropDuplicates(["doc"])
    keyed = points.select("doc", F.explode("keys").alias("key"))
    members = meetings(keyed)
    sets = stored(shingle_sets(texts.join(members.select("doc").distinct(), "doc", "left_semi"), size).dropDuplicates(["doc"]), "sets")
    united = connect(members, sets, percent)

    # Read from files, so that adaptive execution can split the copies of one text over several tasks.
    groups = stored(classes.join(united, "doc", "left").select("print", F.coalesce("component", "doc").alias("component_id")), "groups")
    out = sketches.select("doc", "n", F.when(F.col("n") > 0, F.col("print")).alias("print")).join(groups, "print", "left")
    return out.select(F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id"))
