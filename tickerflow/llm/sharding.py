"""Placement of documents on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table whose size is prime.
Shards take turns claiming their next free slot until the table is full, so every shard owns
the same number of slots, give or take one. A document's key is hashed to a slot; the slot's
owner is its shard. Removing a shard hands its slots to the others and leaves nearly all other
slots where they were, so few documents move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def fill_slots(shards: Sequence[str], size: int = TABLE_SIZE) -> list[str]:
    """The owner of each of ``size`` slots (a prime, larger than the number of shards)."""
    names = sorted(set(shards))
    if not names or len(names) > size:
        raise ValueError("between 1 shard and one per slot")
    if size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be prime, or a shard could miss free slots")
    place, step = [], []
    for name in names:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        place.append(int.from_bytes(digest[:8], "little") % size)
        step.append(int.from_bytes(digest[8:], "little") % (size - 1) + 1)
    owner: list[str | None] = [None] * size
    free = size
    while True:
        for i, name in enumerate(names):
            while owner[place[i]] is not None:
                place[i] = (place[i] + step[i]) % size
            owner[place[i]] = name
            free -= 1
            if not free:
                return owner


def place_on_shards(df: DataFrame, key: str, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """One row per input row: the key, its ``slot`` and its ``shard``.

    The lookup table has ``size`` rows however large the input is, so it is broadcast and no
    row is shuffled: a key that holds a third of the rows slows no task. Equal keys share a
    shard, null keys share one too, and an empty table gives an empty result.
    """
    table = df.sparkSession.createDataFrame(list(enumerate(fill_slots(shards, size))), "slot int, shard string")
    placed = df.select(F.col(key), F.pmod(F.xxhash64(key), F.lit(size)).cast("int").alias("slot"))
    return placed.join(F.broadcast(table), "slot").select(key, "slot", "shard")
