"""Linking documents that meet under shared keys, by the similarity of their sets of word n-grams.

Clusters are never expanded into pairs. Each document is first compared with the best connected one under
each of its keys, the hub. Documents that met the same hub and are still apart are then compared box by box:
a box lists, for every n-gram, which of its documents hold it, so that one matrix product gives the exact
overlaps of two boxes. Of those only links between components are kept, one for each two components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tickerflow.llm.text import id_type, stored

# Documents in a box, one bit each, and n-grams in it; a document with more has a box of its own.
BOX = 64
BOX_ELEMENTS = 1_000_000
# N-grams that are multiplied at once. Sums of so many ones are exact in 32-bit floats.
MULTIPLIED_AT_ONCE = 1 << 16


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have at least ``percent`` % in common."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                one, two = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([one, two]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(one) + len(two) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    ids = id_type(sets, "doc")
    joined = pairs.join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "two"), "b")
    return joined.select("a", "b", "one", "two").mapInArrow(compare, f"a {ids}, b {ids}")


def components(edges: DataFrame) -> DataFrame:
    """(doc, component): the smallest document reachable from each one that has a link.

    Union-find over tables: every round hooks each document to the smallest label next to it and
    then replaces labels by their own labels, which halves the paths. Labels only ever shrink, so
    an unchanged sum means that all have settled. Text labels are summed by their hashes.
    """
    both = edges.select("a", "b").union(edges.select("b", "a"))
    labels = both.groupBy(F.col("a").alias("doc")).agg(F.min("b").alias("near")).select("doc", F.least("doc", "near").alias("component"))
    total = None
    weight = F.xxhash64("component") if id_type(labels, "component") == "string" else F.col("component")
    while True:
        seen = Observation()
        labels = stored(labels.observe(seen, F.sum(weight.cast("decimal(38,0)")).alias("sum")), "labels")
        if seen.get["sum"] == total:
            return labels
        total = seen.get["sum"]
        near = both.join(labels.toDF("b", "near"), "b").groupBy(F.col("a").alias("doc")).agg(F.min("near").alias("near"))
        hooked = labels.join(near, "doc").select("doc", F.least("component", "near").alias("component"))
        above = labels.toDF("component", "above")
        labels = hooked.join(above, "component", "left").select("doc", F.least("component", "above").alias("component"))


def _overlap_needed(n, m, percent: int):
    """The least number of common elements with which sets of ``n`` and ``m`` elements are linked."""
    return -(-percent * (n + m) // (100 + percent))


def _boxes(placed: DataFrame) -> DataFrame:
    """Consecutive documents of a hub in boxes, with their n-grams and a bit mask of the holders of each."""

    def box(hub, rows: list[tuple]) -> dict:
        docs, components, sets = zip(*rows)
        sizes = [len(s) for s in sets]
        every, bit = np.concatenate(sets), np.repeat(np.uint64(1) << np.arange(len(sets), dtype=np.uint64), sizes)
        order = np.argsort(every, kind="stable")
        elements, starts = np.unique(every[order], return_index=True)
        return {
            "hub": hub, "box": docs[0], "components": components, "sizes": sizes, "elements": elements.tobytes(),
            "holders": np.bitwise_or.reduceat(bit[order], starts).tobytes(), "only": components[0] if len(set(components)) == 1 else None,
        }

    ids = id_type(placed, "doc")
    one = pa.string() if ids == "string" else pa.int64()
    schema = pa.schema({"hub": one, "box": one, "components": pa.list_(one), "sizes": pa.list_(pa.int64()), "elements": pa.binary(), "holders": pa.binary(), "only": one})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, rows, held = None, [], 0
        for batch in batches:
            for at, component, doc, packed in zip(*[c.to_pylist() for c in batch.columns]):
                elements = np.frombuffer(packed, np.uint64)
                if rows and (at != hub or len(rows) == BOX or held + len(elements) > BOX_ELEMENTS):
                    yield pa.RecordBatch.from_pylist([box(hub, rows)], schema)
                    rows, held = [], 0
                hub = at
                rows.append((doc, component, elements))
                held += len(elements)
        if rows:
            yield pa.RecordBatch.from_pylist([box(hub, rows)], schema)

    laid_out = placed.select("hub", "component", "doc", "set").repartitionByRange("hub", "component", "doc")
    return laid_out.sortWithinPartitions("hub", "component", "doc").mapInArrow(
        pack, f"hub {ids}, box {ids}, components array<{ids}>, sizes array<bigint>, elements binary, holders binary, only {ids}",
    )


def _overlaps(x_elements: np.ndarray, x_holders: np.ndarray, y_elements: np.ndarray, y_holders: np.ndarray) -> np.ndarray:
    """How many elements each document of one box has in common with each of another."""
    at = np.minimum(np.searchsorted(x_elements, y_elements), len(x_elements) - 1)
    shared = x_elements[at] == y_elements
    sides = x_holders[at[shared]], y_holders[shared]
    common = np.zeros((BOX, BOX), np.int64)
    for start in range(0, len(sides[0]), MULTIPLIED_AT_ONCE):
        x, y = (np.unpackbits(s[start : start + MULTIPLIED_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32) for s in sides)
        common += (x.T @ y).astype(np.int64)
    return common


def _links_between(boxes: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of components that a link between two documents of one hub joins."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for x_parts, x_sizes, x_elements, x_holders, y_parts, y_sizes, y_elements, y_holders in zip(*batch.columns):
                x, y = x_parts.as_py(), y_parts.as_py()
                common = _overlaps(*(np.frombuffer(v.as_buffer(), np.uint64) for v in (x_elements, x_holders, y_elements, y_holders)))[: len(x), : len(y)]
                together = np.array(x_sizes.as_py())[:, None] + np.array(y_sizes.as_py())
                for i, j in np.argwhere(100 * common >= percent * (together - common)).tolist():
                    if x[i] != y[j]:
                        found.add((min(x[i], y[j]), max(x[i], y[j])))
            yield pa.RecordBatch.from_arrays([pa.array([pair[side] for pair in found], one) for side in (0, 1)], ["a", "b"])

    ids = id_type(boxes, "box")
    one = pa.string() if ids == "string" else pa.int64()
    x, y = boxes.alias("x"), boxes.alias("y")
    open_boxes = F.col("x.only").isNull() | F.col("y.only").isNull() | (F.col("x.only") != F.col("y.only"))
    # A box meets itself too, for the links inside it.
    meeting = x.join(y, (F.col("x.hub") == F.col("y.hub")) & (F.col("x.box") <= F.col("y.box")) & open_boxes)
    columns = [F.col(f"{side}.{part}").alias(f"{side}_{part}") for side in "xy" for part in ("components", "sizes", "elements", "holders")]
    return meeting.select(*columns).mapInArrow(compare, f"a {ids}, b {ids}").distinct()


def meetings(keyed: DataFrame) -> DataFrame:
    """(key, doc, meeting): the rows of (key, doc) whose key several documents share, and how many do."""
    shared = keyed.groupBy("key").agg(F.count("*").alias("meeting")).where(F.col("meeting") > 1)
    return stored(keyed.join(shared, "key"), "meetings")


def connect(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(doc, component): the smallest document reachable from each one that has a link.

    ``members`` come from ``meetings``; ``sets`` has the full ``set`` of each document. Of documents that share
    a key, every link counts, whether direct or not.
    """
    # The document that meets most others is the hub of all its keys.
    reach = members.groupBy("doc").agg(F.sum("meeting").alias("reach"))
    hubs = members.join(reach, "doc").groupBy("key").agg(F.max_by("doc", F.struct("reach", "doc")).alias("hub"))
    met = stored(members.join(hubs, "key").where(F.col("doc") != F.col("hub")).select("hub", "doc").distinct(), "met")
    links = stored(linked(met.select(F.least("doc", "hub").alias("a"), F.greatest("doc", "hub").alias("b")).distinct(), sets, percent), "links")
    near = components(links)

    # Documents that share a key have met the same hub.
    placed = met.join(near, "doc", "left").select("hub", "doc", F.coalesce("component", "doc").alias("component"))
    apart = placed.groupBy("hub").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(F.col("low") < F.col("high"))
    left = placed.join(apart.select("hub"), "hub").join(sets, "doc")
    more = stored(_links_between(stored(_boxes(left), "boxes"), percent), "links")
    return near if more.isEmpty() else components(links.union(more))
