"""A Merkle manifest of a data set: one digest for the whole, and per row a proof that it belongs.

Rows are leaves, in key order within their group (a source, say). Every node carries the interval of
leaf ranks it covers, so a node's parent is the one whose interval contains it, found by the bucket of
the interval's start on the next level. Each node's siblings are the rest of its parent's interval: the
nodes before it and those after it. Groups end in a digest each, and these form a further tree.

A level has a sixteenth of the nodes of the one below, and every step works on runs of at most 16 nodes,
so a group with most of the rows is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.llm.text import stored

FANOUT = 16
PATH = "array<struct<before:string,after:string>>"


def leaf_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values, each with its length in bytes before it, or '-' if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _ranked(leaves: DataFrame) -> DataFrame:
    """Add ``lo`` and ``hi``, the rank of each leaf in its group from 0, and ``size``, the group's leaves.

    The leaves are cut into ranges; the rank is the place within a range plus the leaves of earlier ranges.
    """
    order = ["tree", "key", "digest"]
    laid_out = stored(leaves.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "leaves")
    counts = laid_out.groupBy("tree", "part").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    starts = counts.select("tree", "part", before.alias("before"), F.sum("n").over(whole).alias("size"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy("key", "digest")) - 1
    ranked = laid_out.withColumn("place", place).join(starts, ["tree", "part"])
    return ranked.withColumn("lo", F.col("before") + F.col("place")).withColumn("hi", F.col("lo")).drop("part", "place", "before")


def _climb(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level, lowest first, and (tree, size, digest) of the top of each tree.

    A run is a parent: it holds its ``members`` in order and covers their intervals.
    """
    nodes, levels, tops = _ranked(leaves), [], []
    while True:
        bucket = F.floor(F.col("lo") / FANOUT ** (len(levels) + 1))
        inner = [c for c in nodes.columns if c not in ("tree", "size")]
        members = F.array_sort(F.collect_list(F.struct("lo", *[c for c in inner if c != "lo"])))
        runs = nodes.groupBy("tree", "size", bucket.alias("bucket")).agg(members.alias("members"))
        joined = F.sha2(F.array_join(F.transform("members", lambda m: m["digest"]), ""), 256)
        # A tree of a single leaf has no node above it.
        digest = F.when(F.col("size") == 1, F.col("members")[0]["digest"]).otherwise(joined)
        runs = stored(runs.select(
            "tree", "size", F.col("members")[0]["lo"].alias("lo"), F.element_at("members", -1)["hi"].alias("hi"), digest.alias("digest"), "members",
        ), "runs")
        levels.append(runs)
        covers_all = F.col("hi") - F.col("lo") + 1 == F.col("size")
        tops.append(runs.where(covers_all).select("tree", "size", "digest"))
        nodes = runs.where(~covers_all).drop("members")
        if nodes.isEmpty():
            return levels, reduce(DataFrame.union, tops)


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every leaf with its ``path``: the digests before and after it on each level, lowest first.

    ``tops`` gives each tree the path above its top and further columns, which its leaves inherit.
    """
    given = [c for c in tops.columns if c not in ("tree", "size", "path")]
    above = None
    for level in range(len(levels), 0, -1):
        starting = tops.where((F.col("size") <= FANOUT**level) & ((F.col("size") > FANOUT ** (level - 1)) | F.lit(level == 1)))
        starting = starting.select("tree", F.lit(0).cast("bigint").alias("lo"), "path", *given)
        above = starting if above is None else above.unionByName(starting)
        runs = levels[level - 1].drop("hi", "digest").join(above, ["tree", "lo"])

        def digests(keep) -> Column:
            return F.array_join(F.transform(F.filter("members", keep), lambda m: m["digest"]), "")

        each = runs.select("*", F.explode("members").alias("node"))
        beside = F.struct(
            digests(lambda m: m["hi"] < F.col("node.lo")).alias("before"), digests(lambda m: m["lo"] > F.col("node.hi")).alias("after"),
        )
        path = F.when(F.col("size") == 1, F.col("path")).otherwise(F.concat(F.array(beside), "path"))
        above = each.select("tree", "node.*", path.alias("path"), *given)
        if level > 1:
            above = above.drop("hi", "digest")
    return above


def build_manifest(docs: DataFrame, key: str, group: str, columns: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Per row: key, ``leaf``, ``subroot`` of its group, ``root`` of all, ``path`` and the ``carry`` columns.

    A leaf is the digest of ``columns``. Rows are in order of their key within a group, equal keys by
    digest; null keys and the null group come first. Repeated rows are leaves of their own. An empty
    table gives an empty manifest. ``carry`` passes on short columns, such as a digest to verify.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    carried = F.struct(F.lit(0).alias("_"), *[F.col(c) for c in carry])
    leaves = stored(docs.select(tree.alias("tree"), F.col(key).alias("key"), leaf_digest([F.col(c) for c in columns]).alias("digest"), carried.alias("carried")), "digests")
    levels, subroots = _climb(leaves)
    top_levels, roots = _climb(subroots.select(F.lit("").alias("tree"), F.struct("tree", "size").alias("key"), "digest"))
    start = roots.select("tree", "size", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    groups = _descend(top_levels, start).select("key.tree", "key.size", "path", F.col("digest").alias("subroot"), "root")
    out = _descend(levels, groups)
    return out.select(F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "path", *[F.col("carried")[c].alias(c) for c in carry])


def proof_digest(path: str = "path") -> Column:
    """One digest of all sibling digests of a path, lowest level first."""
    return F.sha2(F.array_join(F.transform(path, lambda p: F.concat(p["before"], p["after"])), ""), 256)


def folded_root(leaf: str, path: str = "path") -> Column:
    """The root that follows from a leaf digest and its path; it equals the manifest's root if the row is unchanged."""
    return F.aggregate(path, F.col(leaf), lambda digest, p: F.sha2(F.concat(p["before"], digest, p["after"]), 256))
