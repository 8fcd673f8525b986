"""Corpus operators with text ids, and the bound on what workers remember of words."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tickerflow.llm import license_scan, near_dedup, packing, quality_model, similarity_join, token_counts
from tickerflow.llm.text import WordMemory

VOCABULARY = [("▁the", -1.0), ("▁", -2.0), ("e", -3.0), ("st", -3.0)]


@pytest.fixture(scope="module")
def families(spark):
    """Made-up families of similar texts: each copy has up to four words of a shared text changed."""
    rng = random.Random(3)
    rows = [(10**6, None), (10**6 + 1, "")]
    for _ in range(8):
        base = [f"word{rng.randrange(300)}" for _ in range(60)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(60)] = f"word{rng.randrange(300)}"
            rows.append((10**6 + len(rows), " ".join(copy)))
    return spark.createDataFrame(rows, "id bigint, text string").repartition(3)


@pytest.mark.parametrize("operator", [near_dedup.group_near_duplicates, similarity_join.join_similar])
def test_groups_of_documents_with_text_ids(families, operator):
    named = families.withColumn("id", F.concat(F.lit("doc-"), "id"))
    want = {(f"doc-{r['id']}", f"doc-{r['component_id']}", r["n_shingles"]) for r in operator(families, "id", "text").collect()}
    assert {(r["id"], r["component_id"], r["n_shingles"]) for r in operator(named, "id", "text").collect()} == want
    assert 10 < len({group for _, group, _ in want}) < len(want)


def test_text_ids_pass_through(docs):
    tokenizer = (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text()
    named = docs.withColumn("doc_id", F.concat(F.lit("doc-"), "doc_id"))
    for apply, columns in (
        (lambda d: token_counts.count_tokens(d, "doc_id", "text", VOCABULARY), ["n_tokens"]),
        (lambda d: packing.pack_documents(d, "doc_id", "text", tokenizer), ["start", "length", "ids_crc32"]),
        (lambda d: license_scan.scan_licenses(d, "doc_id", "text"), ["n_words", "score"]),
        (lambda d: quality_model.score_quality(d, "doc_id", "text"), ["score"]),
    ):
        want = sorted((f"doc-{r[0]}", *r[1:]) for r in apply(docs).select("doc_id", *columns).collect())
        got = sorted(tuple(r) for r in apply(named).select("doc_id", *columns).collect())
        assert [r[:-1] for r in got] == [r[:-1] for r in want]
        assert [r[-1] for r in got] == pytest.approx([r[-1] for r in want])


def test_workers_remember_few_and_short_words():
    class Sizes(WordMemory):
        most = 3
        value_of = staticmethod(len)

    sizes = Sizes()
    assert [sizes[w] for w in ("a" * 1000, "b", "cc", "ddd", "eeee", "b")] == [1000, 1, 2, 3, 4, 1]
    assert sorted(sizes) == ["b", "cc", "ddd"]


def test_empty_tables_have_no_counts_and_no_licences(no_docs):
    assert token_counts.count_tokens(no_docs, "doc_id", "text", VOCABULARY).count() == 0
    assert license_scan.scan_licenses(no_docs, "doc_id", "text").count() == 0
