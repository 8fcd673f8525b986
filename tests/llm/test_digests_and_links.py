"""Fill-in-the-middle texts, the Merkle manifest and the similarity join against brute force on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from tickerflow.llm import fill_in_middle, linking, merkle, near_dedup, queries, sharding, similarity_join

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def middle_by_hand(doc_id, text):
    """(n, form, prefix, middle, output) of one text."""
    text = text or ""
    digest = sha(f"1:{'' if doc_id is None else doc_id}")
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    one, two = sorted([h[0] % (n + 1), h[1] % (n + 1)])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:one], text[one:two], text[two:]
    if h[3] % 100 < 20:
        return n, "spm", one, two - one, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", one, two - one, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_and_return(spark, docs, texts, no_docs, monkeypatch):
    rng = random.Random(3)
    # Made-up texts with every width of code point, stray brackets and whole markers.
    odd = {100 + i: "".join(rng.choice(["a", "é", "中", "🙂", "<", "P", ">", "\n", "<M"]) for _ in range(rng.randint(0, 40))) for i in range(300)}
    odd |= {500: "<P>", 501: "a<S>b", 502: None, 503: "🙂" * 5000}
    rows = spark.createDataFrame(list(odd.items()), "doc_id bigint, text string").repartition(3).union(docs.select("doc_id", "text"))
    for block in (1 << 22, 50):
        monkeypatch.setattr(fill_in_middle, "BLOCK_BYTES", block)
        got = fill_in_middle.restore_texts(fill_in_middle.move_middles(rows, "doc_id", "text")).collect()
        want = {i: middle_by_hand(i, t) for i, t in (odd | texts).items()}
        assert {r["doc_id"]: tuple(r)[1:6] for r in got} == want and len(got) == len(want)
        assert {r["doc_id"]: r["restored"] for r in got} == {i: t or "" for i, t in (odd | texts).items()}
    assert {w[1] for w in want.values()} == {"plain", "psm", "spm"}
    assert fill_in_middle.restore_texts(fill_in_middle.move_middles(no_docs, "doc_id", "text")).count() == 0
    named = spark.createDataFrame([("doc-a", "some text"), (None, "other")], "text string, body string")
    assert {r["text"]: r["output"] for r in fill_in_middle.move_middles(named, "text", "body").collect()} == {k: middle_by_hand(k, t)[4] for k, t in (("doc-a", "some text"), (None, "other"))}


def tree_by_hand(leaves):
    """The top digest and each leaf's siblings, lowest level first, as (before, after)."""
    nodes = [(d, [i]) for i, d in enumerate(leaves)]
    paths = [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for run in runs:
            for j, (_, below) in enumerate(run):
                for i in below:
                    paths[i].append(("".join(d for d, _ in run[:j]), "".join(d for d, _ in run[j + 1 :])))
        nodes = [(sha("".join(d for d, _ in run)), [i for _, b in run for i in b]) for run in runs]
    return nodes[0][0], paths


def leaf_by_hand(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("sizes", [{"b": 1}, {"big": 700, "É": 17, None: 16, "": 1, "a": 40}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_manifest_equals_a_tree_built_by_hand(spark, sizes):
    rng = random.Random(1)
    rows = [(rng.randint(-50, 5000), s, rng.choice([None, "", "text é", "x"]), "key", 0) for s, n in sizes.items() for _ in range(n)]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, text string, lo string, size int").repartition(5)
    want, tops = {}, []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        leaves = sorted((r[0], leaf_by_hand(r[0], r[1], r[2])) for r in rows if r[1] == source)
        tops.append((leaves, *tree_by_hand([d for _, d in leaves])))
    root, above = tree_by_hand([top for _, top, _ in tops])
    want = sorted((i, leaf, top, root, path + up) for (leaves, top, paths), up in zip(tops, above) for (i, leaf), path in zip(leaves, paths))
    got = merkle.build_manifest(table, "doc_id", "source", ("doc_id", "source", "text"), carry=("lo",))
    out = got.select("*", merkle.folded_root("leaf").alias("same"), merkle.folded_root("lo").alias("other"), merkle.proof_digest().alias("proof")).collect()
    assert sorted((r["doc_id"], r["leaf"], r["subroot"], r["root"], [tuple(p) for p in r["path"]]) for r in out) == want
    assert all(r["same"] == root and r["lo"] == "key" and r["proof"] == sha("".join(b + a for b, a in r["path"])) for r in out)
    assert len(rows) == 1 or all(r["other"] != root for r in out)


def test_empty_manifest(no_docs):
    assert merkle.build_manifest(no_docs, "doc_id", "row", ("text",)).count() == 0


def components_by_hand(texts, size, percent):
    sets = {}
    for i, t in texts.items():
        w = (t or "").translate(LOWER).split()
        sets[i] = {tuple(w[j : j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted([top(a), top(b)])
                group[y] = x
    return {i: (len(s), top(i)) for i, s in sets.items()}


def test_similar_documents_equal_all_pairs(spark, docs, texts, no_docs):
    rng = random.Random(9)
    words = [f"word{i}" for i in range(400)]
    made = dict(texts)
    # Made-up families: copies of a text with a few words changed, some too many for a link.
    for family in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([4, 12, 35, 60, 130, 900]))]
        for _ in range(30):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 20)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            made[100 + len(made)] = " ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy)
    table = spark.createDataFrame([(i, t, "key", 0) for i, t in made.items()], "doc_id bigint, text string, key string, n int").repartition(4)
    for size, percent in ((3, 90), (5, 80)):
        got = similarity_join.join_similar(table, "doc_id", "text", size, percent).collect()
        want = components_by_hand(made, size, percent)
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == want and len(got) == len(want)
        assert 20 < len({c for _, c in want.values()}) < len(want) - 50
    assert similarity_join.join_similar(no_docs, "doc_id", "text").count() == 0


def test_copies_that_stay_apart_are_not_paired(spark, monkeypatch):
    rng = random.Random(4)
    words = [f"word{i}" for i in range(3000)]
    base = [rng.choice(words) for _ in range(300)]
    # Made-up copies of one text: half of them with a few too many changed words for a link.
    made = {}
    for i in range(400):
        copy = list(base)
        for at in rng.sample(range(300), rng.randint(0, 3) if i % 2 else rng.randint(20, 24)):
            copy[at] = rng.choice(words)
        made[i] = " ".join(copy)
    compared = []

    def counted(pairs, sets, percent, linked=linking.linked):
        compared.append(pairs.count())
        return linked(pairs, sets, percent)

    monkeypatch.setattr(linking, "linked", counted)
    table = spark.createDataFrame(list(made.items()), "doc_id bigint, text string")
    got = near_dedup.group_near_duplicates(table, "doc_id", "text", size=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == components_by_hand(made, 2, 80)
    assert len({r["component_id"] for r in got}) > 150
    assert sum(compared) < 5 * len(made)


@pytest.mark.parametrize("as_text", [False, True])
def test_links_are_found_apart_from_the_hub(spark, as_text):
    name = str if as_text else int
    # Made-up sets: 1, 2 and 203 are alike, the others like none. 4 meets most and is the hub.
    sets = {i: range(1000 * i, 1000 * i + 9) for i in range(203)} | {1: range(50, 150), 2: range(52, 150), 203: range(52, 151)}
    kind = "string" if as_text else "bigint"
    packed = spark.createDataFrame([(name(i), bytearray(np.array(s, np.uint64).tobytes())) for i, s in sets.items()], f"doc {kind}, set binary")
    keyed = [(7, name(i)) for i in sets] + [(8, name(0)), (8, name(4))]
    members = linking.meetings(spark.createDataFrame(keyed, f"key bigint, doc {kind}"))
    got = {r["doc"]: r["component"] for r in linking.connect(members, packed, 80).collect()}
    assert {i: c for i, c in got.items() if i != c} == {name(2): name(1), name(203): name(1)}


def test_registered_jobs_on_odd_tables(spark, odd_dir):
    texts = {r["doc_id"]: r["text"] for r in queries.documents(spark, odd_dir).collect()}
    got = queries.middle_digests(spark, odd_dir).collect()
    want = {i: middle_by_hand(i, t) for i, t in texts.items()}
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == {i: (*w[:4], sha(w[4]), sha(texts[i] or "")) for i, w in want.items()}
    got = queries.similar_documents(spark, odd_dir).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == components_by_hand(texts, 3, 90)


def licences_by_hand(text):
    """Words, places of the exact phrases and their labels."""
    w = re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", (text or "").translate(LOWER))
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    places = sorted((i, label) for p, label in phrases.items() for i in range(len(w)) if w[i : i + len(p.split())] == p.split())
    starts = [i for i, _ in places]
    return len(w), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def test_license_report_equals_brute_force(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        want = {r["doc_id"]: licences_by_hand(r["text"]) for r in queries.documents(spark, folder).collect()}
        got = queries.license_report(spark, folder).collect()
        assert {r["doc_id"]: tuple(r)[1:6] for r in got} == want
        assert all(set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1 for r in got)
    assert sum(n for _, n, *_ in want.values()) > 0


def test_documents_go_to_the_shard_of_their_slot(spark, odd_dir):
    placed = queries.shard_placement(spark, odd_dir).collect()
    slots = sharding.fill_slots(queries.SHARDS)
    assert all(r["shard"] == slots[r["slot"]] for r in placed)
    assert len(placed) == queries.documents(spark, odd_dir).count()


def test_pipeline_stages_take_effect(spark, odd_dir):
    import corpus_pipeline

    docs = given = queries.documents(spark, odd_dir)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, odd_dir), name)
        assert kept.columns == given.columns and 0 < kept.count() <= docs.count()
        docs = kept
    texts = [r["text"] or "" for r in docs.collect()]
    lines = Counter(key for t in texts for key in {line.strip().translate(LOWER) for line in t.split("\n")} if len(key) >= 40)
    assert max(lines.values()) < 5 and len(texts) == len(set(texts)) < given.count()
    leaks = corpus_pipeline.drop_benchmark_leaks(spark, docs, odd_dir)
    assert leaks.count() == docs.count()
    pieces = corpus_pipeline.pack(spark, docs, odd_dir).collect()
    lengths, tokens = Counter(), {r["doc_id"]: r["doc_tokens"] for r in pieces}
    for r in pieces:
        lengths[r["doc_id"]] += r["length"]
    assert lengths == tokens and set(tokens) == {r["doc_id"] for r in docs.collect()}
