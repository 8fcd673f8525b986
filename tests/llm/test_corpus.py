"""Corpus operators against brute force, public tokenizers and exact round trips on made-up rows."""

from __future__ import annotations

import os
import re
import string
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from tickerflow.llm import (
    decontamination, license_scan, line_dedup, near_dedup, packing, quality_model, quality_rules, sharding, token_counts, url_filter,
)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
BLANKS = " \t\n\x0b\x0c\r"


def tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_lines_shared_by_many_documents_stay_only_in_the_last(docs, texts, no_docs):
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[line.strip(BLANKS).translate(LOWER)].add(i)
    want = {}
    for i, t in texts.items():
        lines = (t or "").split("\n")
        keys = [line.strip(BLANKS).translate(LOWER) for line in lines]
        kept = [line for line, k in zip(lines, keys) if len(k) < 40 or len(holders[k]) < 5 or max(holders[k]) == i]
        want[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    got = {r["row"]["doc_id"]: (r["kept_text"], r["n_lines"], r["n_dropped"]) for r in line_dedup.drop_repeated_lines(docs, "doc_id", "text").collect()}
    assert got == want and sum(n for _, _, n in want.values()) == 6
    assert line_dedup.drop_repeated_lines(no_docs, "doc_id", "text").count() == 0


def test_quality_counts_equal_brute_force(docs, texts, no_docs):
    judged = quality_rules.judge_quality(docs, "text").collect()
    for r in judged:
        text = texts[r["row"]["doc_id"]] or ""
        w, lines = words(text), [x for x in text.split("\n") if words(x)]
        windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        seen = Counter(windows)
        repeated = {j for i, x in enumerate(windows) if seen[x] > 1 for j in range(i, i + 5)}
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
    assert len(judged) == len(texts) and quality_rules.judge_quality(no_docs, "text").where("kept").count() == 0


def test_repeated_lines_count_by_their_share_of_the_text(spark):
    body = " ".join(f"the river{i} of stone{i}" for i in range(30))
    long_line = " ".join(f"the window{i}" for i in range(6))
    rows = [(1, f"Read more\n{body}\nRead more"), (2, "\n".join([long_line] * 2 + [body[:40]]))]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    ratio = quality_rules.measures()["repeated_lines"]
    got = {r["doc_id"]: r for r in quality_rules.judge_quality(table, "text").select("row.doc_id", "kept", (ratio > 0.3).alias("much")).collect()}
    assert got[1]["kept"] and not got[1]["much"] and got[2]["much"] and not got[2]["kept"]


def test_stop_words_are_asked_of_listed_languages_only(spark):
    text = " ".join(f"rzeka{i} płynie{i}" for i in range(30))
    table = spark.createDataFrame([(1, text, "pl"), (2, text, "en"), (3, text, None)], "doc_id bigint, text string, lang string")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge_quality(table, "text", lang="lang").select("row.doc_id", "kept").collect()}
    assert kept == {1: True, 2: False, 3: True}
    assert quality_rules.judge_quality(table, "text").where("kept").count() == 0


def test_near_duplicate_groups_equal_all_pairs(docs, texts, no_docs):
    sets = {}
    for i, t in texts.items():
        w = words((t or "").translate(LOWER))
        sets[i] = set(zip(w, w[1:])) if len(w) > 1 else set(w)
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = near_dedup.group_near_duplicates(docs, "doc_id", "text", size=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert group[24] == group[25] == 1
    assert near_dedup.group_near_duplicates(no_docs, "doc_id", "text").count() == 0


def test_one_document_without_words_stays(spark):
    import corpus_pipeline

    rows = [(1, "one text of its own"), (2, ""), (3, None), (4, " \n"), (5, ""), (6, "another text with other words")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, table, "").collect()} == {1, 2, 6}
    assert corpus_pipeline.drop_near_duplicates(spark, table.where("doc_id in (1, 6)"), "").count() == 2


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    for size in (3, 40, 3000):
        pool = rng.integers(0, 2**63, 2 * size).astype(np.uint64)
        a, b = near_dedup.signature(np.sort(pool[: size + size // 2])), near_dedup.signature(np.sort(pool[size // 2 :]))
        true = len(set(pool[: size + size // 2].tolist()) & set(pool[size // 2 :].tolist())) / len(pool)
        assert abs((a == b).mean() - true) < 0.15 and np.isfinite(a).all()


def test_every_token_lies_in_exactly_one_sequence(docs, texts, no_docs):
    from tokenizers import Tokenizer

    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(str(path))
    rows = packing.pack_documents(docs, "doc_id", "text", path.read_text(), keep_ids=True).collect()
    found, sequences = defaultdict(dict), defaultdict(dict)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4")
        assert r["ids_crc32"] == zlib.crc32(r["ids"]) and len(ids) == r["length"]
        found[r["doc_id"]][r["start"]] = ids.tolist()
        sequences[r["sequence_id"]][r["offset"]] = r["length"]
    for i, t in texts.items():
        assert [x for _, p in sorted(found[i].items()) for x in p] == tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces.items()):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE
    assert packing.pack_documents(no_docs, "doc_id", "text", path.read_text()).count() == 0


def test_patterns_cover_demand_with_little_waste():
    rng = np.random.default_rng(1)
    for pieces in (1, 7, 500):
        sizes, demand = np.unique(rng.integers(90, 160, pieces), return_counts=True)
        plan = packing.fill_patterns(sizes, demand, 256)
        assert (sum(p * n for p, n in plan) >= demand).all() and all((p * sizes).sum() <= 256 for p, _ in plan)
        # Sizes from 129 up cannot share a sequence, so their number is a floor.
        assert sum(n for _, n in plan) <= max((sizes * demand).sum() / 256, demand[sizes > 128].sum()) * 1.2 + 2


def test_new_patterns_beat_filling_up_largest_first():
    sizes, demand, room = np.array([66, 90, 100]), np.array([600, 600, 600]), 256
    # Largest first puts two of 100 together, where nothing else fits; one of each size fills a sequence.
    greedy = packing.largest_first(demand.astype(float), sizes, room)
    assert np.linalg.solve(greedy, demand).sum() > 699
    assert sum(n for _, n in packing.fill_patterns(sizes, demand, room)) <= 601


def test_token_counts_equal_a_unigram_tokenizer(docs, texts):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = token_counts.ranked_vocabulary(tokenizer_path("piece_bpe_32k.model").read_bytes())
    low = min(s for _, s in vocabulary)
    full = [("<unk>", low), *((f"<0x{b:02X}>", low) for b in range(256)), *vocabulary]
    tokenizer = Tokenizer(models.Unigram(full, unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always")
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, "doc_id", "text", vocabulary).collect()}
    assert got == {i: len(tokenizer.encode(t or "").ids) for i, t in texts.items()}


def test_tied_scores_go_to_the_longer_last_piece():
    counts = token_counts.WordCounts([("▁a", -1.0), ("b", -1.0), ("c", -1.0), ("bc", -2.0)])
    assert counts["abc"] == 2 and counts["a☃"] == 4


def test_license_notices_with_typing_errors(spark, no_docs):
    # Made-up notices, two of them with typing errors.
    rows = [(1, "Released under the MIT License."), (2, "Text. Relaesed under the MIT Licence!"), (3, None), (4, "nothing here"),
            (5, "Licensed under the GNU Genral Public License, version 3"), (6, "cc by nc cc by nc")]
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string"), "doc_id", "text").collect()}
    labels = {i: ({s["label"] for s in r["phrases"]}, {s["label"] for s in r["notices"]}) for i, r in found.items()}
    assert labels == {1: ({"mit"}, {"mit"}), 2: (set(), {"mit"}), 3: (set(), set()), 4: (set(), set()), 5: (set(), {"gpl-3"}), 6: ({"cc-by-nc"}, set())}
    assert found[2]["notices"][0]["first_word"] == 1 and 0.8 < found[2]["score"] < 1 and found[1]["score"] == 1
    assert [s["first_word"] for s in found[6]["phrases"]] == [0, 3] and found[3]["n_words"] == 0
    assert license_scan.scan_licenses(no_docs, "doc_id", "text").count() == 0


def test_license_versions_are_told_apart_despite_typing_errors(spark):
    # Made-up notices, some with typing errors.
    gpl, apache = "Licensed under the GNU General Public License version", "Licensed under the Apache License, Version"
    typo, slip = gpl.replace("General", "Genral"), apache.replace("Apache", "Apahce")
    rows = {f"{gpl} 2": {"gpl-2"}, f"{gpl} 3": {"gpl-3"}, f"{typo} 2.": {"gpl-2"}, f"{typo} 3.0 applies": {"gpl-3"}, f"{gpl} 13": set(),
            f"{apache} 2.0": {"apache-2"}, f"{slip} 2.0 (the": {"apache-2"}, f"{slip} 2": {"apache-2"}, f"{apache} 1.1": set(), f"{apache} 1.2": set()}
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    found = license_scan.scan_licenses(table, "doc_id", "text").collect()
    assert {list(rows)[r["doc_id"]]: {s["label"] for s in r["notices"]} for r in found} == rows


def test_benchmark_passages_are_found_verbatim_and_reworded(spark, texts, no_docs):
    item = "Which quiet harbour did the seventh lantern keeper describe when winter storms delayed every merchant vessel from Lisbon"
    other = "Seven grey herons watched an old ferry cross the narrow strait before sunrise on market day near Dover castle"
    reworded = item.replace("quiet", "calm").replace("describe", "mention")
    rows = [(i, t) for i, t in texts.items()] + [(100, f"{texts[2]} {item.upper()} {texts[3]}"), (101, f"{texts[4]}\n{reworded}. {texts[5]}")]
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "the of")], "item_id bigint, text string")
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = decontamination.find_benchmark_passages(table, "doc_id", "text", benchmark, "item_id", "text").collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(100, 1), (101, 1)}
    assert decontamination.find_benchmark_passages(no_docs, "doc_id", "text", benchmark, "item_id", "text").count() == 0


def test_whole_passages_are_found_among_thousands_of_items(spark):
    rng = np.random.default_rng(2)
    vocabulary = np.array([f"w{i}" for i in range(4000)])
    share = 1 / np.arange(20, 4020)
    made_up = vocabulary[rng.choice(4000, (1000, 120), p=share / share.sum())]
    items = []
    for n in range(4000):
        start, size = rng.integers(0, 104), rng.integers(10, 17)
        items.append((n, " ".join(made_up[n % 1000, start : start + size])))
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(made_up)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.find_benchmark_passages(table, "doc_id", "text", benchmark, "item_id", "text").collect()
    assert {(n % 1000, n) for n, _ in items} <= {(r["doc_id"], r["item_id"]) for r in found}


def test_parts_of_long_items_and_short_items_are_found(spark, texts):
    rng = np.random.default_rng(4)
    long_item = " ".join(f"term{n}" for n in rng.integers(0, 900, 100))  # made-up words
    short = "copper kettles sing above the winter stove"
    part = " ".join(long_item.split()[23:73])
    rows = [(f"doc-{i}", t) for i, t in texts.items()] + [("part", f"{texts[2]} {part} {texts[3]}"), ("phrase", f"{texts[4]} {short.title()}, {texts[5]}")]
    rows += [("near", texts[6] + " copper kettles sing above the stove"), ("less", f"{texts[7]} {' '.join(long_item.split()[:12])}")]
    table = spark.createDataFrame(rows, "id string, text string")
    benchmark = spark.createDataFrame([("long", long_item), ("short", short), (None, long_item)], "id string, text string")
    found = decontamination.find_benchmark_passages(table, "id", "text", benchmark, "id", "text")
    assert {(r["id"], r["benchmark_id"]) for r in found.collect()} == {("part", "long"), ("phrase", "short")}
    only = decontamination.find_benchmark_passages(table, "id", "text", benchmark.where("id = 'short'"), "id", "text")
    assert [r["id"] for r in only.collect()] == ["phrase"]


def test_reworded_copies_of_given_items_are_recalled(spark, mid_dir):
    """Every benchmark item with each ninth word replaced, inside other text."""
    rng = np.random.default_rng(7)
    items = spark.read.parquet(f"{mid_dir}/benchmark.parquet").where("text IS NOT NULL").collect()
    other = [f"filler{n}" for n in range(3000)]
    rows, wanted = [], set()
    for turn in range(3):
        for r in items:
            w = r["text"].split()
            for i in range(int(rng.integers(0, 9)), len(w), 9):
                w[i] = str(rng.choice(other))
            rows.append((len(rows), " ".join([*rng.choice(other, 40), *w, *rng.choice(other, 40)])))
            wanted.add((len(rows) - 1, r["item_id"]))
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(8)
    benchmark = spark.read.parquet(f"{mid_dir}/benchmark.parquet")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_benchmark_passages(table, "doc_id", "text", benchmark, "item_id", "text").collect()}
    assert len(found & wanted) >= 0.9 * len(wanted)


def test_quality_model_agrees_with_held_out_labels(spark, mid_dir):
    scored = quality_model.score_quality(spark.read.parquet(f"{mid_dir}/documents.parquet"), "doc_id", "text")
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").select("doc_id", "quality")
    rows = scored.join(labels, "doc_id").collect()
    assert sum(r["kept"] == bool(r["quality"]) for r in rows) / len(rows) > 0.95


def test_quality_model_on_odd_tables(docs, no_docs):
    scores = {r["doc_id"]: r["score"] for r in quality_model.score_quality(docs, "doc_id", "text").collect()}
    assert scores[20] == scores[21] == scores[22] == 0 and all(0 <= s <= 1 for s in scores.values())
    assert quality_model.score_quality(no_docs, "doc_id", "text").count() == 0


def test_longest_listed_url_prefix_decides(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block")]
    urls = ["http://A.Example.ORG/en/12?x", "https://example.org/es/", "http://badexample.org/es/", "http://example.com/en/1", None, "no host", "http://example.org"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*urls, urls[0]])] + [(0, urls[0])], "page_id bigint, url string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = sorted((r["page_id"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, "page_id", "url", listed).collect())
    one = ("example.org/en/1", "block")
    assert got == [(0, *one), (0, *one), (1, "example.org/es/", "block"), (2, "org/", "allow"), (3, None, "allow"), (4, None, "allow"), (5, None, "allow"), (6, None, "allow"), (7, *one)]


def rule_by_hand(host, path, rules):
    """The longest rule for the host or one of its parents whose path begins the URL's."""
    parts = host.split(".")
    above = {".".join(parts[i:]) for i in range(len(parts))} if host else set()
    fits = [(len(h) + len(p), len(h), v, h + p) for h in above for p, v in rules.get(h, {}).items() if path.startswith(p)]
    return max(fits, default=(0, 0, "allow", None))[:1:-1]


def test_a_long_list_of_urls_equals_brute_force(spark, no_docs):
    rng = np.random.default_rng(6)
    # Made-up hosts; a third of the pages lie on one of them.
    hosts = [f"site{i}.{tld}" for i in range(25_000) for tld in ("org", "com")] + ["busy.net"]
    rules = {h: {f"/{'abc'[i % 3]}": "block", f"/{'abc'[i % 3]}/{i % 7}": "allow"} for i, h in enumerate(hosts)}
    listed = spark.createDataFrame([(h, p, v) for h, r in rules.items() for p, v in r.items()], "host string, path string, verdict string")
    pages = []
    for i in range(3000):
        host = "busy.net" if i % 3 == 0 else f"site{rng.integers(0, 50_000)}.{rng.choice(['org', 'com'])}"
        pages.append((i, rng.choice(["", "www.", "a.b."]) + host, f"/{rng.choice(list('abc'))}/{rng.integers(0, 7)}"))
    table = spark.createDataFrame([(i, f"https://{h.upper()}{p}?q=1") for i, h, p in pages], "page_id bigint, url string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(table, "page_id", "url", listed).collect()}
    assert got == {i: rule_by_hand(h, p, rules) for i, h, p in pages}
    assert 500 < sum(rule is None for rule, _ in got.values()) < 2500
    assert url_filter.judge_urls(table.limit(0), "page_id", "url", listed).count() == 0
    assert url_filter.judge_urls(table, "page_id", "url", listed.limit(0)).where("verdict = 'allow' and rule is null").count() == len(pages)


def test_one_id_on_many_rows_does_not_fill_the_training_sample(spark, monkeypatch):
    seen = []
    fit = quality_model.train
    monkeypatch.setattr(quality_model, "train", lambda features, target: seen.append(len(features)) or fit(features, target))
    rows = spark.range(20_000).selectExpr("1L AS doc_id", "concat('the river of stone runs to the sea and back again ', id % 5000) AS text")
    assert quality_model.score_quality(rows, "doc_id", "text").count() == 20_000
    assert seen == [quality_model.TRAIN_DOCUMENTS]


def test_long_texts_without_variety_get_a_bad_vote():
    vote = quality_model.HEURISTICS.index("variety")
    traits = quality_model.WordTraits()
    dull, varied = [b"w%d" % (i % 9) for i in range(5000)], [b"w%d" % (i * i % 997) for i in range(5000)]
    assert quality_model.votes(dull, traits)[vote] == "b" and quality_model.votes(varied, traits)[vote] == "g"


def test_signature_of_a_long_text_equals_that_of_its_parts(monkeypatch):
    elements = np.sort(np.random.default_rng(8).integers(0, 2**63, 3000).astype(np.uint64))
    whole = near_dedup.signature(elements)
    monkeypatch.setattr(near_dedup, "SKETCHED_AT_ONCE", 700)
    assert (near_dedup.signature(elements) == whole).all()


def test_shards_are_even_and_stable(docs, texts, no_docs):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.fill_slots(names, 1009), sharding.fill_slots(names[:-1], 1009)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != "s9") < 0.1 * 1009
    with pytest.raises(ValueError):
        sharding.fill_slots(names, 1000)
    placed = sharding.place_on_shards(docs, "doc_id", names, 1009)
    assert placed.count() == len(texts) and placed.where("shard is null").count() == 0
    assert sharding.place_on_shards(no_docs, "doc_id", names, 1009).count() == 0
