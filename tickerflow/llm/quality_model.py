"""Quality classifier trained without hand labels.

Several simple heuristics vote on every document: good, bad or no opinion. Expectation
maximisation over the counts of vote patterns, taken from all documents, estimates how far each
heuristic can be trusted and, from that, the probability that a document with a given pattern is
good. These probabilities train a linear scorer over hashed word features.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.text import WordMemory, id_type

# Documents whose features train the scorer: those with the smallest hashes of their ids, repeated
# rows counted once.
TRAIN_DOCUMENTS = 3_000
# Words in the windows over which variety is measured; the longer a text, the more its words repeat.
VARIETY_WINDOW = 200
FEATURES = 1 << 16
HEURISTICS = ("word_length", "symbols", "shouting", "repetition", "function_words", "variety")
MARKS = frozenset(b"#*$%&|<>")
FIELD = 40  # bits per count in the sums that ``WordTraits`` packs into one number


class WordTraits(WordMemory):
    """Per word one number that packs its length and whether it is marked, shouted or short.

    Summing the numbers of a text's words gives all four totals in one pass.
    """

    def value_of(self, word: bytes) -> int:
        marked = word[0] in MARKS or word[-1] in MARKS
        shouted = len(word) > 1 and word.isupper()
        return len(word) | marked << FIELD | shouted << 2 * FIELD | (len(word) <= 3 and not marked) << 3 * FIELD


def repeat_share(words: list[bytes]) -> float:
    """How many words only repeat the word before."""
    return sum(map(eq, words, islice(words, 1, None))) / len(words)


def variety(words: list[bytes]) -> float:
    """The share of different words within windows of equal length; the last one may be shorter."""
    return sum(len(set(words[i : i + VARIETY_WINDOW])) for i in range(0, len(words), VARIETY_WINDOW)) / len(words)


def votes(words: list[bytes], traits: WordTraits) -> str:
    """One letter per heuristic: g (good), b (bad) or - (no opinion)."""
    n = len(words)
    if not n:
        return "bbbbbb"
    packed = sum(map(traits.__getitem__, words))
    length, marked, shouted, short = ((packed >> i * FIELD & (1 << FIELD) - 1) / n for i in range(4))
    repeats, varied = repeat_share(words), variety(words)

    def vote(good: bool, bad: bool) -> str:
        return "b" if bad else "g" if good else "-"

    return "".join([
        vote(3 <= length <= 9, length < 2 or length > 15),
        vote(marked < 0.01, marked > 0.1),
        vote(shouted < 0.05, shouted > 0.4),
        vote(repeats < 0.03, n >= 5 and repeats > 0.2),
        vote(0.15 < short < 0.7, n >= 30 and short < 0.08),
        vote(n >= 30 and varied > 0.3, n >= 30 and varied < 0.15),
    ])


def accuracies(patterns: dict[str, int], rounds: int = 100) -> tuple[float, np.ndarray, dict[str, float]]:
    """EM for a two-class model in which heuristics err independently.

    Returns the share of good documents, the chance of each vote (g, b) per heuristic for bad and
    for good documents, and the probability of 'good' per pattern.
    """
    keys = sorted(patterns)
    if not keys:
        return 0.5, np.full((2, len(HEURISTICS), 3), 1 / 3), {}
    seen = np.array([["gb-".index(v) for v in k] for k in keys])
    onehot = np.eye(3)[seen]
    weight = np.array([patterns[k] for k in keys], float)
    good = (1 + (seen == 0).sum(1)) / (2 + (seen == 0).sum(1) + 3 * (seen == 1).sum(1))
    for _ in range(rounds):
        classes = np.stack([1 - good, good])
        prior = np.clip((classes * weight).sum(1) / weight.sum(), 1e-6, 1)
        table = np.einsum("cp,p,phv->chv", classes, weight, onehot) + 0.5
        table[:, :, 2] = 0
        table /= table.sum(2, keepdims=True)
        table[:, :, 2] = 1  # having no opinion says nothing about a document
        logs = np.log(prior)[:, None] + np.einsum("phv,chv->cp", onehot, np.log(table))
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return float(prior[1]), table, dict(zip(keys, good.tolist()))


def word_features(word: bytes) -> tuple[int, int, int]:
    """Hashed features of a word: itself, its last two characters and whether it is shouted."""
    shouted = len(word) > 1 and word.isupper()
    return crc32(word.lower()) % FEATURES, crc32(word[-2:], 1) % FEATURES, crc32(b"%d" % shouted, 2) % FEATURES


def text_features(words: list[bytes]) -> list[int]:
    """Hashed features of a whole text: how often a word repeats the one before, and how
    varied its words are."""
    marks = (b"r%d" % min(4, int(20 * repeat_share(words))), b"v%d" % int(10 * variety(words)))
    return [crc32(x, 3) % FEATURES for x in marks]


def train(features: list[np.ndarray], target: np.ndarray, steps: int = 100) -> tuple[np.ndarray, float]:
    """Logistic regression on documents given as feature ids and weights, by adaptive gradient steps."""
    sizes = np.array([len(f["id"]) for f in features])
    ids, values = np.concatenate([f["id"] for f in features]), np.concatenate([f["x"] for f in features])
    rows = np.repeat(np.arange(len(features)), sizes)
    weights, bias, seen = np.zeros(FEATURES), 0.0, np.full(FEATURES, 1e-6)
    # Good and bad documents weigh the same in total, however rare one kind is.
    good = max(target.mean(), 1e-3)
    balance = target / good + (1 - target) / max(1 - good, 1e-3)
    for _ in range(steps):
        score = np.bincount(rows, weights[ids] * values, len(features)) + bias
        wrong = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - target) * balance
        slope = np.bincount(ids, wrong[rows] * values, FEATURES) / len(features) + 1e-5 * weights
        seen += slope**2
        weights -= 0.3 * slope / np.sqrt(seen)
        bias -= 0.1 * wrong.mean()
    return weights, bias


PAIR = np.dtype([("id", "<u4"), ("x", "<f4")])


def document_features(words: list[bytes]) -> np.ndarray:
    """Feature ids with weights: word features average over the text, text features count 1."""
    counts: Counter = Counter()
    for word, n in Counter(words).items():
        for f in word_features(word):
            counts[f] += n
    out = [(f, n / len(words)) for f, n in counts.items()] + [(f, 1.0) for f in text_features(words)]
    return np.array(out, PAIR)


def score_quality(docs: DataFrame, key: str, text: str, threshold: float = 0.5) -> DataFrame:
    """Per row: key, ``score`` (probability of good quality) and ``kept`` (score >= threshold).

    Votes are counted over all documents; only the scorer is fitted on a bounded sample. Null and
    empty texts have no words and score 0. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ids = id_type(docs, key)
    rows = docs.select(F.col(key).cast(ids).alias("key"), F.col(text).cast("binary").alias("text"))

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        traits, patterns = WordTraits(), Counter()
        for batch in batches:
            patterns.update(votes((value.as_py() or b"").split(), traits) for value in batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array(list(patterns), pa.string()), pa.array(list(patterns.values()), pa.int64())], ["votes", "n"])

    tallies = rows.select("text").mapInArrow(voted, "votes string, n bigint")
    counted = tallies.groupBy("votes").agg(F.sum("n").alias("n")).collect()  # at most 3 ** 6 patterns
    _, _, good = accuracies({r["votes"]: r["n"] for r in counted})

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        traits = WordTraits()
        for batch in batches:
            words = [(t or b"").split() for t in batch.column(0).to_pylist()]
            columns = [pa.array([votes(w, traits) for w in words]), pa.array([document_features(w).tobytes() if w else b"" for w in words], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["votes", "features"])

    versions = rows.withColumn("version", F.xxhash64("text"))
    chosen = versions.select("key", "version").distinct().orderBy(F.xxhash64("key"), "key", "version").limit(TRAIN_DOCUMENTS)
    sample = versions.join(F.broadcast(chosen), ["key", "version"], "left_semi").dropDuplicates(["key", "version"])
    sample = sample.select("text").mapInArrow(featured, "votes string, features binary")
    sample = sorted((r["votes"], bytes(r["features"])) for r in sample.collect() if r["features"])
    weights, bias = np.zeros(FEATURES), 0.0
    if sample:
        weights, bias = train([np.frombuffer(f, PAIR) for _, f in sample], np.array([good[v] for v, _ in sample]))
    shared = spark.sparkContext.broadcast((weights, bias))

    class Worth(WordMemory):
        """Total weight of a word's features."""

        def value_of(self, word: bytes) -> float:
            return float(sum(shared.value[0][f] for f in word_features(word)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worth, (weights, bias) = Worth(), shared.value
        for batch in batches:
            scores = []
            for value in batch.column(1):
                words = (value.as_py() or b"").split()
                if not words:
                    scores.append(0.0)
                    continue
                total = sum(map(worth.__getitem__, words)) / len(words) + bias + sum(weights[f] for f in text_features(words))
                scores.append(float(1 / (1 + np.exp(-np.clip(total, -50, 50)))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["key", "score"])

    out = rows.mapInArrow(scored, f"key {ids}, score double")
    return out.select(F.col("key").alias(key), "score", (F.col("score") >= threshold).alias("kept"))
