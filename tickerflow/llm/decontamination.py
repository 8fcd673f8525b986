"""Search for passages of benchmark items in training documents.

Items and documents are cut into overlapping passages and weighted by TF-IDF, with document
frequencies from the whole corpus. A randomised singular value decomposition, computed by Spark
tasks, gives a latent space of few dimensions in which every passage of every document is
compared with every benchmark passage by cosine. Close ones are checked on their words: the
longest common subsequence with the benchmark passage, and whether the item's answer (its last words)
is there. Every passage of an item counts by itself, so part of a long item is enough. Items of a few
words only are sought as exact phrases.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tickerflow.llm.license_scan import WORD_BYTES

HALF = 16  # passages have two halves of this many words and start at every half
RANK, EXTRA, POWER_STEPS = 128, 16, 2
COSINE = 0.45
# Words in a larger share of the documents say little and get no weight, except the rarest few of
# each benchmark passage, so that every passage can be found.
COMMON, RAREST = 0.03, 5
# Share of a passage's words that must appear in order: alone, or together with the item's answer.
OVERLAP, OVERLAP_WITH_ANSWER = 0.8, 0.6
ANSWER = 5
# Items under MIN_WORDS words are phrases; those under PHRASE_WORDS words occur by chance.
MIN_WORDS, PHRASE_WORDS = 8, 5
ITEMS_AT_ONCE = 5_000


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of letters and digits."""
    return (text or b"").translate(WORD_BYTES).split()


def item_passages(words: list[bytes]) -> list[list[bytes]]:
    return [words[i : i + 2 * HALF] for i in range(0, max(1, len(words) - HALF), HALF)]


def document_frequencies(texts: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, np.ndarray]:
    """Number of documents, and how many hold each word of the vocabulary."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, seen = shared.value, Counter()
        known = set(index)
        for batch in batches:
            for value in batch.column(0):
                seen.update(known.intersection(words_of(value.as_py())))
            seen[b""] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([index.get(w, -1) for w in seen], pa.int64()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    found = texts.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()
    frequency, total = np.zeros(len(vocabulary)), 0
    for word, n in found:
        if word < 0:
            total = n
        else:
            frequency[word] = n
    return total, frequency


def orthonormal(columns: np.ndarray) -> np.ndarray:
    """Gram-Schmidt, twice for accuracy; columns that depend on others become zero."""
    out = columns.astype(float)
    for _ in range(2):
        for i in range(out.shape[1]):
            before = out[:, :i]
            out[:, i] -= (before * (before * out[:, i : i + 1]).sum(0)).sum(1)
            size = np.sqrt((out[:, i] ** 2).sum())
            out[:, i] = out[:, i] / size if size > 1e-9 else 0
    return out


def latent_basis(passages: DataFrame, weights: np.ndarray) -> np.ndarray:
    """An orthonormal basis of the leading right singular vectors of the passages' TF-IDF matrix.

    ``passages`` has ``words``, vocabulary positions with repeats. Each step multiplies the matrix
    and its transpose with a thin random block: every task works on its rows and returns one
    vector per word, so the size of the result is bounded by the vocabulary of the block of items.
    """
    context = passages.sparkSession.sparkContext
    width = min(RANK + EXTRA, len(weights))
    block = orthonormal(np.random.default_rng(0).standard_normal((len(weights), width)))
    for _ in range(POWER_STEPS):
        shared = context.broadcast((block * weights[:, None]).astype("f4"))

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for words in batch.column(0).to_pylist():
                    projected = shared.value[words].sum(0)
                    for word in words:
                        sums[word] = sums[word] + projected if word in sums else projected
            values = pa.array([v.tobytes() for v in sums.values()], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), values], ["word", "value"])

        block = np.zeros_like(block)
        for word, value in passages.mapInArrow(multiply, "word bigint, value binary").collect():
            block[word] += np.frombuffer(value, "f4")
        block = orthonormal(block * weights[:, None])
    return block[:, :RANK]


def common_subsequence(masks: dict[bytes, int], size: int, words: Sequence[bytes]) -> int:
    """Length of the longest common subsequence with an item, given the bits where each word stands in it."""
    full = (1 << size) - 1
    row = full
    for word in words:
        at = masks.get(word)
        if at:
            hit = row & at
            row = (row + hit | row - hit) & full
    return size - row.bit_count()


class Passage:
    """What the word check needs to know of a benchmark passage."""

    def __init__(self, words: list[bytes], answer: list[bytes]):
        self.size, self.masks = len(words), {}
        for i, word in enumerate(words):
            self.masks[word] = self.masks.get(word, 0) | 1 << i
        self.answer = b" " + b" ".join(answer) + b" " if answer else None

    def check(self, words: list[bytes]) -> tuple[float, bool] | None:
        """The share of the passage's words found in order, and whether the answer is there; None if that is too little."""
        overlap = common_subsequence(self.masks, self.size, words) / self.size
        if overlap < OVERLAP_WITH_ANSWER:
            return None
        answered = self.answer is not None and self.answer in b" " + b" ".join(words) + b" "
        return (overlap, answered) if answered or overlap >= OVERLAP else None


class Phrases:
    """Short items, each found by its rarest word."""

    def __init__(self, phrases: list[tuple[int, list[bytes], bytes]], index: dict[bytes, int]):
        self.rarest = np.zeros(len(index) + 1, bool)  # the last entry stands for words outside the index
        self.starting: dict[bytes, list[tuple[int, int, list[bytes]]]] = {}
        for n, phrase, word in phrases:
            self.rarest[index[word]] = True
            self.starting.setdefault(word, []).append((n, phrase.index(word), phrase))

    def find(self, words: list[bytes], ids: np.ndarray) -> set[int]:
        places = np.flatnonzero(self.rarest[ids])
        return {n for i in places for n, at, phrase in self.starting[words[i]] if i >= at and words[i - at : i - at + len(phrase)] == phrase}


def passage_vectors(ids: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Latent vectors of a document's passages: sums over two neighbouring halves."""
    at = np.flatnonzero(ids >= 0)
    halves = np.zeros((len(ids) // HALF + 2, basis.shape[1]), "f4")
    if len(at):
        half = at // HALF
        first = np.flatnonzero(np.diff(half, prepend=-1))
        halves[half[first]] = np.add.reduceat(basis[ids[at]], first)
    return halves[:-1] + halves[1:]


def search_block(texts: DataFrame, items: list[tuple[int, list[bytes]]]) -> DataFrame:
    """(doc, item, overlap, answer_found) for a bounded number of items against all documents."""
    spark = texts.sparkSession
    every = {w: i for i, w in enumerate(sorted({w for _, words in items for w in words}))}
    total, frequency = document_frequencies(texts.select("text"), every)
    passages, phrases = [], []
    for n, (_, words) in enumerate(items):
        if len(words) < MIN_WORDS:
            phrases.append((n, words, min(words, key=lambda w: (frequency[every[w]], w))))
            continue
        parts = item_passages(words)
        passages += [(n, part, words[-ANSWER:] if part is parts[-1] else []) for part in parts]
    telling = {w for w, i in every.items() if frequency[i] <= COMMON * total} | {word for *_, word in phrases}
    for _, passage, _ in passages:
        telling.update(sorted(set(passage), key=lambda w: (frequency[every[w]], w))[:RAREST])
    vocabulary = {w: i for i, w in enumerate(sorted(telling))}
    weights = np.array([np.log((1 + total) / (1 + frequency[every[w]])) + 0.01 for w in vocabulary])
    queries = [(n, [vocabulary[w] for w in passage if w in vocabulary]) for n, passage, _ in passages]
    basis = latent_basis(spark.createDataFrame([(q,) for _, q in queries], "words array<int>").coalesce(8), weights)
    basis = (basis * weights[:, None]).astype("f4")
    vectors = np.array([basis[q].sum(0) for _, q in queries], "f4").reshape(-1, basis.shape[1])
    sizes = np.maximum(np.sqrt((vectors**2).sum(1)), 1e-9)
    names = [item for item, _ in items]
    shared = spark.sparkContext.broadcast((vocabulary, basis, vectors / sizes[:, None], sizes, passages, phrases, names))

    text_ids = [texts.schema["doc"].dataType == StringType(), isinstance(names[0], str)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, basis, directions, sizes, passages, phrases, names = shared.value
        known: dict[int, Passage] = {}
        short = Phrases(phrases, index)
        shortest = COSINE * sizes.min(initial=np.inf)
        for batch in batches:
            found = []
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(value.as_py())
                ids = np.fromiter(map(index.get, words, repeat(-1)), np.int64, len(words))
                best = dict.fromkeys(short.find(words, ids), (1.0, True))
                vectors = passage_vectors(ids, basis)
                near = np.flatnonzero(np.sqrt((vectors**2).sum(1)) >= shortest)
                # A long text is compared in slices, so that the products stay small.
                for slice_start in range(0, len(near), 1024):
                    rows = near[slice_start : slice_start + 1024]
                    # Measured by the item's length alone: a short copy fills only part of its passage, and the
                    # words around it lengthen the passage's vector.
                    for r, c in zip(*np.nonzero(vectors[rows] @ directions.T >= COSINE * sizes)):
                        n, part, answer = passages[c]
                        passage = known.get(c) or known.setdefault(c, Passage(part, answer))
                        start = int(rows[r]) * HALF
                        checked = passage.check(words[max(0, start - passage.size) : start + 2 * HALF + passage.size])
                        if checked:
                            best[n] = max(best.get(n, checked), checked)
                found += [(doc, names[n], *x) for n, x in best.items()]
            columns = list(zip(*found)) or [[]] * 4
            kinds = (*[pa.string() if text else pa.int64() for text in text_ids], pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc", "item", "overlap", "answer_found"])

    return texts.mapInArrow(search, found_schema(*text_ids))


def found_schema(text_docs: bool, text_items: bool) -> str:
    doc, item = ("string" if text else "bigint" for text in (text_docs, text_items))
    return f"doc {doc}, item {item}, overlap double, answer_found boolean"


def id_column(df: DataFrame, key: str) -> Column:
    """The key as a 64-bit number if it is a whole number, else as text."""
    return F.col(key).cast("bigint" if isinstance(df.schema[key].dataType, IntegralType) else "string")


def find_benchmark_passages(docs: DataFrame, key: str, text: str, benchmark: DataFrame, item_key: str, item_text: str) -> DataFrame:
    """One row per document and benchmark item found in it: key, item key, overlap, answer_found.

    ``overlap`` is the share of the words of the item's best passage that stand in the document in order. Items
    are taken in blocks of bounded size, each compared with all documents, so a benchmark of any size
    works. Items under PHRASE_WORDS words occur by chance and are left out. Null and empty texts match
    nothing; an empty benchmark or corpus gives an empty result. Ids may be numbers or text; if both
    keys have one name, the item's is prefixed with ``benchmark_``.
    """
    texts = docs.select(id_column(docs, key).alias("doc"), F.col(text).cast("binary").alias("text"))
    items = benchmark.select(id_column(benchmark, item_key), F.col(item_text).cast("binary")).toLocalIterator()
    parts, block = [], []
    for item, value in items:
        words = words_of(value)
        if len(words) >= PHRASE_WORDS and item is not None:
            block.append((item, words))
        if len(block) == ITEMS_AT_ONCE:
            parts.append(search_block(texts, block))
            block = []
    if block:
        parts.append(search_block(texts, block))
    text_ids = [not isinstance(df.schema[name].dataType, IntegralType) for df, name in ((docs, key), (benchmark, item_key))]
    found = docs.sparkSession.createDataFrame([], found_schema(*text_ids))
    for part in parts:
        found = found.union(part)
    return found.withColumnsRenamed({"doc": key, "item": f"benchmark_{item_key}" if item_key == key else item_key})
