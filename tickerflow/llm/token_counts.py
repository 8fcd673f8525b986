"""Token counts under a unigram vocabulary, without building the tokens.

A unigram tokenizer picks the segmentation of a word with the highest total score. An
Aho-Corasick automaton lists every vocabulary piece that ends at each character; a dynamic
program keeps, per position, the best score so far and the number of pieces behind it. Ties go
to the longer last piece, and a character without a piece of its own counts as its UTF-8 bytes,
as in public tokenizer libraries. Pieces never span a blank, so each distinct word is solved once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.text import WordMemory, id_type

BLANK = "▁"
UNKNOWN_PENALTY = 10.0


def ranked_vocabulary(model: bytes) -> list[tuple[str, float]]:
    """The text pieces of a SentencePiece model with Zipf scores, -log(rank), by vocabulary order.

    Merge-based models store merge ranks rather than probabilities. A piece's rank is a fair
    guide to its frequency, so the n-th piece gets the log of 1/n.
    """
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    plain = [sp.id_to_piece(i) for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_byte(i) or sp.is_unknown(i))]
    longer = [p for p in plain if len(p) > 1]
    letters = [p for p in plain if len(p) == 1]
    return [(p, -math.log(n)) for n, p in enumerate([*longer, *letters], 2)]


class WordCounts(WordMemory):
    """Number of tokens of a word written with its leading blank mark."""

    def __init__(self, vocabulary: Sequence[tuple[str, float]]):
        import ahocorasick

        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def solve(self, word: str) -> int:
        n = len(word)
        best, count = [None] * (n + 1), [0] * (n + 1)
        best[0] = 0.0
        single = [False] * (n + 1)
        done = 0

        def close(upto: int) -> None:
            """Characters without a piece of their own may still be taken one by one."""
            for end in range(done + 1, upto + 1):
                if not single[end]:
                    score = best[end - 1] + self.unknown
                    if best[end] is None or score > best[end]:
                        best[end], count[end] = score, count[end - 1] + len(word[end - 1].encode())

        for last, (size, score) in self.pieces.iter(word):
            end = last + 1
            if end > done + 1:
                close(end - 1)
                done = end - 1
            total = best[end - size] + score
            if best[end] is None or total > best[end]:
                best[end], count[end] = total, count[end - size] + 1
            if size == 1:
                single[end] = True
        close(n)
        return count[n]

    def value_of(self, word: str) -> int:
        return self.solve(BLANK + word)


def count_text(text: str, words: WordCounts) -> int:
    """Tokens of a whole text; a blank before the first word is implied."""
    if not text:
        return 0
    return sum(map(words.__getitem__, text.replace(BLANK, " ").removeprefix(" ").split(" ")))


def count_tokens(docs: DataFrame, key: str, text: str, vocabulary: Sequence[tuple[str, float]]) -> DataFrame:
    """Per row: key and ``n_tokens`` of the whole text, 0 for null or empty texts. An empty table
    gives an empty result.

    Rows are counted where they are read: no shuffle, and repeated rows give equal counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(list(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordCounts(shared.value)
        for batch in batches:
            totals = [count_text(value.as_py() or "", words) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64())], ["key", "n_tokens"])

    ids = id_type(docs, key)
    rows = docs.select(F.col(key).cast(ids), F.col(text))
    return rows.mapInArrow(count, f"key {ids}, n_tokens bigint").withColumnRenamed("key", key)
