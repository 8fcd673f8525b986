"""Search for licence notices in texts, exact phrases and short notices with a few typing errors.

A notice with at most k errors still holds one of its k + 1 parts unchanged (pigeonhole). Those
parts are the seeds: a plain substring search finds them, and only the surroundings of a hit are
given to the ``regex`` library, whose bounded-error matching confirms the notice and its extent.
A version number must stand there exactly, since a single character tells one licence from another.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.text import id_type

# Phrases that decide a licence by themselves when their words stand consecutively.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)

# Short notices, the version that must follow exactly (a final 0 may be missing), their licence and
# the most character errors in the wording that still count as a match.
NOTICES = (
    ("released under the mit license", "", "mit", 3),
    ("licensed under the apache license version ", "2 0", "apache-2", 4),
    ("licensed under the gnu general public license version ", "3", "gpl-3", 4),
    ("licensed under the gnu general public license version ", "2", "gpl-2", 4),
    ("licensed under the mozilla public license", "", "mpl", 3),
    ("redistribution and use in source and binary forms", "", "bsd", 4),
    ("licensed under cc by nc 4 0", "", "cc-by-nc", 1),
    ("licensed under cc by sa 4 0", "", "cc-by-sa", 1),
    ("licensed under cc by 4 0", "", "cc-by", 1),
)

# Lower-cases A-Z and turns every ASCII character but letters and digits into a blank.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

SPANS = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int64())]))
SPANS_DDL = "array<struct<label:string,first_word:bigint,last_word:bigint,errors:bigint>>"


def seeds(notice: bytes, errors: int) -> list[tuple[int, bytes]]:
    """The notice cut into ``errors + 1`` parts, each with its offset."""
    cuts = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])]


def compiled_notices(notices=NOTICES) -> list[tuple]:
    import regex

    out = []
    for text, version, label, errors in notices:
        notice = text.encode()
        pattern = rb"(?e)\b(?:" + regex.escape(notice, literal_spaces=True) + b"){e<=%d}" % errors
        if version:
            # Not the end of a longer number, nor a number after the one that names the version.
            pattern += rb"(?<![0-9])(?<![0-9] )" + version.removesuffix(" 0").encode() + rb"(?: 0\b)?(?![0-9])"
        out.append((label, len(text + version), errors, seeds(notice, errors), regex.compile(pattern)))
    return out


def phrase_places(line: bytes, phrases=PHRASES) -> list[tuple[str, int, int]]:
    """(label, first word, last word) of each place of each phrase. ``line`` has single blanks
    between words and at both ends."""
    found = []
    for phrase, label in phrases:
        wanted, at = b" " + phrase.encode() + b" ", -1
        while (at := line.find(wanted, at + 1)) >= 0:
            first = line.count(b" ", 0, at)
            found.append((label, first, first + phrase.count(" ")))
    return found


def notice_places(line: bytes, notices: list[tuple]) -> list[tuple[str, int, int, int, float]]:
    """(label, first word, last word, errors, similarity) of each notice found within its error bound."""
    found = []
    for label, size, errors, parts, pattern in notices:
        windows = set()
        for offset, part in parts:
            at = -1
            while (at := line.find(part, at + 1)) >= 0:
                windows.add((max(0, at - offset - errors - 1), at - offset + size + errors + 3))
        done = -1
        for start, end in sorted(windows):
            if start < done:
                start = done
            match = pattern.search(line, start, end) if end > start else None
            if match:
                done = match.end()
                first = line.count(b" ", 0, match.start() + 1) - 1
                wrong = sum(match.fuzzy_counts)
                found.append((label, first, first + match.group().strip().count(b" "), wrong, 1 - wrong / size))
    return found


def scan_licenses(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per row: key, n_words, ``phrases`` and ``notices`` (spans in words) and ``score``.

    ``score`` is the similarity of the best span, 0 without one. A null text has no words.
    Every row is scanned on its own, so nothing is shuffled and repeated rows give equal results.
    An empty table gives an empty result.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = compiled_notices()
        for batch in batches:
            n_words, exact, fuzzy, scores = [], [], [], []
            for value in batch.column(1):
                words = (value.as_py() or b"").translate(WORD_BYTES).split()
                line = b" " + b" ".join(words) + b" "
                base, near = phrase_places(line), notice_places(line, notices)
                n_words.append(len(words))
                exact.append([{"label": a, "first_word": b, "last_word": c, "errors": 0} for a, b, c in base])
                fuzzy.append([{"label": a, "first_word": b, "last_word": c, "errors": e} for a, b, c, e, _ in near])
                scores.append(1.0 if base else max((x[4] for x in near), default=0.0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(exact, SPANS), pa.array(fuzzy, SPANS), pa.array(scores, pa.float64())],
                ["key", "n_words", "phrases", "notices", "score"],
            )

    ids = id_type(docs, key)
    rows = docs.select(F.col(key).cast(ids), F.col(text).cast("binary"))
    found = rows.mapInArrow(scan, f"key {ids}, n_words bigint, phrases {SPANS_DDL}, notices {SPANS_DDL}, score double")
    return found.withColumnRenamed("key", key)
