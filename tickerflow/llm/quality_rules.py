"""Rule-based quality filter: a table of thresholds compiled into one projection per document."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.text import BLANK_RUN, ascii_lower, stripped
from tickerflow.sources.tables import settle

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = "[#*$%&|<>]"

# Very common words of these languages; running text in them always holds some.
LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "with", "as", "was", "on", "are", "this", "be", "by", "or",
    "der", "die", "das", "und", "ist", "von", "zu", "mit", "den", "ein", "auf", "für", "nicht", "sich", "des",
    "le", "la", "les", "de", "et", "en", "un", "une", "que", "est", "pour", "dans", "par", "sur", "qui", "du", "pas",
    "el", "los", "las", "y", "una", "por", "con", "para", "se", "del", "al", "es", "lo",
)

# Measure, smallest and largest value allowed (None: no bound), words a text needs for the rule
# to apply. Ratios say little about very short texts. Repeated lines count by their characters, so
# that a short line standing twice does not outweigh a long text of few lines.
THRESHOLDS = (
    ("mean_word_chars", 2.0, 15.0, 10),
    ("symbols_per_word", None, 0.1, 10),
    ("shouted_words", None, 0.5, 10),
    ("stop_word_share", 0.05, None, 50),
    ("repeated_lines", None, 0.3, 10),
)


def _ratio(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))


def measures() -> dict[str, Column]:
    """The ratios that rules may name, over the counts of ``text_counts``."""
    return {
        "mean_word_chars": _ratio(F.col("word_chars"), F.col("n_words")),
        "symbols_per_word": _ratio(F.col("n_symbols"), F.col("n_words")),
        "shouted_words": _ratio(F.col("n_shouted"), F.col("n_words")),
        "stop_word_share": F.when(F.col("n_stop_words").isNotNull(), _ratio(F.col("n_stop_words"), F.col("n_words"))),
        "repeated_lines": _ratio(F.col("dup_line_chars"), F.col("line_chars")),
    }


def compiled(thresholds=THRESHOLDS) -> Column:
    """One boolean expression that is true when a text keeps within every threshold.

    A measure that is null for a text does not apply to it.
    """
    known = measures()
    tests = []
    for name, low, high, from_words in thresholds:
        inside = F.lit(True)
        if low is not None:
            inside = inside & (known[name] >= low)
        if high is not None:
            inside = inside & (known[name] <= high)
        tests.append((F.col("n_words") < from_words) | F.coalesce(inside, F.lit(True)))
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def text_counts(docs: DataFrame, text: str, lang: str | None = None) -> DataFrame:
    """``row`` (all input columns) and the counts that the rules use; a null text counts as empty.

    ``n_repeat_words`` counts the words inside windows of five words that occur at least twice
    in the text. Windows are compared through 64-bit hashes; only texts that repeat one are
    sorted. All work stays within the row, so nothing is shuffled. ``n_stop_words`` is null where
    the column ``lang`` names none of LANGUAGES; without that column it is counted in every text.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    trimmed = stripped(value)
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))
    lines = F.filter(F.split(value, "\n"), lambda line: stripped(line) != "")
    out = docs.select(F.struct("*").alias("row"), words.alias("words"), lines.alias("lines"), F.regexp_count(value, F.lit(SYMBOLS)).alias("n_symbols"))
    starts = F.slice("words", F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(0)))
    windows = F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(F.col("words"), i + k) for k in range(1, WINDOW)]))
    out = out.select("*", windows.alias("windows"))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    none = F.array().cast("array<struct<h:bigint,i:int>>")
    out = out.select("*", F.when(repeats, placed).otherwise(none).alias("placed"))

    def same(a: Column, k: Column) -> Column:
        other = F.when(k >= 0, F.get(F.col("placed"), k))
        return F.coalesce(other["h"] == a["h"], F.lit(False))

    twice = F.filter("placed", lambda a, k: same(a, k - 1) | same(a, k + 1))
    out = out.select("*", F.sort_array(F.transform(twice, lambda a: a["i"])).alias("at"))
    covered = F.transform("at", lambda a, k: F.coalesce(F.least(F.lit(WINDOW), F.get(F.col("at"), k + 1) - a), F.lit(WINDOW)))
    total = F.aggregate(covered, F.lit(0).cast("bigint"), lambda s, x: s + x)

    def line_chars(lines) -> Column:
        return F.char_length(F.array_join(lines, ""))

    shouted = F.filter("words", lambda w: (F.char_length(w) > 1) & (F.upper(w) == w) & (F.lower(w) != w))
    n_stop = F.size(F.filter("words", lambda w: ascii_lower(w).isin(*STOP_WORDS)))
    if lang is not None:
        n_stop = F.when(F.col("row")[lang].isin(*LANGUAGES), n_stop)
    return out.select(
        "row",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.col("n_symbols").cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        total.alias("n_repeat_words"),
        (line_chars("lines") - line_chars(F.array_distinct("lines"))).alias("dup_line_chars"), line_chars("lines").alias("line_chars"),
        F.size(shouted).alias("n_shouted"), n_stop.alias("n_stop_words"),
    )


def judge_quality(docs: DataFrame, text: str, thresholds=THRESHOLDS, lang: str | None = None) -> DataFrame:
    """``text_counts`` with ``base_failed`` (too short or too repetitive) and ``kept``.

    A text without words fails; an empty table gives an empty result; repeated rows are judged
    alike. Stop words are asked of texts in LANGUAGES only if ``lang`` names the column with the
    texts' language codes; without it all texts count as written in one of them.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    # Settled, or a later filter on the verdict would repeat the counting inside its condition.
    return settle(text_counts(docs, text, lang), {"base_failed": failed, "kept": ~failed & compiled(thresholds)})
