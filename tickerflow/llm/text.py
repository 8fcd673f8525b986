"""Column expressions for text shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.session import fresh_path

# The six ASCII white-space characters: blank, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = "[\\x20\\x09-\\x0D]+"


class WordMemory(dict):
    """What ``value_of`` makes of each word.

    A Python worker remembers a bounded number of words of bounded length, so that texts without blanks,
    which are one long word each, can't fill its memory. Others are worked out each time.
    """

    most, longest = 500_000, 64

    def __missing__(self, word):
        value = self.value_of(word)
        if len(self) < self.most and len(word) <= self.longest:
            self[word] = value
        return value


def id_type(docs: DataFrame, key: str) -> str:
    """The type in which operators carry document ids: text stays text, numbers become bigint."""
    return "string" if docs.select(key).dtypes[0][1] == "string" else "bigint"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    Pure ASCII text takes Spark's fast ``lower``; other text is translated, since ``lower``
    would also change letters such as É.
    """
    mapped = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(mapped)


def stripped(text: Column) -> Column:
    """The text without ASCII white space at both ends."""
    return F.btrim(text, F.lit(BLANKS))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    Later steps start from the files, so they neither repeat the work nor depend on executors
    that may be gone.
    """
    path = fresh_path(df.sparkSession, "corpus", purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
