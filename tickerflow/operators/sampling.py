"""Random samples and replication of a table, repeatable and independent of partitioning.

Every row gets a pseudo-random 64-bit key from a seed and what identifies the row. Keys depend only on the
seed and the data, so the same seed gives the same rows however they are stored or split. A sample of a
fraction keeps the rows whose key, scaled to [0, 1), is below it. An exact sample of n rows keeps those
with the n smallest keys, which makes every set of n positions equally likely.

Tables with unique id columns are sampled by ``sample_exact`` and ``sample_fraction``. Price tables have none,
and whole rows repeat. Their copies are told apart by number: ``row_counts`` counts the rows per hash of
their values, and the draw works on these hashes and counts. Only then are the chosen rows fetched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickerflow.session import fresh_path

BUCKET_BITS = 16
# So few rows around the cut are ordered directly instead of being counted once more.
CUT_BUCKET_ROWS = 10_000
# Copies of one row are numbered in blocks, so that millions of them are never in one array.
COPY_BLOCK = 10_000
HASHES = ("_hash_a", "_hash_b")
_MANTISSA = (1 << 53) - 1


def row_key(seed: int, position: Sequence[str], salt: str = "") -> Column:
    """A pseudo-random 64-bit key per row from the seed, a salt and the position columns."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(c) for c in position])


def _below(fraction: float, key: Column) -> Column:
    """Whether the key's low 53 bits, scaled to [0, 1), lie below the fraction."""
    return key.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(float(1 << 53)) < F.lit(float(fraction))


def sample_fraction(df: DataFrame, fraction: float, seed: int, position: Sequence[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.where(_below(fraction, row_key(seed, position)))


def _bucket(key: Column, level: int) -> Column:
    """The level-th group of BUCKET_BITS bits of the key, in key order within the prefix."""
    shift = 64 - BUCKET_BITS * level
    if level == 1:
        return F.shiftright(key, shift)
    return F.shiftrightunsigned(key, shift).bitwiseAND(F.lit((1 << BUCKET_BITS) - 1))


def _cut(keyed: DataFrame, n: int, position: Sequence[str]) -> Row | None:
    """The key and position of the n-th row in key order; None if there are no more than n rows.

    The cut is found from histograms of the keys' leading bits, at most 65,536 counts per pass, never by
    sorting the table.
    """
    need, prefix = int(n), F.lit(True)
    levels = 64 // BUCKET_BITS
    for level in range(1, levels + 1):
        bucket = _bucket(F.col("_key"), level)
        hist = keyed.where(prefix).groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n")).collect()
        for b, count in sorted((r["b"], r["n"]) for r in hist):
            if count >= need:
                break
            need -= count
        else:
            return None
        prefix = prefix & (bucket == F.lit(b))
        if count <= CUT_BUCKET_ROWS or level == levels:
            order = ["_key", *position]
            return keyed.where(prefix).select(*order).orderBy(*order).offset(need - 1).first()


def _up_to(cut: Row | None, position: Sequence[str]) -> Column:
    """Whether a row comes no later than the cut in the order of key and position."""
    if cut is None:
        return F.lit(True)
    names = ["_key", *position]
    return F.struct(*names) <= F.struct(*[F.lit(cut[c]).alias(c) for c in names])


def sample_exact(df: DataFrame, n: int, seed: int, position: Sequence[str], salt: str = "") -> DataFrame:
    """Exactly ``min(n, N)`` rows, without replacement, repeatable for a seed.

    ``position`` columns must identify rows uniquely (e.g. file and row index); they are
    dropped from the output along with the key.
    """
    keyed = df.withColumn("_key", row_key(seed, position, salt))
    kept = keyed.where(_up_to(_cut(keyed, n, position), position)) if n > 0 else keyed.limit(0)
    return kept.drop("_key", *position)


def _hashed(df: DataFrame) -> DataFrame:
    # Hashes skip nulls, so each value comes with a mark that tells whether it is one.
    values = [x for c in df.columns for x in (F.col(c).isNull(), F.col(c))]
    return df.select("*", *[F.xxhash64(F.lit(i), *values).alias(name) for i, name in enumerate(HASHES)])


def row_counts(df: DataFrame) -> DataFrame:
    """How often each row occurs, by a 128-bit hash of its values: ``copies`` per hash, stored for several draws."""
    path = fresh_path(df.sparkSession, "row_counts")
    _hashed(df).groupBy(*HASHES).agg(F.count(F.lit(1)).alias("copies")).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _numbered(counted: DataFrame, copies: str = "copies") -> DataFrame:
    """Each row ``copies`` times, with ``_copy`` from 1."""
    blocks = counted.select("*", F.explode(F.sequence(F.lit(0), F.expr(f"({copies} - 1) div {COPY_BLOCK}"))).alias("_block"))
    first = F.col("_block") * COPY_BLOCK
    return blocks.select("*", F.explode(F.sequence(first + 1, F.least(first + COPY_BLOCK, copies))).alias("_copy")).drop("_block")


def _fetch(df: DataFrame, counts: DataFrame, keyed, keep: Column) -> DataFrame:
    """The rows of ``df`` whose copies, given a ``_key`` by ``keyed``, pass ``keep``.

    A row that occurs once decides for itself where it is read. Of repeated rows, the chosen copies are
    counted, and one row is written out that many times.
    """
    repeated = counts.where(F.col("copies") > 1)
    single = keyed(_hashed(df).withColumn("_copy", F.lit(1).cast("bigint"))).where(keep).join(repeated, list(HASHES), "left_anti")
    chosen = keyed(_numbered(repeated)).where(keep).groupBy(*HASHES).agg(F.count(F.lit(1)).alias("_chosen"))
    many = _hashed(df).join(chosen, list(HASHES)).groupBy(*df.columns, "_chosen").agg(F.lit(0)).select(*df.columns, "_chosen")
    return single.select(*df.columns).union(_numbered(many, "_chosen").select(*df.columns))


def draw_exact(df: DataFrame, counts: DataFrame, n: int, seed: int, salt: str = "") -> DataFrame:
    """Exactly ``min(n, N)`` rows of a table without ids, given its ``row_counts``; draws with other salts are independent."""
    position = (*HASHES, "_copy")

    def keyed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_key", row_key(seed, position, salt))

    if n <= 0:
        return df.limit(0)
    return _fetch(df, counts, keyed, _up_to(_cut(keyed(_numbered(counts)), n, position), position))


def draw_fraction(df: DataFrame, counts: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row of a table without ids kept independently with probability ``fraction``, given its ``row_counts``."""
    return _fetch(df, counts, lambda rows: rows.withColumn("_key", row_key(seed, (*HASHES, "_copy"))), _below(fraction, F.col("_key")))


def replicate(df: DataFrame, extra_copies: int = 3) -> DataFrame:
    """The table followed by ``extra_copies`` more copies of itself: every row ``extra_copies + 1`` times.

    One scan: each row is exploded into its copies instead of a chain of unions.
    """
    copies = F.explode(F.sequence(F.lit(0), F.lit(int(extra_copies))))
    return df.select("*", copies.alias("_copy")).drop("_copy")
