"""Fill-in-the-middle training texts: a text is cut in three and its middle moves to the end.

The work on a batch of texts is one move of bytes. The cuts are found among the starts of the code
points, every piece gets the distance by which it moves, and the distances are written as differences
where pieces begin. Their running sum tells each byte its place in the output. Restoring finds the
markers in the output and gathers the bytes back the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Markers before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
WIDTH = 3
# Texts are moved in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 22


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets where its texts begin; nulls are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def _texts(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    parts = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(lengths), parts).cast(pa.string())


def _places(starts: np.ndarray, moves: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` bytes, its index plus the move of the piece it lies in.

    ``starts`` and ``moves`` list the pieces in order; a piece may be empty.
    """
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, np.diff(moves, prepend=0))
    return np.arange(size) + np.cumsum(steps[:-1])


def _blocks(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = _bytes(batch.column(text))[1]
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + BLOCK_BYTES, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def _rearranged(text: pa.Array, form: np.ndarray, cuts: list[np.ndarray]) -> pa.Array:
    """The output texts; ``form`` is 0 to leave a text, 1 for prefix first, 2 for suffix first."""
    data, bounds = _bytes(text)
    begin, end = bounds[:-1], bounds[1:]
    # A byte begins a code point unless its two highest bits are 10.
    points = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first = np.searchsorted(points, begin)
    one, two = (np.where(form > 0, points[np.minimum(first + cut, len(points) - 1)], end) for cut in cuts)
    marks = np.where(form > 0, WIDTH, 0)
    lengths = end - begin + 3 * marks
    base = np.cumsum(lengths) - lengths
    prefix, suffix = one - begin, end - two
    to_prefix = base + marks + np.where(form == 2, suffix + marks, 0)
    to_suffix = base + marks + np.where(form == 1, prefix + marks, 0)
    to_middle = base + 3 * marks + prefix + suffix
    starts = np.stack([begin, one, two], 1)
    moves = np.stack([to_prefix, to_middle, to_suffix], 1) - starts
    out = np.empty(int(lengths.sum()), np.uint8)
    out[_places(starts.ravel(), moves.ravel(), len(data))] = data
    for places, marker in zip((to_prefix, to_suffix, to_middle), MARKERS):
        for i, byte in enumerate(marker.encode()):
            out[places[form > 0] - WIDTH + i] = byte
    return _texts(out, lengths)


def _restored(text: pa.Array, form: np.ndarray) -> pa.Array:
    """The original texts of ``_rearranged``, from its output and the forms alone."""
    data, bounds = _bytes(text)
    begin, end = bounds[:-1], bounds[1:]
    opening = np.flatnonzero(data[: max(len(data) - 2, 0)] == ord("<"))
    opening = opening[(data[opening + 2] == ord(">")) & np.isin(data[opening + 1], [ord(m[1]) for m in MARKERS])]
    owner = np.searchsorted(end, opening, "right")
    marks = opening[(form[owner] > 0) & (opening + WIDTH <= end[owner])].reshape(-1, 3)
    moved = form > 0
    pieces = np.stack([begin, end, end, end], 1)  # where three pieces begin, and the end
    pieces[moved, :3] = marks + WIDTH
    sizes = np.zeros((len(form), 3), np.int64)
    sizes[:, 0] = end - begin
    sizes[moved] = np.stack([marks[:, 1] - pieces[moved, 0], marks[:, 2] - pieces[moved, 1], end[moved] - pieces[moved, 2]], 1)
    suffix_first = (form == 2)[:, None]
    # Back in the order prefix, middle, suffix.
    order = np.where(suffix_first, [1, 2, 0], [0, 2, 1])
    sources, sizes = np.take_along_axis(pieces[:, :3], order, 1), np.take_along_axis(sizes, order, 1)
    lengths = sizes.sum(1)
    flat = sizes.ravel()
    starts = np.cumsum(flat) - flat
    return _texts(data[_places(starts, sources.ravel() - starts, int(lengths.sum()))], lengths)


def _form_code(form: str) -> Column:
    return F.when(F.col(form) == "psm", 1).when(F.col(form) == "spm", 2).otherwise(0)


def move_middles(
    docs: DataFrame, key: str, text: str, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20,
) -> DataFrame:
    """Per row: key, n_chars, form, prefix_chars, middle_chars and the rearranged text ``output``.

    Of the texts, ``percent`` % are rearranged, and of those ``suffix_first_percent`` % begin with the
    suffix ('spm'), the others with the prefix ('psm'). Both cuts fall anywhere between two code points.
    They and the form depend on the seed and the key only. A text stays as it is ('plain', no
    lengths of pieces) if it is empty, null or already holds a marker. Rows without a key
    are cut as if the key were empty; repeated rows give repeated results.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    n = F.char_length("text").cast("bigint")
    marked = F.col("text").contains(MARKERS[0]) | F.col("text").contains(MARKERS[1]) | F.col("text").contains(MARKERS[2])
    plain = (n == 0) | marked | (draws[2] % 100 >= percent)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    cuts = [draw % (n + 1) for draw in draws[:2]]
    cut = rows.withColumn("digest", digest).select(
        "key", n.alias("n_chars"), form.alias("form"), F.least(*cuts).alias("one"), F.greatest(*cuts).alias("two"), "text",
    ).withColumn("code", _form_code("form"))

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, 5):
            one, two, code = (block.column(i).to_numpy(zero_copy_only=False) for i in (3, 4, 6))
            lengths = [pa.array(x, mask=code == 0) for x in (one, two - one)]
            yield pa.RecordBatch.from_arrays([*block.columns[:3], *lengths, _rearranged(block.column(5), code, [one, two])], names)

    names = ["key", "n_chars", "form", "prefix_chars", "middle_chars", "output"]
    schema = StructType([*cut.schema.fields[:3], *[StructField(c, cut.schema["n_chars"].dataType) for c in names[3:5]], StructField("output", StringType())])
    return cut.mapInArrow(rearrange, schema).withColumnRenamed("key", key)


def restore_texts(rows: DataFrame, output: str = "output", form: str = "form") -> DataFrame:
    """Add ``restored``: the text that ``move_middles`` was given, rebuilt from its output and form alone."""
    schema = StructType([*rows.schema.fields, StructField("restored", StringType())])
    place = rows.columns.index(output)

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, place):
            code = block.column(block.num_columns - 1).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([*block.columns[:-1], _restored(block.column(place), code)], schema.names)

    return rows.withColumn("_code", _form_code(form)).mapInArrow(restore, schema)
