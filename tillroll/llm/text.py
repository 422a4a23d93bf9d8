"""Columns of text as flat byte arrays inside Arrow batches.

Work on text runs over one NumPy array of UTF-8 bytes per slice of rows, not
over Python strings. A slice holds a bounded number of bytes, except that a
single longer text is always a slice of its own, never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 2 << 20
SLICE_ROWS = 1 << 15

_BASE = 0x9E3779B97F4A7C15 | 1
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` doesn't have, for a helper column."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut between rows so that each holds about ``size`` bytes of text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
            stop = min(stop, start + SLICE_ROWS)
            yield batch.slice(start, stop - start)
            start = stop


def add_columns(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], list]], added: str,
                text_column: str = "text", size: int = SLICE_BYTES) -> DataFrame:
    """``df`` with the columns that ``added`` (DDL) names, worked out from each
    slice of rows; columns of ``df`` with these names are replaced.

    ``make`` runs once in each task and returns a function from a slice to the
    new columns' arrays.
    """
    fields = T.StructType.fromDDL(added).fields
    names = {f.name.lower() for f in fields}
    other = [f for f in df.schema.fields if f.name.lower() not in names]

    def run(batches):
        compute = make()
        for batch in slices(batches, text_column, size):
            old = [batch.column(f.name) for f in other]
            yield pa.RecordBatch.from_arrays([*old, *compute(batch)], [f.name for f in [*other, *fields]])

    return df.mapInArrow(run, T.StructType([*other, *fields]))


def flat_bytes(column: pa.Array, before: str = "", after: str = " ", lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, each between ``before`` and
    ``after``, and the n + 1 offsets of the texts. A null text is an empty one.
    ``lower`` lower-cases the letters of all alphabets."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if lower:
        texts = pc.utf8_lower(texts)
    if before or after:
        texts = pc.binary_join_element_wise(pa.scalar(before, pa.large_string()), texts,
                                            pa.scalar(after, pa.large_string()), pa.scalar("", pa.large_string()))
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def byte_table(is_word) -> np.ndarray:
    """A table that lower-cases A-Z and maps every byte outside words to 0, and
    so a NUL inside words to 255, which UTF-8 never uses."""
    codes = np.arange(256, dtype=np.uint8)
    lower = np.where((codes >= 65) & (codes <= 90), codes + 32, codes).astype(np.uint8)
    lower[0] = 255
    return np.where([bool(is_word(int(b))) for b in codes], lower, 0).astype(np.uint8)


def split_words(data: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The mapped bytes and the start and end of each run of word bytes.
    ``data`` has to end with a byte outside words, and so has each text in it."""
    mapped = table[data]
    edges = np.flatnonzero(np.diff((mapped != 0).view(np.int8), prepend=np.int8(0)))
    return mapped, edges[0::2], edges[1::2]


def per_text(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """n + 1 positions: the words of text i are those from the i-th to the next."""
    return np.searchsorted(starts, offsets)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS["up"]) < n:
        size = max(n, SLICE_BYTES * 2)
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[key] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"][:n], _POWERS["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(31))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, from one running sum."""
    up, down = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def crc_bucket(column: str, parts: int):
    """The remainder of the CRC-32 of a column's text form: a fixed split of rows."""
    return F.crc32(F.col(column).cast("string")) % parts


def sampled(hashed: Column, wanted: float, rows: int) -> Column:
    """True for about ``wanted`` of ``rows`` rows, chosen by their 64-bit hash, for
    tables of any size: however many rows there are, some are chosen."""
    share = min(1.0, wanted / max(rows, 1))
    return F.shiftrightunsigned(hashed, 2) <= F.lit(int(share * ((1 << 62) - 1)))
