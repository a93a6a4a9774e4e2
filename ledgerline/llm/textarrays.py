"""Word and n-gram hashing over whole Arrow text columns with NumPy.

The Python stages of this package never loop over words.  They take a text
column as one byte buffer, find word borders with array comparisons, and hash
words and word n-grams for all documents of a slice at once.  Hashes are 64-bit,
depend only on the bytes, and are the same in every process.

Slices are cut at document borders near ``SLICE_BYTES``, so memory per task is
bounded by that figure or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ..session import bound_arrow_batches
from .joins import set_aside

SLICE_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

# Bytes that end a word: white space only, or everything but digits, letters
# and bytes of non-ASCII characters.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[:0x30] = True
NOT_ALPHANUMERIC[0x3A:0x61] = True
NOT_ALPHANUMERIC[0x7B:0x80] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A"):ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = values.astype(_U, copy=True)
    x ^= x >> _U(30)
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
_GRAM_FACTORS = mix(np.arange(1001, 1065, dtype=_U)) | _U(1)
_powers: dict[str, np.ndarray] = {"up": np.ones(1, _U), "down": np.ones(1, _U)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for key, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(n + n // 4, base, _U)
            steps[0] = 1
            _powers[key] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def prefix_codes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes ``data[start:end]`` for many spans at once, from running sums."""
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, _U)
    np.cumsum(_BYTE_CODES[data] * up[:-1], out=total[1:])
    return lambda start, end: mix(
        (total[end] - total[start]) * down[start] + (end - start).astype(_U))


@dataclass
class Slice:
    """Some documents of a batch: their bytes, and where each one starts."""

    rows: range
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n(self) -> int:
        return len(self.rows)


@dataclass
class Words:
    """Words of a slice in text order; document d owns words first[d]:first[d + 1]."""

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into slices of about ``size`` bytes; nulls count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = int(np.searchsorted(offsets, offsets[lo] + size, side="right")) - 1
        hi = min(max(hi, lo + 1), len(column))
        yield Slice(range(lo, hi), data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        lo = hi


def split_words(part: Slice, breaks: np.ndarray, lower: bool = True) -> Words:
    """Find and hash the words of a slice; ``breaks`` marks the bytes between words."""
    data = LOWER_ASCII[part.data] if lower else part.data
    inside = ~breaks[data]
    opens, closes = inside.copy(), inside.copy()
    if len(data):
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        filled = np.flatnonzero(np.diff(part.offsets))
        first, last = part.offsets[filled], part.offsets[filled + 1] - 1
        opens[first], closes[last] = inside[first], inside[last]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(start, end, prefix_codes(data)(start, end), np.searchsorted(start, part.offsets))


def gram_codes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-word sequences within documents, and the word each starts at."""
    total = len(words.code) - n + 1
    if total <= 0:
        return np.zeros(0, _U), np.zeros(0, np.int64)
    code = sequence_codes(words.code, np.arange(total), n)
    room = np.repeat(words.first[1:], words.counts)[:total]
    at = np.flatnonzero(np.arange(total) + n <= room)
    return code[at], at


def sequence_codes(code: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position in ``at``."""
    total = np.full(len(at), n, _U)
    whole = len(at) == len(code) - n + 1 and len(at) and at[0] == 0
    for j in range(n):
        part = code[j:j + len(at)] if whole else code[at + j]
        total += part * _GRAM_FACTORS[j % 64] + (part >> _U(29)) * _U(j + 1)
    return mix(total)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict[str, pa.Array]],
                columns: Sequence[str], schema: str) -> DataFrame:
    """Run ``function`` on Arrow batches, keeping ``columns`` and adding its results.

    ``schema`` declares the added columns.  A kept column of the same name as an
    added one is replaced.
    """
    from pyspark.sql import types as T

    added = T.StructType.fromDDL(schema)
    taken = {name.lower() for name in added.names}
    kept = [name for name in columns if name.lower() not in taken]
    full = T.StructType([df.schema[name] for name in kept] + added.fields)
    names = df.columns
    df, _ = set_aside(df)
    stored = [df.columns[names.index(name)] for name in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = function(batch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(name) for name in stored] + [out[name] for name in added.names],
                    names=kept + added.names)

    bound_arrow_batches(df.sparkSession)
    return df.mapInArrow(run, full)
