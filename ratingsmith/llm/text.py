"""Texts inside Arrow batches: bounded slices, word boundaries and word hashes.

Every function here works on bytes with whole-array numpy operations, so a
task's cost per character stays near that of reading it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20

_SPACES = b" \t\n\r\x0b\x0c"

#: True for bytes of words that end at ASCII white space.
SPACED_WORDS = np.ones(256, dtype=bool)
SPACED_WORDS[list(_SPACES)] = False

#: True for digits, ASCII letters and every byte of a non-ASCII character.
LETTER_WORDS = np.zeros(256, dtype=bool)
for _first, _last in (b"09", b"AZ", b"az", b"\x80\xff"):
    LETTER_WORDS[_first : _last + 1] = True

_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32


def bounded_slices(
    batches: Iterator[pa.RecordBatch], text_col: str, limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows in order, at most ``limit`` text bytes at a time (one row at least).

    Yields each slice with its texts as UTF-8 bytes; a null text is empty.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(text_col))
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
            part = texts.slice(first, last - first).cast(pa.binary())
            yield batch.slice(first, last - first), [t or b"" for t in part.to_pylist()]
            first = last


def struct_of(columns: list[str]) -> Column:
    """A struct of the columns with these names, whatever characters the names have."""
    return F.struct(*["`" + c.replace("`", "``") + "`" for c in columns])


def row_and(rows: DataFrame, added: str, name: str = "row") -> StructType:
    """The type of ``rows``' column ``name`` followed by the ``added`` columns (DDL)."""
    return StructType([rows.schema[name], *StructType.fromDDL(added).fields])


def word_bounds(data: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in ``data`` (uint8)."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = in_word[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 16


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP = _powers(_BASE, 4 * _BLOCK)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), 4 * _BLOCK)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """``data`` (uint8) with a-z for A-Z."""
    return _LOWER.astype(np.uint8)[data]


def _byte_codes(in_word: np.ndarray, lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    codes = codes[_LOWER] if lower else codes
    return np.where(in_word, codes, np.uint64(0))


def word_hashes(
    data: np.ndarray, starts: np.ndarray, in_word: np.ndarray, lower: bool = False
) -> np.ndarray:
    """A 64-bit hash of each word's bytes; with ``lower``, A-Z count as a-z."""
    global _UP, _DOWN
    codes = _byte_codes(in_word, lower)
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + _BLOCK)))
        low = starts[first]
        high = starts[last] if last < len(starts) else len(data)
        if high - low > len(_UP):
            _UP, _DOWN = _powers(_BASE, high - low), _powers(pow(_BASE, -1, 1 << 64), high - low)
        at = starts[first:last] - low
        terms = codes[data[low:high]] * _UP[: high - low]
        out[first:last] = np.add.reduceat(terms, at) * _DOWN[at]
        first = last
    return mix(out)


def join_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts in one array, a line feed after each, and the offset where each begins."""
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    return data, np.cumsum(lengths) - lengths


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of [start, start + length) for each pair, one after another."""
    if not len(lengths) or not lengths.sum():
        return np.zeros(0, dtype=np.int64)
    ends = np.cumsum(lengths)
    return np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)
