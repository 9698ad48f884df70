"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A text column arrives as one UTF-8 buffer. Words are maximal runs of bytes outside
a separator table, so a batch is cut and hashed with a few array operations instead
of one Python object per word. Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; a longer single word widens its own piece.
PIECE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_RNG = np.random.default_rng(20240917)
_BYTE_CODES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_POSITION_CODES = _RNG.integers(1, 1 << 63, SHINGLE_WORDS + 1, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: True for bytes that separate words: ASCII white space.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: True for every ASCII byte that is neither a letter nor a digit.
PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[:128] = [not chr(b).isalnum() for b in range(128)]


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_table: list[np.ndarray] = []


def _power_tables(count: int) -> list[np.ndarray]:
    if not _table or len(_table[0]) < count:
        _table[:] = [_powers(_BASE, count), _powers(_BASE_INVERSE, count)]
    return _table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the start of each row in them; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_places(column: pa.Array, separators: np.ndarray = SPACES) -> tuple[np.ndarray, ...]:
    """All words of the column, A-Z lower-cased.

    Returns the text bytes, the words' hashes, their first and end bytes, and for each row
    the number of its first word (with the number of all words at the end).
    """
    data, offsets = text_buffer(column)
    hashes, starts, ends = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    at = 0
    while at < len(data):
        to = min(at + PIECE_BYTES, len(data))
        while to < len(data) and not edge[to] and not separators[data[to]]:
            to += 1
        piece, row_start = data[at:to], edge[at:to]
        inside = ~separators[piece]
        before = np.concatenate([[False], inside[:-1]])
        first = np.flatnonzero(inside & (~before | row_start))
        last = np.flatnonzero(inside & np.concatenate([~inside[1:] | row_start[1:], [True]])) + 1
        power, inverse = _power_tables(len(piece) + 1)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[_LOWER[piece]] * power[: len(piece)], out=total[1:])
        hashes.append(mix((total[last] - total[first]) * inverse[first]))
        starts.append(first + at)
        ends.append(last + at)
        at = to
    first = np.concatenate(starts)
    return data, np.concatenate(hashes), first, np.concatenate(ends), np.searchsorted(first, offsets)


def word_hashes(column: pa.Array, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the column, and the number of each row's first word."""
    _, hashes, _, _, bounds = word_places(column, separators)
    return hashes, bounds


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the shingles of one text, in order, of at most five words; a shorter text is one shingle."""
    n = len(words)
    if n == 0:
        return words
    size = min(n, size)
    total = np.full(n - size + 1, size, np.uint64) * _POSITION_CODES[SHINGLE_WORDS]
    for k in range(size):
        total += words[k : n - size + 1 + k] * _POSITION_CODES[k]
    return mix(total)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row."""
    words, bounds = word_hashes(column)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        yield np.unique(shingle_hashes(words[a:b]))
