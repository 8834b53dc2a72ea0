"""Vectorised access to the words of Arrow text columns.

A column is handled as one flat byte buffer with row offsets, so splitting and hashing
words costs a few numpy passes instead of a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTE_STEP = 0x9E3779B97F4A7C15 | 1
_WORD_STEP = 0xD6E8FEB86659FD93 | 1


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Boolean table of the 256 byte values, true inside the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Bytes of words that end at ASCII white space.
NOT_SPACE = ~byte_class((0x09, 0x0D), (0x20, 0x20))
#: Maps A-Z to a-z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows in a row, and the offsets between rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, ends, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_chunks(offsets: np.ndarray, limit: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Row ranges of about `limit` bytes each; a longer row stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each row (and after all)."""
    is_word = inside[data]
    starts, ends = is_word.copy(), is_word.copy()
    starts[1:] &= ~is_word[:-1]
    ends[:-1] &= ~is_word[1:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    starts[edges] |= is_word[edges]
    ends[edges[1:] - 1] |= is_word[edges[1:] - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that equal inputs alone give equal outputs."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_STEP))


def powers(step: int, n: int) -> np.ndarray:
    """The first n powers of an odd step modulo 2**64.

    They are worked out anew each time: workers live long, and would otherwise hold the tables of their longest text.
    """
    table = np.full(n, step % (1 << 64), np.uint64)
    table[:1] = 1
    return np.cumprod(table, out=table)


def inverse_powers(step: int, n: int) -> np.ndarray:
    """The inverses of the first n powers of an odd step modulo 2**64."""
    return powers(pow(step, -1, 1 << 64), n)


def _running(values: np.ndarray, step: int) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(step, len(values)), out=total[1:])
    return total


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, the same in every process."""
    total = _running(_BYTE_VALUE[data], _BYTE_STEP)
    return mix((total[ends] - total[starts]) * inverse_powers(_BYTE_STEP, len(data) + 1)[starts] + (ends - starts).astype(np.uint64))


class WordWindows:
    """Hashes of any run of words, from one pass of running totals over the words' hashes."""

    def __init__(self, words: np.ndarray):
        self._total = _running(words, _WORD_STEP)
        self._back = inverse_powers(_WORD_STEP, len(words) + 1)

    def hashes(self, starts: np.ndarray, size: int) -> np.ndarray:
        """64-bit hash of the `size` words from each start."""
        return mix((self._total[starts + size] - self._total[starts]) * self._back[starts])


def find_sorted(values: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are in a sorted array, and the places there of those that are."""
    if not len(among):
        return np.zeros(len(values), bool), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    held = among[at] == values
    return held, at[held]


def pack_halves(values: np.ndarray) -> bytes:
    """32-bit values as all low halves and then all high ones, which compress well."""
    return values.astype("<u4").view("<u2").reshape(-1, 2).T.tobytes()


def unpack_halves(buffer: pa.Buffer) -> np.ndarray:
    """The values of `pack_halves`."""
    low, high = np.frombuffer(buffer, "<u2").reshape(2, -1).astype(np.int64)
    return low | high << 16
