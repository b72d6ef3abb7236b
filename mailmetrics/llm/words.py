"""Words of whole Arrow text columns: boundaries and 64-bit hashes, found over the UTF-8 bytes.

Everything works on slices of about a megabyte, so memory does not grow with the Arrow
batch. A longer text forms a slice of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_ALL = np.arange(256)
#: Words end at blanks and the control characters tab to carriage return.
NON_BLANK = ~np.isin(_ALL, [0x20, *range(0x09, 0x0E)])
#: Words are digits, letters and every character beyond ASCII.
LETTERS_AND_DIGITS = (((_ALL >= 0x30) & (_ALL <= 0x39)) | ((_ALL >= 0x41) & (_ALL <= 0x5A))
                      | ((_ALL >= 0x61) & (_ALL <= 0x7A)) | (_ALL >= 0x80))


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values (the SplitMix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i below ``n``."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        have = np.cumprod(factors)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def prefix_hashes(data: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """Running polynomial sums over the bytes, for :func:`span_hashes`."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte span that depends on its content alone."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


class Words(NamedTuple):
    """Words of some rows; row i has those from ``rows[i]`` to ``rows[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def slices(column) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and row offsets of each slice of a text column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, at, text = column.buffers()
    at = np.frombuffer(at, np.int64)[column.offset:column.offset + n + 1]
    text = np.frombuffer(text, np.uint8) if text is not None and text.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(at, at[row] + SLICE_BYTES, "right")) - 1)
        yield row, text[at[row]:at[end]], at[row:end + 1] - at[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = NON_BLANK) -> Words:
    """The words of a slice, hashed with A-Z in lower case."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    hashes = span_hashes(prefix_hashes(data, _LOWER_VALUES), starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))
