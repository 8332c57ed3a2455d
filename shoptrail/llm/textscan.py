"""Vectorised word scanning over Arrow string columns.

Python tasks of this package never loop over characters.  They take the UTF-8
buffer of a whole Arrow batch and find words, word hashes and word sequences
with array arithmetic.  A word's hash is a polynomial over random byte values
modulo 2**64, so the hash of any byte range comes from one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts scanned at a time: small enough that the arrays over its bytes stay in the processor's cache.
CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


@dataclass
class Words:
    """Words of a run of texts: ``text`` is the row of each word, ``start``/``end`` its bytes in ``data``."""

    first_text: int
    n_texts: int
    data: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def utf8_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, end to end, and the offset of each text; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()) if not pa.types.is_large_binary(column.type) else column
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, CHUNK_BYTES + 1)
        up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _powers, _inverse_powers = np.cumprod(up), np.cumprod(down)
    return _powers, _inverse_powers


def running_hash(data: np.ndarray) -> np.ndarray:
    """Sums that give the hash of any byte range through :func:`range_hash`."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(len(data))[0][: len(data)], out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (sums[end] - sums[start]) * powers(len(sums))[1][start]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


#: A scattered odd value for each byte.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)


def text_runs(offsets: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive runs of texts of at most ``chunk_bytes`` together; a longer text is a run of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def scan_words(column: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = True) -> Iterator[Words]:
    """The words between ``separators`` (a table of 256 flags), ASCII letters lower-cased, run by run."""
    data, offsets = utf8_buffers(column)
    for first, last in text_runs(offsets):
        part = data[offsets[first] : offsets[last]]
        bounds = offsets[first : last + 1] - offsets[first]
        if lower:
            part = ASCII_LOWER[part]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~separators[part]
        opens = inside[1:-1] & ~inside[:-2]
        closes = inside[1:-1] & ~inside[2:]
        filled = bounds[:-1][bounds[:-1] < bounds[1:]]
        opens[filled] = inside[1:-1][filled]
        later = filled[filled > 0] - 1
        closes[later] = inside[1:-1][later]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        text = np.searchsorted(bounds, start, "right") - 1
        yield Words(first, last - first, part, text, start, end, range_hash(running_hash(part), start, end))
