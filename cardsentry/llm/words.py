"""Words of a text column as hash arrays, computed over whole Arrow buffers.

A word is a run of bytes other than ASCII white space. UTF-8 never uses those
bytes inside other characters, so words can be cut on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES_AT_ONCE = 1 << 19
ROWS_AT_ONCE = 512
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: np.uint64, count: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes: differences of a running polynomial."""
        running = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * powers(_BASE, len(self.data)), out=running[1:])
        return mix((running[self.ends] - running[self.starts]) * powers(_INVERSE, len(self.data) + 1)[self.starts])


def strings(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The column as one array of large strings, nulls as empty texts."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return pc.fill_null(column.cast(pa.large_string()), "")


def cut(column: pa.Array) -> Words:
    """Cut all texts of a column without nulls into words."""
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    solid = ~_SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]  # words end with their text
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    starts = np.flatnonzero(first)
    return Words(data, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def pieces(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """A batch's texts in pieces of some hundred rows with the number of their first row; bounds what is copied at once."""
    for start in range(0, len(column), ROWS_AT_ONCE):
        yield start, strings(column.slice(start, ROWS_AT_ONCE))
    pa.default_memory_pool().release_unused()


def portions(column: pa.Array, most_bytes: int = BYTES_AT_ONCE) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``most_bytes`` of text each; a longer text stands alone."""
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1)
        yield start, end
        start = end


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the bounds of each text's runs.

    A text with fewer words has one run, all of its words; one without has none.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(runs)])
    place = np.repeat(bounds[:-1] - out_bounds[:-1], runs) + np.arange(out_bounds[-1])
    total = np.zeros(len(place), np.uint64)
    length = np.repeat(np.minimum(counts, size), runs)
    for k in range(size):
        inside = length > k
        word = hashes[np.minimum(place + k, len(hashes) - 1)] if len(hashes) else hashes
        total = np.where(inside, total * _BASE + word, total)
    return mix(total + length.astype(np.uint64)), out_bounds
