"""64-bit hashes of the words of whole texts, computed for many texts at once.

Words are runs of bytes other than ASCII white space (space and 0x09 to 0x0D), with A-Z lower-cased.
A batch of texts is one byte buffer, so hashing is a few numpy passes over it instead of a loop over
words.  Texts are taken in slices of a few megabytes to keep memory flat; a longer text is a slice of
its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C55
_INVERSE = pow(_BASE, -1, 1 << 64)

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


class Words(NamedTuple):
    """The words of consecutive texts: word i of the slice is bytes start[i]:end[i] of text row[i]."""

    first_row: int
    n_rows: int
    hashes: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    running: np.ndarray

    def counts(self) -> np.ndarray:
        """How many words each text has."""
        return np.diff(self.bounds)

    def beginnings(self, length: int) -> np.ndarray:
        """Hashes of the words' first ``length`` bytes, or of all of a shorter word."""
        return _span_hashes(self.running, self.start, np.minimum(self.end, self.start + length))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        while len(self.up) < n:
            size = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(_BASE, size, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(_INVERSE, size, 1 << 64))])


_POWERS = _Powers()


def _span_hashes(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte spans, from the running sum of byte values times powers of the base."""
    return mix((running[end] - running[start]) * _POWERS.down[start] + (end - start).astype(np.uint64))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text in them; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), offsets


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges holding at most ``limit`` bytes, or one longer text."""
    row, n = 0, len(offsets) - 1
    while row < n:
        stop = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        stop = min(max(stop, row + 1), n)
        yield row, stop
        row = stop


def word_slices(column: pa.Array) -> Iterator[Words]:
    """Hash the words of every text of a column, slice by slice."""
    data, offsets = text_buffer(column)
    for row, stop in slices(offsets):
        text = _FOLD[data[offsets[row] : offsets[stop]]]
        cuts = offsets[row : stop + 1] - offsets[row]
        n = len(text)
        inside = np.zeros(n + 2, dtype=bool)
        np.logical_not(_SPACE[text], out=inside[1:-1])
        fresh = np.zeros(n + 1, dtype=bool)
        fresh[cuts] = True
        start = np.flatnonzero(inside[1:] & (~inside[:-1] | fresh))
        end = np.flatnonzero(inside[:-1] & (~inside[1:] | fresh))
        _POWERS.reach(n + 1)
        running = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * _POWERS.up[:n], out=running[1:])
        yield Words(row, stop - row, _span_hashes(running, start, end), np.searchsorted(start, cuts), start, end, running)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word sequences of ``size`` words, and where each text's begin.

    A text with fewer words has its whole sequence as its only shingle; one without words has none.
    """
    counts = words.counts()
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    row = np.repeat(np.arange(words.n_rows), per_text)
    at = words.bounds[:-1][row] + np.arange(bounds[-1]) - bounds[:-1][row]
    length = np.minimum(counts, size)[row]
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        more = k < length
        step = words.hashes[np.where(more, at + k, at)]
        out = np.where(more, mix(out * np.uint64(3) + step), out)
    return out, bounds


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every ``length`` consecutive values."""
    n = len(values)
    if n < length:
        return np.zeros(0, dtype=np.uint64)
    _POWERS.reach(n + 1)
    running = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * _POWERS.up[:n], out=running[1:])
    start = np.arange(n - length + 1)
    return _span_hashes(running, start, start + length)


def distinct_per_text(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values, sorted, and where each text's begin."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    keep = np.ones(len(values), dtype=bool)
    keep[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    values, row = values[keep], row[keep]
    return values, np.searchsorted(row, np.arange(len(bounds)))
