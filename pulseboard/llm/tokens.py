"""Words of many texts at once: NumPy passes over the bytes of an Arrow string column.

Tasks that look at every word of a corpus read texts as Arrow batches and work
on whole arrays, a few megabytes at a time, so neither a Python loop per word
nor a large temporary array is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def odd_numbers(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit multipliers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


_BYTE_VALUE = mix(odd_numbers(256, 11))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and where each text starts (null: empty)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def pieces(batches: Iterator[pa.RecordBatch], text: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` bytes of ``text``; a longer text has a slice of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, first = np.cumsum(lengths.astype(np.int64)), 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(first, last - first)
            first = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes; spans are non-empty, ordered and do not overlap.

    Each byte's value is multiplied by a random number for its place.  Powers of
    one number would give some long regular texts the same hash.
    """
    lengths = ends - starts
    if not len(lengths):
        return np.zeros(0, np.uint64)
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    inside = np.arange(lengths.sum()) - np.repeat(first, lengths)
    terms = _BYTE_VALUE[data[inside + np.repeat(starts, lengths)]] * odd_numbers(int(lengths.max()), 13)[inside]
    return mix(np.add.reduceat(terms, first) + lengths.astype(np.uint64))


@dataclass
class Words:
    """Words in reading order: their hashes, and the first word of each text (one more entry at the end)."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words(column: pa.Array) -> Words:
    """Words are runs of characters other than ASCII white space."""
    data, at = text_bytes(column)
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64))
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = at[:-1][at[:-1] < at[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    stops = np.flatnonzero(~inside)
    after = np.searchsorted(stops, starts)
    space = np.append(stops, len(data))[after]
    text_end = at[np.searchsorted(at, starts, side="right")]
    return Words(span_hashes(data, starts, np.minimum(space, text_end)), np.searchsorted(starts, at))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the first shingle of each text (one more entry at the end)."""
    h, n = found.hashes, np.maximum(found.counts - size + 1, 0)
    first = np.concatenate([[0], np.cumsum(n)])
    if not first[-1]:
        return np.zeros(0, np.uint64), first
    at = np.arange(first[-1]) + np.repeat(found.first[:-1] - first[:-1], n)
    total = np.zeros(len(at), np.uint64)
    for k, factor in enumerate(odd_numbers(size, 23)):
        total += h[at + k] * factor
    return mix(total), first


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each text's values; 0 where a text has none."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    return total[first[1:]] - total[first[:-1]]
