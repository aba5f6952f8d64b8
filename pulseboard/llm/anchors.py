"""Anchors: every string of a given length belongs to one place inside it, which equal strings have in common."""

from __future__ import annotations

import numpy as np

from pulseboard.llm.tokens import mix, odd_numbers

#: Bytes of a repeated string, and of an anchor.
LENGTH = 100
GRAM = 40

_BYTES = mix(odd_numbers(256, 97))
_BASE = 0x9E3779B97F4A7C15
#: Bytes by which common surroundings of an anchor are widened at a time.
STEP = 10
#: Bytes of text that are searched at a time, but for longer texts.
PIECE = 1 << 19
_SHORT = PIECE + 1


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers of 0 to n - 1, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _SHORT), _powers(pow(_BASE, -1, 1 << 64), _SHORT)


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums over the bytes before each place, and the factors that make a difference of two sums a string's hash."""
    n = len(data) + 1
    up, down = (_UP, _DOWN) if n <= _SHORT else (_powers(_BASE, n), _powers(int(_DOWN[1]), n))
    sums = np.zeros(n, np.uint64)
    np.cumsum(_BYTES[data] * up[: n - 1], out=sums[1:])
    return sums, down


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (size - width)], values[size - width :]) if size > width else values


def find_anchors(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of texts that lie end to end between ``edges``: ``gram, around, first, count``.

    The anchor of a string of ``LENGTH`` bytes is the first of its strings of
    ``GRAM`` bytes with the least hash.  The strings of one anchor start at
    ``count`` neighbouring places from ``first`` on.  ``gram`` is the anchor's
    hash, ``around`` that of all bytes of its strings.
    """
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    sums, down = _sums(data)
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[: len(data) - GRAM + 1])
    half = np.uint64(32)
    ranked = (grams >> half << half) | np.arange(len(grams), dtype=np.uint64)
    at = (_least(ranked, LENGTH - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.union1d(np.flatnonzero(np.diff(at, prepend=-1)), edges[edges < len(at)])
    # Strings that would reach into the next text are none.
    text_end = edges[np.searchsorted(edges, first, side="right")]
    count = np.minimum(np.append(first[1:], len(at)), text_end - LENGTH + 1) - first
    first, count = first[count > 0], count[count > 0]
    end = first + count + LENGTH - 1
    around = mix((sums[end] - sums[first]) * down[first] + count.astype(np.uint64))
    return grams[at[first]], around, first, count


def common_parts(data: np.ndarray, ends: np.ndarray, gram: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From where to where in ``data`` each row may share strings with other rows of its group.

    Rows lie end to end up to ``ends``; those of one group have the anchor
    ``gram`` in common.  A row is followed from its anchor to both sides while
    another row goes on alike.  This is tested every ``STEP`` bytes, so a part
    may be a little too wide, but never leaves out a shared string.
    """
    sums, down = _sums(data)
    begins = np.append(0, ends[:-1])
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[: len(data) - GRAM + 1])
    found = np.flatnonzero(grams == np.repeat(gram, ends - begins)[: len(grams)])
    anchor = found[np.searchsorted(found, begins)]
    own, reach = mix(group.astype(np.uint64)), []
    for left, room in ((1, anchor - begins), (0, ends - anchor - GRAM)):
        far, alike = np.zeros(len(ends), np.int64), np.arange(len(ends))
        for width in range(0, LENGTH - GRAM + 1, STEP):
            alike = alike[room[alike] >= width]
            start = anchor[alike] - left * width
            _, kind, times = np.unique(
                mix((sums[start + GRAM + width] - sums[start]) * down[start] + own[alike]), return_inverse=True, return_counts=True
            )
            alike = alike[times[kind] > 1]
            far[alike] = np.minimum(room[alike], width + STEP - 1)
        reach.append(far)
    return anchor - reach[0], anchor + GRAM + reach[1]
