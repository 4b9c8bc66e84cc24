"""Texts of an Arrow batch as numpy arrays: bytes, hashed words, windows.

A batch keeps its texts in one buffer, so splitting and hashing the words of
thousands of texts takes a few array operations instead of a loop. Work is
done in parts of a few megabytes to bound memory; a longer text is a part of
its own. Null texts are empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PART_BYTES = 2 << 20

# A-Z to a-z; all other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes outside words, for words cut at ASCII white space only.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: The same for words of letters and digits; all beyond ASCII are in words.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def parts(column: pa.Array, part_bytes: int = PART_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """`first, bounds, data` for consecutive parts of a string column: text
    `first + i` is `data[bounds[i]:bounds[i + 1]]`."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    bounds = np.frombuffer(column.buffers()[1], width, len(column) + 1, column.offset * width().itemsize).astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + part_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, bounds[first : last + 1] - bounds[first], data[bounds[first] : bounds[last]]
        first = last


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    return np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, PART_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_places(bounds: np.ndarray, data: np.ndarray, outside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """`starts, ends, word_bounds` of the words of a part: text `i` has the
    words `word_bounds[i]` to `word_bounds[i + 1]`. `outside` tells for each
    byte value whether it separates words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~outside[data]
    before, after = inside[:-1].copy(), inside[1:].copy()
    before[bounds] = False
    after[bounds] = False
    starts = np.flatnonzero(inside[1:] & ~before)
    ends = np.flatnonzero(inside[:-1] & ~after)
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words, with A-Z lower-cased."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_symbols()[LOWER[data]] * _power(_FACTOR, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(data) + 1)[starts])


def windows(hashes: np.ndarray, word_bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words within a text, and the bounds of
    the texts' runs in them."""
    n = np.maximum(np.diff(word_bounds) - width + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(n)])
    if not bounds[-1]:
        return np.zeros(0, np.uint64), bounds
    at = np.arange(bounds[-1]) + np.repeat(word_bounds[:-1] - bounds[:-1], n)
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        total = total * np.uint64(_FACTOR) + hashes[at + k]
    return mix(total), bounds
