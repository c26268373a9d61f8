"""Word and shingle hashes of Arrow text columns, computed on the bytes of many texts at once.

The hash of a word is a polynomial over its bytes, read off the running sum of
``value[byte] * BASE ** position``: the difference of two running sums, times a
power of the inverse base, is the same wherever the word stands. Hashes have 64
bits; two different shingles in a hundred million agree with odds under 1 in 1000.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
# Texts are hashed in slices of about this many bytes, which take 30 times as much memory.
SLICE_BYTES = 500_000

_random = np.random.default_rng(5)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]  # A-Z like a-z
WHITE = np.zeros(256, bool)
WHITE[[32, *range(9, 14)]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, number of rows, bytes, row offsets into them) of consecutive parts; null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end - row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n + 1, base, np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 to base ** n. Kept for slices of the usual size, computed anew for longer texts."""
    return _powers(int(base), SLICE_BYTES)[: n + 1] if n <= SLICE_BYTES else _powers.__wrapped__(int(base), n)


def word_hashes(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, A-Z lower-cased, and the number of words of each row.

    ``between`` says of each byte value whether it parts words; by default white space does.
    """
    inside = ~between[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] |= inside[edges]
    last[edges - 1] |= inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(FOLDED_VALUES[data] * powers(BASE, len(data))[:-1], out=sums[1:])
    h = (sums[end] - sums[start]) * powers(INVERSE, len(data))[start]
    return mixed(h), np.diff(np.searchsorted(start, offsets))


def shingle_sets(
    data: np.ndarray, offsets: np.ndarray, k: int, order: Callable[[np.ndarray], np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct k-word shingle hashes of each row, one row after the other, and their numbers.

    A row of fewer words has its whole sequence as one shingle, a row without words none.
    ``order`` may turn the hashes into other keys, so that they sort as wanted.
    """
    words, counts = word_hashes(data, offsets)
    n = len(words)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    row = np.repeat(np.arange(len(counts)), counts)
    left = firsts[1:][row] - np.arange(n)  # words from here to the end of the row
    scale = powers(BASE, k)
    h = np.zeros(n, np.uint64)
    for i in range(min(k, n)):
        h[: n - i] += np.where(left[: n - i] > i, words[i:] * scale[i + 1], np.uint64(0))
    whole = np.zeros(n, bool)
    whole[firsts[:-1][(counts > 0) & (counts < k)]] = True
    use = (left >= k) | whole
    h, row = mixed(h[use]), row[use]
    h = order(h) if order else h
    edges = np.searchsorted(row, np.arange(len(counts) + 1))
    for start, end in zip(edges[:-1], edges[1:]):
        h[start:end].sort()
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
    return h[new], np.bincount(row[new], minlength=len(counts))
