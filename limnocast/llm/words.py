"""Words of many texts at once: positions and 64-bit hashes in NumPy arrays.

A word is a maximal run of bytes other than space and 0x09-0x0D, which in
UTF-8 equals a run of characters other than these six.  The functions work on
Arrow string columns inside Spark tasks; a slice of texts is processed at a
time, so memory follows the longest text and not the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The arrays made for a slice take up to a hundred times its size, in every Python worker.
SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_rng = np.random.default_rng(20240229)
_EXACT = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = _EXACT.copy()
_LOWER[65:91] = _EXACT[97:123]
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of an odd base modulo 2**64, and their inverses; kept for slices of usual size."""
    global _powers, _inverses

    def powers(base: int, size: int) -> np.ndarray:
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    if n > SLICE_BYTES + 1:
        return powers(_BASE, n), powers(pow(_BASE, -1, 2**64), n)
    if len(_powers) < n:
        _powers, _inverses = powers(_BASE, SLICE_BYTES + 1), powers(pow(_BASE, -1, 2**64), SLICE_BYTES + 1)
    return _powers[:n], _inverses[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """The words of a slice of texts, in order of appearance.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and ``end``
    are byte positions in ``data``, where text ``i`` begins at ``offsets[i]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (index of the first text, bytes, offsets) for slices of about
    ``max_bytes``; a longer text is a slice of its own.  NULL counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def span_hashes(data: np.ndarray, ignore_case: bool = False) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the bytes ``data[start:end]`` for arrays of starts and ends; equal
    bytes hash alike, in whatever data they stand.  ``ignore_case`` folds A-Z."""
    n = len(data)
    powers, inverses = _power_tables(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_LOWER if ignore_case else _EXACT)[data] * powers[:n], out=sums[1:])
    return lambda start, end: mix((sums[end] - sums[start]) * inverses[start])


def split_words(data: np.ndarray, offsets: np.ndarray, ignore_case: bool = False) -> Words:
    """Finds and hashes the words of one slice; ``ignore_case`` folds A-Z."""
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    starts[edges] |= inside[1:-1][edges]
    ends[edges - 1] |= inside[1:-1][edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = span_hashes(data, ignore_case)(start, end)
    return Words(data, offsets, start, end, hashes, np.searchsorted(start, offsets))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of ``size`` consecutive words; fewer words: one
    hash of the whole sequence, none of no word."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    out = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
    for k in range(size):
        out = mix(out + np.uint64(0x632BE59BD9B4E019)) ^ hashes[k : k + len(out)]
    return mix(out)
