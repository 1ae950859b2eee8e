"""Hashes of words and byte strings, for all texts of an Arrow batch at once.

A prefix sum of weighted byte values gives the hash of any stretch of bytes by
one subtraction and one product, so neither words nor windows are cut out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_values = np.random.default_rng(20_020_630).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_folded = _values.copy()
_folded[65:91] = _values[97:123]  # A-Z count as a-z
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_upto(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) <= n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n + 1, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


class Stretches:
    """Hashes of stretches ``[start, end)`` of one run of bytes."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        forth, self.back = _powers_upto(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_folded if fold_case else _values)[data] * forth[:len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def windows(self, size: int) -> np.ndarray:
        """The hash of every stretch of ``size`` bytes, by its start."""
        n = max(0, len(self.sums) - size)
        return mixed((self.sums[size:] - self.sums[:n]) * self.back[:n]) if n else np.zeros(0, np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column in one run, and where each text starts (and the last ends); NULL is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return (data[offsets[0]:offsets[-1]], offsets - offsets[0]) if len(column) else (data[:0], np.zeros(1, np.int64))
