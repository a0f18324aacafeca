"""Fingerprints of every fixed-length byte window, vectorised."""

from __future__ import annotations

import numpy as np

_MIX = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SLICE = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WindowHash:
    """64-bit fingerprints of all windows of ``length`` bytes, from running polynomial sums."""

    def __init__(self, length: int):
        self.length = length
        self._up = _powers(_BASE, _SLICE + length)
        self._down = _powers(pow(_BASE, -1, 2**64), _SLICE + 1)

    def __call__(self, data: np.ndarray) -> np.ndarray:
        n = len(data) - self.length + 1
        out = np.empty(max(n, 0), np.uint64)
        for at in range(0, n, _SLICE):
            m = min(_SLICE, n - at)
            part = _MIX[data[at : at + m + self.length - 1]]
            part *= self._up[: len(part)]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part, out=sums[1:])
            h = sums[self.length :] - sums[: m]
            h *= self._down[:m]
            out[at : at + m] = scramble(h)
        return out


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word, in place."""
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(29)
    return h
