"""Hashes of byte windows, for all windows of a buffer at once."""

from __future__ import annotations

import numpy as np

_rng = np.random.default_rng(7)
#: One random number per byte value, and an odd base with its inverse modulo 2**64.
BYTE_CODES = _rng.integers(0, 1 << 64, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0xD6E8FEB86659FD93)
SHIFT = np.uint64(32)


class WindowHasher:
    """Hashes any window of a buffer from prefix sums of code[byte] * BASE**position, modulo 2**64."""

    def __init__(self) -> None:
        self._powers = np.ones(1, np.uint64)
        self._inverses = np.ones(1, np.uint64)

    def load(self, data: np.ndarray) -> None:
        """Take a new buffer of bytes (uint8)."""
        if len(self._powers) <= len(data):
            steps = np.full(2 * len(data) + 1, BASE, np.uint64), np.full(2 * len(data) + 1, INVERSE, np.uint64)
            steps[0][0] = steps[1][0] = 1
            self._powers, self._inverses = np.cumprod(steps[0]), np.cumprod(steps[1])
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * self._powers[: len(data)], out=self._sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the windows from ``start`` to before ``end``."""
        return self._mixed((self._sums[end] - self._sums[start]) * self._inverses[start])

    def rolling(self, size: int) -> np.ndarray:
        """Hashes of every window of ``size`` bytes, by start."""
        count = max(0, len(self._sums) - size)
        return self._mixed((self._sums[size:] - self._sums[:count]) * self._inverses[:count])

    @staticmethod
    def _mixed(x: np.ndarray) -> np.ndarray:
        x ^= x >> SHIFT
        x *= MIX
        x ^= x >> SHIFT
        return x
