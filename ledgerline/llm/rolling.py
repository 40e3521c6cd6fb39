"""Hashes of many substrings of a byte text at once."""

from __future__ import annotations

import numpy as np

_rng = np.random.Generator(np.random.PCG64(20_240_501))
_BYTES = _rng.integers(1, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out, dtype=np.uint64)


class Substrings:
    """Prefix sums of one polynomial in the text's bytes; equal substrings hash alike wherever they stand."""

    powers = _powers(_BASE, 1 << 16)
    inverses = _powers(_INVERSE, 1 << 16)

    def __init__(self, raw: bytes):
        data = np.frombuffer(raw, np.uint8)
        if len(data) >= len(Substrings.powers):
            Substrings.powers = _powers(_BASE, 2 * len(data) + 2)
            Substrings.inverses = _powers(_INVERSE, 2 * len(data) + 2)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * self.powers[:len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the substrings from ``starts`` to ``ends`` (exclusive)."""
        h = (self.sums[ends] - self.sums[starts]) * self.inverses[starts]
        h = (h ^ (h >> np.uint64(32))) * _MIX
        h = (h ^ (h >> np.uint64(32))) * _MIX
        return h ^ (h >> np.uint64(32))


def word_bounds(words: list) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of words in their text joined by single bytes."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    return ends - lengths, ends
