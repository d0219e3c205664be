"""Bit vectors with constant-time rank queries."""

from __future__ import annotations

import numpy as np


class RankBitVector:
    """A bit vector that stores each 32-bit block with the popcount before it, so rank takes one lookup."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells

    @classmethod
    def pack(cls, mask: np.ndarray) -> RankBitVector:
        """Pack a boolean array into a bit vector."""
        padded = np.zeros(32 * (len(mask) // 32 + 1), bool)
        padded[: len(mask)] = mask
        bits = np.packbits(padded, bitorder="little").view("<u4")
        popcounts = np.bitwise_count(bits)
        return cls((np.cumsum(popcounts, dtype=np.int64) - popcounts) << 32 | bits)

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return self.cells.take(positions >> 5) >> (positions & 31) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position. A position may equal the vector's length."""
        cells = self.cells.take(positions >> 5)
        return (cells >> 32) + np.bitwise_count(cells & (1 << (positions & 31)) - 1)
