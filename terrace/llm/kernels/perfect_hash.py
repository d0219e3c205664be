"""A minimal perfect hash function for 64-bit keys, based on BBHash (Limasset et al., 2017).

Each level is a bit vector with two slots per remaining key. Keys that don't collide set their bit;
colliding keys fall through to the next level. A key's index is the rank of its bit across all levels.
Each level places about 60% of its keys, so a lookup reads fewer than two levels on average.
"""

from __future__ import annotations

import numpy as np

from terrace.llm.kernels.arrays import mix64, lengths_to_offsets
from terrace.llm.kernels.bits import RankBitVector


class PerfectHash:
    """Maps ``n`` distinct keys to the indices 0 to ``n - 1`` without storing the keys."""

    def __init__(self, level_sizes: np.ndarray, bits: RankBitVector):
        self.level_sizes = level_sizes
        self.bits = bits

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for ``keys``. The result is independent of key order."""
        if (np.diff(np.sort(keys)) == 0).any():
            raise ValueError("a perfect hash needs distinct keys")
        levels: list[np.ndarray] = []
        while len(keys) or not levels:
            size = 2 * len(keys) + 1
            slots = _hash_to_slots(keys, len(levels), size)
            levels.append(np.bincount(slots, minlength=size) == 1)
            keys = keys[~levels[-1][slots]]
        return cls(
            np.array([len(level) for level in levels]),
            RankBitVector.pack(np.concatenate(levels)),
        )

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index. An unknown key maps to -1 or to another key's index."""
        indices = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, (start, size) in enumerate(
            zip(lengths_to_offsets(self.level_sizes), self.level_sizes)
        ):
            slots = start + _hash_to_slots(keys[unresolved], level, size)
            is_hit = self.bits.get(slots)
            indices[unresolved[is_hit]] = self.bits.rank(slots[is_hit])
            unresolved = unresolved[~is_hit]
            if not len(unresolved):
                break
        return indices


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        mix64(mix64(keys.view(np.uint64)) + np.uint64(level)) % np.uint64(size)
    ).view(np.int64)
