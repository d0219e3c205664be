"""Suffix array construction by prefix doubling."""

from __future__ import annotations

import numpy as np

from terrace.llm.kernels.arrays import run_start_mask


def add_sentinels(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Terminate each sequence of non-negative symbols with a unique negative sentinel that no match can cross."""
    return np.insert(symbols, offsets[1:], -np.arange(1, len(offsets)))


def build_suffix_array(
    text: np.ndarray, depth: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``text`` and the one-based rank of the suffix at each position.

    If ``depth`` is set, only the first ``depth`` symbols are compared, and suffixes share a rank if
    and only if those symbols match. Each round sorts only the suffixes that are still tied.
    """
    size = len(text)
    depth = size if depth is None else depth
    suffix_array = np.argsort(text)
    keys = text[suffix_array]
    tied = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    prefix_length = 1
    while True:
        is_run_start = run_start_mask(keys)
        ranks[suffix_array[tied]] = (
            np.maximum.accumulate(np.where(is_run_start, tied, 0)) + 1
        )
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        if not len(tied) or prefix_length >= depth:
            return suffix_array, ranks[:-1]
        step = min(prefix_length, depth - prefix_length)
        suffixes = suffix_array[tied]
        keys = ranks[suffixes] << 32 | ranks.take(suffixes + step, mode="clip")
        order = np.argsort(keys)
        suffix_array[tied], keys = suffixes[order], keys[order]
        prefix_length += step
