"""BPE merging as a deterministic transducer whose transitions output token counts.

A state is the *pending* suffix of the current piece: the bytes after the last token boundary that
further input cannot change. Reading a byte emits any tokens it finalizes. Merges never cross a
finalized boundary, so subsequent transitions depend only on the pending bytes.

The state space is far too large to enumerate, so transitions are compiled on first use and cached
in a fixed-size table, as in a lazy DFA regex engine.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

import numpy as np

from terrace.llm.kernels.arrays import lengths_to_offsets, prefix_scan, concat_ranges
from terrace.llm.kernels.merges import merge_pairs

# An input symbol is a byte, with the END_OF_PIECE flag set on the last byte of a piece. PAD fills gaps
# between pieces; it never occurs in valid UTF-8.
END_OF_PIECE = 0x100
PAD = 0xFF

# Prime, so that chunks of periodic input start at every phase and their maps reach a fixed point quickly.
CHUNK_BYTES = 127

_SYMBOL_BITS = 9
_TABLE_BITS = 22
_MOST_STRINGS = 400_000
_FIBONACCI_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class CountingTransducer:
    """Counts the tokens produced by BPE merging with ``ranks``. State 0 has no pending bytes."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._unfinished = {
            token[:length] for token in ranks for length in range(len(token))
        }
        self._forget()

    def count(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count of each text.

        Texts are split into chunks that run in lockstep. A prefix scan then composes the chunks'
        maps from entry state to exit state and token count, so a long text takes no more steps
        than a short one.
        """
        if len(self._pending) > _MOST_STRINGS:
            self._forget()
        lengths = np.diff(offsets)
        chunk_offsets = lengths_to_offsets(-(-lengths // CHUNK_BYTES))
        padded = np.full(chunk_offsets[-1] * CHUNK_BYTES, PAD, np.uint16)
        padded[concat_ranges(chunk_offsets[:-1] * CHUNK_BYTES, lengths)] = symbols
        chunk_maps = self._chunk_maps(padded.reshape(-1, CHUNK_BYTES))
        cumulative_counts = np.concatenate(
            [[0], prefix_scan(chunk_maps, _compose)[:, 0, 1]]
        )
        return np.diff(cumulative_counts[chunk_offsets])

    def _chunk_maps(self, chunks: np.ndarray) -> np.ndarray:
        """Map each entry state of each chunk to the next chunk's entry index and the emitted token count.

        Entry 0 is always state 0. The other entries are the previous chunk's possible exit states,
        added until a fixed point is reached. Most chunks have two entries.
        """
        runs = np.full((len(chunks), 2, 3), -1)
        n_entries = np.zeros(len(chunks), np.int64)
        chunk_ids = np.arange(len(chunks))
        states = np.zeros(len(chunks), np.int64)
        while len(chunk_ids):
            if n_entries[chunk_ids].max() == runs.shape[1]:
                runs = np.concatenate([runs, np.full_like(runs, -1)], axis=1)
            exit_states, token_counts = self._run(chunks[chunk_ids], states)
            runs[chunk_ids, n_entries[chunk_ids]] = np.stack(
                [states, exit_states, token_counts], axis=1
            )
            n_entries[chunk_ids] += 1
            chunk_ids = chunk_ids[exit_states > 0] + 1
            states = exit_states[exit_states > 0]
            is_new = (runs[chunk_ids, :, 0] != states[:, None]).all(axis=1)
            chunk_ids = chunk_ids[is_new]
            states = states[is_new]

        next_entries = np.zeros(runs.shape[:2], np.int64)
        for entry in range(1, n_entries.max(initial=0)):
            next_entries[:-1][runs[:-1, :, 1] == runs[1:, entry, :1]] = entry
        return np.stack([next_entries, runs[..., 2]], axis=2)

    def _run(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all chunks in lockstep from ``states`` and return their exit states and token counts."""
        token_counts = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            transitions = self._moves(states << _SYMBOL_BITS | symbols)
            states = transitions >> 32
            token_counts += transitions & 0xFFFFFFFF
        return states, token_counts

    def _moves(self, keys: np.ndarray) -> np.ndarray:
        """Look up transitions by packed (state, symbol) key, compiling and caching any misses."""
        slots = (keys.view(np.uint64) * _FIBONACCI_MULTIPLIER >> 64 - _TABLE_BITS).view(
            np.int64
        )
        cached_keys, transitions = self._table.take(slots, axis=0).T
        misses = np.flatnonzero(cached_keys != keys)
        if len(misses):
            missing_keys = keys[misses].tolist()
            compiled = {
                key: self._compile(*divmod(key, 1 << _SYMBOL_BITS))
                for key in set(missing_keys)
            }
            transitions[misses] = [compiled[key] for key in missing_keys]
            self._table[slots[misses]] = np.stack(
                [keys[misses], transitions[misses]], axis=1
            )
        return transitions

    def _compile(self, state: int, symbol: int) -> int:
        """Compile a transition, packing the next state in the upper 32 bits and the token count in the lower."""
        if symbol == PAD:
            return 0
        buffer = self._pending[state] + bytes([symbol & 0xFF])
        final_boundaries = self._token_ends(buffer)
        if symbol & END_OF_PIECE:
            return final_boundaries.bit_count()
        # Later input may complete a token that begins at ``start``, in which case the preceding bytes merge
        # independently. A boundary is final only if it appears in every such tokenization.
        for start in range(len(buffer)):
            if final_boundaries and buffer[start:] in self._unfinished:
                final_boundaries &= self._token_ends(buffer[:start])
        pending = buffer[final_boundaries.bit_length() :]
        if pending not in self._state_of:
            self._state_of[pending] = len(self._pending)
            self._pending.append(pending)
        return self._state_of[pending] << 32 | final_boundaries.bit_count()

    def _token_ends(self, piece: bytes) -> int:
        """Return a bitmask marking the last byte of each token in ``piece``."""
        end_mask = self._known_ends.get(piece)
        if end_mask is None:
            if len(self._known_ends) > _MOST_STRINGS:
                self._known_ends.clear()
            token_lengths = map(len, merge_pairs(piece, self._ranks))
            end_mask = self._known_ends[piece] = sum(
                1 << end - 1 for end in accumulate(token_lengths)
            )
        return end_mask

    def _forget(self) -> None:
        self._pending = [b""]
        self._state_of = {b"": 0}
        self._known_ends: dict[bytes, int] = {}
        self._table = np.full((1 << _TABLE_BITS, 2), -1)


def _compose(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Compose the maps of two consecutive chunk ranges, summing their token counts."""
    composed = np.take_along_axis(later, earlier[..., :1], axis=1)
    composed[..., 1] += earlier[..., 1]
    return composed
