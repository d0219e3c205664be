"""Whitespace tokenization of a batch of texts into byte spans."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from terrace.llm.kernels.arrays import (
    to_binary_array,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_SPACE = ord(" ")


class WordSpans:
    """Byte spans of words delimited by ASCII whitespace (space, and tab through carriage return).

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` spans the words ``offsets[t]:offsets[t + 1]``
    and the bytes ``byte_offsets[t]:byte_offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_offsets = flatten_bytes(texts)
        self._inside = (self.data != _SPACE) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[:-1] & self._inside[1:]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def spaced(self) -> pa.Array:
        """Return each word with one trailing space, so any n-gram is a contiguous slice of the buffer."""
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        in_word = np.ones(offsets[-1], bool)
        in_word[offsets[1:] - 1] = False
        data = np.full(offsets[-1], _SPACE, np.uint8)
        data[in_word] = self.data[self._inside]
        return to_binary_array(data, offsets)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based ids. Ids are only comparable within this batch."""
        return self.spaced().dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks and stable across batches."""
        lengths = self.ends - self.starts
        n_blocks = (lengths + 7) >> 3
        offsets = lengths_to_offsets(n_blocks)
        block_indices = concat_ranges(0, n_blocks)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        sliding_windows = np.ndarray(len(self.data), "<u8", padded, strides=1)
        blocks = sliding_windows[np.repeat(self.starts, n_blocks) + 8 * block_indices]
        blocks[offsets[1:] - 1] <<= (8 * (-lengths & 7)).view(np.uint64)
        return np.add.reduceat(
            mix64(blocks) * (2 * block_indices + 1).view(np.uint64), offsets[:-1]
        )
