"""An FM-index (Ferragina and Manzini, 2000) over word sequences tagged with document ids."""

from __future__ import annotations

import numpy as np

from terrace.llm.kernels.arrays import run_start_mask, lengths_to_offsets
from terrace.llm.kernels.bits import RankBitVector
from terrace.llm.kernels.suffix_array import add_sentinels, build_suffix_array


class WaveletTree:
    """A symbol sequence stored in the wavelet matrix layout, with one bit vector per symbol bit."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for bit in reversed(range((alphabet_size - 1).bit_length())):
            is_set = symbols & 1 << bit != 0
            self._levels.append(
                (
                    bit,
                    RankBitVector.pack(is_set),
                    len(is_set) - np.count_nonzero(is_set),
                )
            )
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        run_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position(s). Every symbol must occur in the sequence."""
        for bit, bit_vector, n_zeros in self._levels:
            rank1 = bit_vector.rank(positions)
            rank0 = positions - rank1
            positions = rank0 + (symbols >> bit & 1) * (n_zeros + rank1 - rank0)
        return positions - self._leaf_starts[symbols]


class RangeMinimum:
    """Range minimum queries backed by a bottom-up segment tree."""

    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def least(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each range ``[start, end)``, or the int64 maximum for an empty range."""
        minima = np.full(len(starts), np.iinfo(np.int64).max)
        query_ids = np.arange(len(starts))
        for values in self._levels:
            active = np.flatnonzero(starts < ends)
            if not len(active):
                break
            query_ids = query_ids[active]
            starts = starts[active]
            ends = ends[active]
            minima[query_ids] = np.minimum(
                minima[query_ids], np.minimum(values[starts], values[ends - 1])
            )
            starts, ends = (starts + 1) >> 1, ends >> 1
        return minima


class FmIndex:
    """An index for finding word sequences and the lowest document id that contains them.

    Stores only the Burrows-Wheeler transform, in a wavelet tree, and the document id of each sorted
    suffix. The text and suffix array are discarded. Words are zero-based integer ids.
    """

    def __init__(self, word_ids: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray):
        text = add_sentinels(word_ids, offsets)
        suffix_array, _ = build_suffix_array(text)
        bwt = np.maximum(text[suffix_array - 1] + 1, 0)
        self._first_rows = lengths_to_offsets(np.bincount(bwt))
        self._transform = WaveletTree(bwt, len(self._first_rows) - 1)
        self._doc_ids = RangeMinimum(
            np.repeat(doc_ids, np.diff(offsets) + 1)[suffix_array]
        )

    def matching_statistics(
        self,
        word_ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        doc_id_limits: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest matching suffix of each ``word_ids[start:end]``.

        Only documents with an id below the query's entry in ``doc_id_limits`` can match. All backward
        searches run in lockstep. Each tracks the suffix array interval of its current match and stops
        when that interval has no eligible document. Slices must be non-empty and contain only indexed words.
        """
        lengths = np.zeros(len(ends), np.int64)
        query_ids = np.arange(len(ends))
        symbols = word_ids[ends - 1] + 1
        intervals = self._first_rows[np.stack([symbols, symbols + 1])]
        while len(query_ids):
            matched = self._doc_ids.least(*intervals) < doc_id_limits[query_ids]
            lengths[query_ids] += matched
            match_starts = ends[query_ids] - lengths[query_ids]
            active = np.flatnonzero(matched & (match_starts > starts[query_ids]))
            query_ids = query_ids[active]
            symbols = word_ids[match_starts[active] - 1].astype(np.int64) + 1
            intervals = self._first_rows[symbols] + self._transform.rank(
                symbols, intervals.take(active, axis=1)
            )
        return lengths
