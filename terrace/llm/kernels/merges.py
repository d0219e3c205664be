"""Scalar and vectorized BPE merging, with a cache that keeps merging off the hot path."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from terrace.llm.kernels.arrays import flatten_bytes, to_list_array

CACHE_BYTES = 96 << 20
ID_LIST_TYPE = pa.list_(pa.int32())

# Longer pieces are merged individually, since the vectorized cost is quadratic in the matrix width.
_MAX_VECTORIZED_WIDTH = 32
_NO_RANK = np.iinfo(np.int32).max


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Merge adjacent tokens in rank order, leftmost first on ties, until no pair has a rank.

    A heap of candidate pairs keeps the cost at O(n log n) for very long pieces.
    """
    size, get_rank = len(piece), ranks.get
    token_ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = token_ends[start]
        if not middle or token_ends[middle] != end:
            continue
        token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heappush(heap, (rank, prev_starts[start], end))
        if (
            end < size
            and (rank := get_rank(piece[start : token_ends[end]])) is not None
        ):
            heappush(heap, (rank, start, token_ends[end]))
    return [piece[start:end] for start, end in enumerate(token_ends[:size]) if end]


class PairMerger:
    """Vectorized equivalent of ``merge_pairs`` for a batch of pieces. A token's id is its rank.

    Pieces of equal length form the rows of a token id matrix. Merging one pair per row removes a column,
    so pieces of the next shorter length can be appended. A row is removed once it has no mergeable pair.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pairs = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        pair_keys, merged_ids = np.array([*pairs, (np.iinfo(np.int64).max, _NO_RANK)]).T
        order = np.argsort(pair_keys)
        self._pairs = pair_keys[order]
        self._merged = merged_ids[order].astype(np.int32)

    def ids(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece. Pieces must be non-empty."""
        data, offsets = flatten_bytes(pieces)
        lengths = np.diff(offsets)
        result_indices = [np.flatnonzero(lengths > _MAX_VECTORIZED_WIDTH)]
        long_piece_tokens = (
            merge_pairs(piece, self._ranks)
            for piece in pieces.take(result_indices[0]).to_pylist()
        )
        results = [
            pa.array(
                [
                    [self._ranks[token] for token in tokens]
                    for tokens in long_piece_tokens
                ],
                ID_LIST_TYPE,
            )
        ]

        # A column of padding on either side gives every id two neighbours.
        rows = np.empty(0, np.int64)
        ids = np.empty((0, _MAX_VECTORIZED_WIDTH + 2), np.int32)
        ranks = ids[:, 1:]
        for width in range(_MAX_VECTORIZED_WIDTH, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            new_ids = np.full((len(new_rows), width + 2), _NO_RANK, np.int32)
            new_ids[:, 1:-1] = self._byte_ids[
                data[offsets[new_rows, None] + np.arange(width)]
            ]
            rows = np.append(rows, new_rows)
            ids = np.vstack([ids, new_ids])
            ranks = np.vstack([ranks, self._rank_of(new_ids[:, :-1], new_ids[:, 1:])])
            done = ranks.min(axis=1) == _NO_RANK
            result_indices.append(rows[done])
            results.append(
                to_list_array(
                    ids[done, 1:-1].ravel(), width * np.arange(done.sum() + 1)
                )
            )
            rows, (ids, ranks) = rows[~done], self._merge_once(ids[~done], ranks[~done])
        return pa.concat_arrays(results).take(
            np.argsort(np.concatenate(result_indices))
        )

    def _merge_once(
        self, ids: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-rank pair in each row of ``ids``. ``ranks`` holds the rank of each adjacent pair."""
        (n_rows, width), rows, best = (
            ranks.shape,
            np.arange(len(ranks)),
            ranks.argmin(axis=1),
        )
        merged_ids = ranks[rows, best]
        ids = np.delete(ids, rows * (width + 1) + best).reshape(n_rows, width)
        ranks = np.delete(ranks, rows * width + best).reshape(n_rows, width - 1)
        ids[rows, best] = merged_ids
        ranks[rows, best - 1] = self._rank_of(ids[rows, best - 1], merged_ids)
        ranks[rows, best] = self._rank_of(merged_ids, ids[rows, best + 1])
        return ids, ranks

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], _NO_RANK
        )


class PieceCache:
    """A size-bounded cache of token ids by piece, backed by two Arrow arrays.

    ``encode`` maps a binary array of pieces to an array of ``ID_LIST_TYPE``. A full cache
    evicts its newer half, since frequent pieces tend to appear early.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], most_bytes: int = CACHE_BYTES
    ):
        self._encode = encode
        self._most_bytes = most_bytes
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], ID_LIST_TYPE)

    def ids(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece, encoding and caching any misses."""
        dict_array = pieces.dictionary_encode()
        dict_indices = pc.index_in(self._pieces, value_set=dict_array.dictionary)
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices.drop_null().to_numpy()] = np.flatnonzero(
            dict_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))

        new_pieces = dict_array.dictionary.take(misses)
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._ids = pa.concat_arrays([self._ids, self._encode(new_pieces)])
        token_ids = self._ids.take(cache_indices).take(dict_array.indices)
        while self._pieces.nbytes + self._ids.nbytes > self._most_bytes:
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        return token_ids
