"""Byte-level BPE encoding and decoding.

Each batch of texts is pre-tokenized into pieces in a single scan over its code points. The pieces
are slices of the batch's byte buffer. Results are cached per worker, so BPE merges run only on
cache misses. Every token retains its byte offset. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from terrace.llm.frames import select_id_and_text
from terrace.llm.kernels.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
)
from terrace.llm.kernels.merges import ID_LIST_TYPE, PairMerger, PieceCache
from terrace.llm.kernels.pretokenizer import Pretokenizer
from terrace.llm.tasks import Columns, WorkerSingleton, map_rows
from terrace.llm.vocabulary import read_ranks

# Each batch scans the entire cache once. Cache misses are cheap, so both sizes can be small.
_BATCH_BYTES = 2 << 20
_CACHE_BYTES = 16 << 20

_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


class Codec:
    """Encodes and decodes Arrow arrays. ``special_tokens`` get consecutive IDs after the highest rank."""

    def __init__(
        self, ranks: Mapping[bytes, int], special_tokens: Sequence[bytes] = ()
    ):
        token_to_id = {
            **ranks,
            **{
                token: i
                for i, token in enumerate(special_tokens, max(ranks.values()) + 1)
            },
        }
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        tokens = [
            id_to_token.get(token_id, _REPLACEMENT_BYTES)
            for token_id in range(max(id_to_token) + 2)
        ]
        self._tokens = pa.array(tokens, pa.large_binary())
        self._sizes = np.array([len(token) for token in tokens], np.int32)
        self._whole = pa.array(list(token_to_id), pa.large_binary())
        self._whole_ids = pa.array(
            [[token_id] for token_id in token_to_id.values()], ID_LIST_TYPE
        )
        self._pretokenizer = Pretokenizer(special_tokens)
        self._merger = PairMerger(ranks)
        self._cache = PieceCache(self._merge, _CACHE_BYTES)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        data, offsets = flatten_bytes(texts)
        boundaries = np.flatnonzero(self._pretokenizer.split(data, offsets)[0])
        ids, piece_offsets = flatten_lists(
            self._cache.ids(to_binary_array(data, boundaries))
        )
        return to_list_array(ids, piece_offsets[np.searchsorted(boundaries, offsets)])

    def offsets(self, id_lists: pa.Array) -> pa.Array:
        """Return the starting byte offset of each token within its text."""
        ids, offsets = flatten_lists(id_lists)
        starts = lengths_to_offsets(self._sizes[ids.to_numpy()])
        return to_list_array(
            starts[:-1] - np.repeat(starts[offsets[:-1]], np.diff(offsets)), offsets
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes, substituting U+FFFD for null or unknown IDs."""
        ids, offsets = flatten_lists(id_lists)
        clamped_ids = np.minimum(
            ids.fill_null(-1).to_numpy().view(np.uint32), len(self._tokens) - 1
        )
        data, token_offsets = flatten_bytes(self._tokens.take(clamped_ids))
        return to_binary_array(data, token_offsets[offsets])

    def _merge(self, pieces: pa.Array) -> pa.Array:
        """Apply BPE merges. A piece in the vocabulary maps to one token, even if no merges produce it."""
        return pc.coalesce(
            self._whole_ids.take(pc.index_in(pieces, self._whole)),
            self._merger.ids(pieces),
        )


class ByteBpe:
    """A byte-level BPE tokenizer for DataFrames, loaded from a ``.tiktoken`` rank file.

    Each of ``special_tokens`` (none by default) is encoded as a single token wherever it appears.
    Each input row produces one output row with the same ``doc_id``. Null or empty text produces no
    token IDs, and long text is not truncated.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, special_tokens: Sequence[str] = ()
    ):
        self.codec = WorkerSingleton(
            spark,
            Codec,
            read_ranks(ranks_path),
            [token.encode() for token in special_tokens],
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each document and return its ``doc_id``, token ``ids`` and byte ``offsets``."""

        def encode_batch(batch: pa.RecordBatch) -> Columns:
            ids = self.codec.get().encode(batch["text"])
            return {"ids": ids, "offsets": self.codec.get().offsets(ids)}

        schema = "doc_id long, ids array<int>, offsets array<int>"
        return map_rows(
            select_id_and_text(docs), encode_batch, schema, by="text", size=_BATCH_BYTES
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode each row's ``ids`` and return its ``doc_id`` and ``decoded`` bytes.

        The bytes may contain incomplete UTF-8 sequences. A null list decodes to empty bytes, and a
        null or unknown ID decodes to U+FFFD.
        """

        def decode_batch(batch: pa.RecordBatch) -> Columns:
            return {"decoded": self.codec.get().decode(batch["ids"])}

        df = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
        return map_rows(df, decode_batch, "doc_id long, decoded binary", by="ids")

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in a single pass, returning ``doc_id``, token ``ids`` and ``decoded`` bytes."""

        def encode_and_decode(batch: pa.RecordBatch) -> Columns:
            ids = self.codec.get().encode(batch["text"])
            return {"ids": ids, "decoded": self.codec.get().decode(ids)}

        schema = "doc_id long, ids array<int>, decoded binary"
        return map_rows(
            select_id_and_text(docs),
            encode_and_decode,
            schema,
            by="text",
            size=_BATCH_BYTES,
        )
