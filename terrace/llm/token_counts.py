"""Exact token counting with finite-state machines, without materializing the tokens.

Two deterministic machines run in sequence. The first reads character classes and marks pre-token
boundaries. The second reads the marked bytes and simulates the BPE merges, with each transition
recording how many tokens it emits. Both are evaluated by composing state maps in a prefix scan, so
each task is vectorized over all positions in its texts. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from terrace.llm.frames import select_id_and_text
from terrace.llm.kernels.arrays import flatten_bytes
from terrace.llm.kernels.pretokenizer import Pretokenizer
from terrace.llm.kernels.transducer import END_OF_PIECE, PAD, CountingTransducer
from terrace.llm.tasks import Columns, WorkerSingleton, map_rows
from terrace.llm.vocabulary import read_merges


class TokenCounter:
    """Counts tokens using a tokenizer's pre-tokenization and BPE state machines."""

    def __init__(self, ranks: Mapping[bytes, int], special_tokens: Sequence[bytes]):
        self._pretokenizer = Pretokenizer(special_tokens)
        self._transducer = CountingTransducer(ranks)

    def count(self, texts: pa.Array) -> Columns:
        """Return ``n_bytes`` and ``n_tokens`` for each text."""
        data, offsets = flatten_bytes(texts)
        is_piece_start, in_special_token = self._pretokenizer.split(data, offsets)
        # A special token counts as one token, so reduce it to a piece containing only its first byte.
        is_piece_start[in_special_token] = True
        symbols = data + is_piece_start[1:] * np.uint16(END_OF_PIECE)
        symbols[in_special_token] = PAD
        return {
            "n_bytes": np.diff(offsets),
            "n_tokens": self._transducer.count(symbols, offsets),
        }


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens``, using a byte-level ``tokenizer.json``.

    No special tokens are added, and any found in a text count as one token each. Both counts are 0 for
    a null or empty text, and long texts are never truncated. Null and duplicate ids are passed through.
    """
    counter = WorkerSingleton(
        docs.sparkSession, TokenCounter, *read_merges(tokenizer_path)
    )
    schema = "doc_id long, n_bytes long, n_tokens long"
    return map_rows(
        select_id_and_text(docs),
        lambda batch: counter.get().count(batch["text"]),
        schema,
        by="text",
    )
