"""Compute totals and checksums for texts that are split into parts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, when

from terrace.llm.tasks import Columns, map_partitions

_ROWS_PER_BATCH = 10_000


def summarize_parts(
    parts: DataFrame, key: str, sum_cols: Sequence[str], digest_cols: Sequence[str]
) -> DataFrame:
    """Sum each of ``sum_cols`` and compute the SHA-256 of each of ``digest_cols`` per integer or null ``key``.

    Each hex digest covers a key's texts concatenated in ``part`` order. Summed and hashed values must
    not be null. Rows with ``n_parts`` 1 are hashed before the shuffle. Other rows are hashed
    incrementally, so memory usage doesn't grow with text length.
    """

    def summarize_group(rows: Iterator[dict]) -> dict:
        first_row = next(rows)
        if first_row["n_parts"] == 1:
            return first_row
        totals, hashers = dict.fromkeys(sum_cols, 0), {
            name: sha256() for name in digest_cols
        }
        for row in chain([first_row], rows):
            totals = {name: total + row[name] for name, total in totals.items()}
            for name, hasher in hashers.items():
                hasher.update(row[name].encode())
        return (
            first_row
            | totals
            | {name: hasher.hexdigest() for name, hasher in hashers.items()}
        )

    def summarize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        summaries = (
            summarize_group(group) for _, group in groupby(rows, itemgetter(key))
        )
        while chunk := list(islice(summaries, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)

    prehashed_cols = (
        when(col("n_parts") == 1, sha2(name, 256)).otherwise(col(name)).alias(name)
        for name in digest_cols
    )
    sorted_df = (
        parts.select(key, "part", "n_parts", *sum_cols, *prehashed_cols)
        .repartition(key)
        .sortWithinPartitions(key, "part")
    )
    fields = [
        *(f"{name} long" for name in (key, *sum_cols)),
        *(f"{name} string" for name in digest_cols),
    ]
    return map_partitions(sorted_df, summarize_partition, ", ".join(fields))
