"""Token ids in raw binary shards, with a minimal perfect hash index for lookup by key.

A store is a directory accessible to every executor:

``shards/<n>.bin``
    Raw little-endian unsigned token ids. Read in order, the shards contain all documents sorted by
    ``doc_id``, each terminated by the EOS token, so a trainer can memory-map them.
``index/<n>.mph``
    The minimal perfect hash function for one hash partition of the keys, plus one slot per key with
    its fingerprint, shard, offset and length. The fingerprint is used to reject unknown keys.
``documents/``
    The same entries with their keys, as Parquet, for listing the store.
``store.json``
    The token dtype, the number of index partitions and each shard's start offset. Written last.

File contents are deterministic across task attempts, and each file is renamed to its final path only
once complete, so failed tasks are safe to retry.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64
from tokenizers import Tokenizer

from terrace.errors import TerraceError
from terrace.llm.frames import select_id_and_text
from terrace.llm.kernels.arrays import (
    to_binary_array,
    run_start_mask,
    to_list_array,
    lengths_to_offsets,
)
from terrace.llm.kernels.bits import RankBitVector
from terrace.llm.kernels.perfect_hash import PerfectHash
from terrace.llm.tasks import (
    BATCH_SIZE,
    Columns,
    WorkerSingleton,
    rebatch_by_size,
    map_partitions,
    split_ranges_by_size,
)
from terrace.llm.text_encoder import TextEncoder, ignores_whitespace

KEYS_PER_PARTITION = 100_000

_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4"), ("offset", "<i8")]
)
_INDEX_ENTRY_SCHEMA = "doc_id long, copy long, shard int, offset long, n_tokens long"
_SPARK_HASH_SEED = 42
# Each batch scans the entire word cache once, so use large batches to amortize the cost.
_BATCH_BYTES = 4 << 20


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    by_word: bool = False,
    keys_per_part: int = KEYS_PER_PARTITION,
) -> TokenStore:
    """Tokenize each text with a ``tokenizer.json``, adding only ``eos_id``, and write a new store to ``path``.

    ``by_word`` requires a tokenizer that splits on whitespace and discards it. Each worker then encodes
    each distinct word only once, producing the same ids several times faster.

    A null or empty text is stored as just the EOS token, and long texts are not truncated. Documents are
    keyed by ``doc_id`` and ``copy``, a zero-based row number within each id, ordered by text. Null ids
    are valid and sort first. Empty input produces a store with no shards.
    """
    folder = _Folder(path)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    if folder.exists():
        raise TerraceError(f"{path} exists already")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if by_word and not ignores_whitespace(tokenizer):
        raise TerraceError(
            f"{tokenizer_path} encodes white space, so it can't be applied word by word"
        )
    id_type = "<u2" if max(eos_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    encoder = WorkerSingleton(
        docs.sparkSession, TextEncoder, tokenizer.to_str(), by_word
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with folder.create(_shard_path(shard)) as file:
            for batch in rebatch_by_size(
                chain([first_batch], batches), "text", _BATCH_BYTES
            ):
                ids, offsets = encoder.get().encode(batch["text"])
                file.write(np.insert(ids.astype(id_type), offsets[1:], eos_id))
                starts = tokens_written + lengths_to_offsets(np.diff(offsets) + 1)
                tokens_written = starts[-1]
                locations = {
                    "shard": np.full(batch.num_rows, shard),
                    "offset": starts[:-1],
                    "n_tokens": np.diff(starts),
                }
                yield {"doc_id": batch["doc_id"], "copy": batch["copy"], **locations}

    copy_index = row_number().over(Window.partitionBy("doc_id").orderBy("text")) - 1
    partitioned_docs = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .withColumn("copy", copy_index)
    )
    entries = map_partitions(
        partitioned_docs.sortWithinPartitions("doc_id", "text"),
        write_shard,
        _INDEX_ENTRY_SCHEMA,
    )
    entries.write.parquet(f"{path}/documents")

    entries = docs.sparkSession.read.parquet(f"{path}/documents")
    shard_stats = (
        entries.groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_docs"))
        .collect()
    )
    shard_sizes = {row.shard: row.n_tokens for row in shard_stats}
    shard_starts = lengths_to_offsets(
        [shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=-1) + 1)]
    ).tolist()
    n_parts = sum(row.n_docs for row in shard_stats) // keys_per_part + 1
    _write_index(entries, folder, n_parts)
    with folder.create("store.json") as file:
        file.write(
            json.dumps(
                {"id_type": id_type, "n_parts": n_parts, "shard_starts": shard_starts}
            ).encode()
        )
    return TokenStore.open(path)


@dataclass(frozen=True)
class TokenStore:
    """Reader for a completed store, supporting point lookups and bulk lookups on Spark."""

    path: str
    id_type: str
    n_parts: int
    shard_starts: list[int]

    @classmethod
    def open(cls, path: str) -> TokenStore:
        """Open the store at ``path``."""
        with _Folder(path).open("store.json") as file:
            return cls(path, **json.loads(file.read()))

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every stored document."""
        return spark.read.parquet(f"{self.path}/documents").select("doc_id", "copy")

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Takes O(1) reads and does not need Spark."""
        fingerprint = _SPARK_HASH_SEED
        for value in (doc_id, copy):
            if value is not None:
                fingerprint = xxhash.xxh64_intdigest(
                    struct.pack("<q", value), fingerprint
                )
        fingerprints = np.array([fingerprint], np.uint64).view(np.int64)
        _, slots = self._look_up(fingerprints[0] % self.n_parts, fingerprints)
        return (
            self._read(slots["shard"], slots["offset"], slots["n_tokens"])
            if len(slots)
            else None
        )

    def fetch(self, keys: DataFrame, packed_as: str | None = None) -> DataFrame:
        """Return ``doc_id``, ``copy``, ``start``, ``n_tokens`` and ``ids`` for each key found in the store.

        ``keys`` needs a ``doc_id`` column; ``copy`` is optional and defaults to 0. ``start`` is the document's
        global token offset. If ``packed_as`` is a NumPy dtype, ``ids`` is packed binary instead of an array.
        """

        def lookup_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                partition_ids = batch["part"].to_numpy()
                fingerprints = batch["fingerprint"].to_numpy()
                for row_indices in np.split(
                    np.arange(len(partition_ids)),
                    np.flatnonzero(run_start_mask(partition_ids))[1:],
                ):
                    match_indices, slots = self._look_up(
                        partition_ids[row_indices[0]], fingerprints[row_indices]
                    )
                    matches = batch.take(row_indices[match_indices])
                    yield {
                        "doc_id": matches["doc_id"],
                        "copy": matches["copy"],
                        **{f: slots[f] for f in _SLOT_DTYPE.names},
                    }

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            shard_starts = np.array(self.shard_starts)
            for batch in (
                chunk[a:b]
                for chunk in batches
                for a, b in split_ranges_by_size(chunk["n_tokens"], BATCH_SIZE)
            ):
                shards, offsets, lengths = (
                    batch[name].to_numpy() for name in ("shard", "offset", "n_tokens")
                )
                ids = self._read(shards, offsets, lengths).astype(packed_as or np.int32)
                bounds = lengths_to_offsets(lengths)
                ids = (
                    to_binary_array(ids, bounds * ids.itemsize)
                    if packed_as
                    else to_list_array(ids, bounds)
                )
                token_columns = {
                    "start": shard_starts[shards] + offsets,
                    "n_tokens": lengths,
                    "ids": ids,
                }
                yield {
                    "doc_id": batch["doc_id"],
                    "copy": batch["copy"],
                    **token_columns,
                }

        copy_index = col("copy") if "copy" in keys.columns else lit(0)
        lookup_keys = keys.select(
            col("doc_id").cast("long"), copy_index.cast("long").alias("copy")
        )
        partitioned_keys = (
            lookup_keys.select("*", *_hash_partition_columns(self.n_parts))
            .repartition("part")
            .sortWithinPartitions("part")
        )
        # Index entries are tiny relative to the data they reference, so base the partition count on the shard count.
        entries = map_partitions(
            partitioned_keys, lookup_entries, _INDEX_ENTRY_SCHEMA
        ).repartition(len(self.shard_starts), "shard")
        schema = f"doc_id long, copy long, start long, n_tokens long, ids {'binary' if packed_as else 'array<int>'}"
        return map_partitions(
            entries.sortWithinPartitions("shard", "offset"), read_tokens, schema
        )

    def _look_up(
        self, partition_id: int, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``fingerprints`` in one index partition and return the indices and slots of the matches."""
        folder = _Folder(self.path)
        empty_result = (np.empty(0, np.int64), np.empty(0, _SLOT_DTYPE))
        if not folder.exists(_index_path(partition_id)):
            return empty_result
        with folder.open(_index_path(partition_id)) as file:
            counts = np.frombuffer(file.read(16), "<i8")
            level_sizes, cells = (
                np.frombuffer(file.read(8 * count), "<i8") for count in counts
            )
            slot_indices = PerfectHash(level_sizes, RankBitVector(cells)).numbers(
                fingerprints
            )
            candidates = np.flatnonzero(slot_indices >= 0)
            if not len(candidates):
                return empty_result
            min_slot = slot_indices[candidates].min()
            max_slot = slot_indices[candidates].max()
            slot_bytes = file.read_at(
                (max_slot + 1 - min_slot) * _SLOT_DTYPE.itemsize,
                file.tell() + min_slot * _SLOT_DTYPE.itemsize,
            )
        slots = np.frombuffer(slot_bytes, _SLOT_DTYPE)[
            slot_indices[candidates] - min_slot
        ]
        is_match = slots["fingerprint"] == fingerprints[candidates]
        return candidates[is_match], slots[is_match]

    def _read(
        self, shards: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the documents' concatenated token ids, coalescing adjacent ranges in a shard into one read."""
        folder = _Folder(self.path)
        itemsize = np.dtype(self.id_type).itemsize
        ends = offsets + lengths
        run_starts = np.flatnonzero(
            run_start_mask(shards) | (offsets != np.roll(ends, 1))
        )
        payloads = []
        for run_start, n_tokens in zip(
            run_starts, np.add.reduceat(lengths, run_starts, dtype=np.int64)
        ):
            with folder.open(_shard_path(shards[run_start])) as file:
                payloads.append(
                    file.read_at(n_tokens * itemsize, offsets[run_start] * itemsize)
                )
        return np.frombuffer(b"".join(payloads), self.id_type)


def _hash_partition_columns(n_parts: int) -> list[Column]:
    fingerprint = xxhash64("doc_id", "copy")
    return [
        fingerprint.alias("fingerprint"),
        pmod(fingerprint, lit(n_parts)).alias("part"),
    ]


def _write_index(entries: DataFrame, folder: _Folder, n_parts: int) -> None:
    def write_partition(table: pa.Table) -> pa.Table:
        fingerprints = table["fingerprint"].to_numpy()
        perfect_hash = PerfectHash.build(fingerprints)
        slots = np.empty(len(table), _SLOT_DTYPE)
        slot_indices = perfect_hash.numbers(fingerprints)
        for field in _SLOT_DTYPE.names:
            slots[field][slot_indices] = table[field].to_numpy()
        level_sizes = perfect_hash.level_sizes
        cells = perfect_hash.bits.cells
        with folder.create(_index_path(table["part"][0].as_py())) as file:
            file.write(
                np.concatenate(
                    [[len(level_sizes), len(cells)], level_sizes, cells]
                ).astype("<i8")
            )
            file.write(slots.tobytes())
        return table.select(["part"])[:1]

    partitions = entries.select(
        "shard", "offset", "n_tokens", *_hash_partition_columns(n_parts)
    ).groupBy("part")
    partitions.applyInArrow(write_partition, "part long").write.format("noop").mode(
        "append"
    ).save()


def _shard_path(shard: int) -> str:
    return f"shards/{shard:06d}.bin"


def _index_path(partition_id: int) -> str:
    return f"index/{partition_id:06d}.mph"


class _Folder:
    """A directory on an Arrow-supported filesystem, given as a URI or an absolute path."""

    def __init__(self, path: str):
        self._system, self._root = fs.FileSystem.from_uri(path)

    def exists(self, name: str = "") -> bool:
        return (
            self._system.get_file_info(f"{self._root}/{name}").type
            != fs.FileType.NotFound
        )

    def open(self, name: str) -> pa.NativeFile:
        return self._system.open_input_file(f"{self._root}/{name}")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it to ``name`` only if the block succeeds."""
        target_path = f"{self._root}/{name}"
        parent_dir = target_path.rpartition("/")[0]
        temp_path = f"{parent_dir}/.attempt-{uuid.uuid4().hex}"
        self._system.create_dir(parent_dir)
        with self._system.open_output_stream(temp_path) as file:
            yield file
        self._system.move(temp_path, target_path)
