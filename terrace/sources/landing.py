"""The landing folder, where stores drop files under ``feed=<feed>/store_id=<store>/``.

Spark's file sources pass over names that start with an underscore, can't number the lines of a
split file, and remember every path in one process. So tasks list and read the files themselves,
through Arrow's file systems, and both give ordinary DataFrames.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract,
    replace,
    sequence,
    try_url_decode,
    when,
)

from terrace.operators.joins import lookup

_LANDING_PATH_PATTERN = r"(?s)(?:\A|/)feed=([^/]*)/store_id=(-?\d+)/(.+)\z"
# Temporary names that Hadoop and other writers use for in-progress files.
_TEMP_FILE_PATTERN = r"(?:\A|/)(?:\.|_temporary/)|\._COPYING_\z"
_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "landed_at": pa.timestamp("us")}
)

# Filesystems limit file name length, so longer names are split across nested directories.
_MAX_NAME_LENGTH = 200
_NAME_CONTINUATION = "+/+"

# Spark limits JSON values to 128 MiB. Longer records are truncated and deliberately made invalid,
# so they are rejected like any other malformed record without failing the rest of the load.
_LONGEST_RECORD = 128 << 20
_TRUNCATION_MARKER = b" [cut off]"
_READ_AHEAD_BYTES = 64 << 10

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class LandingFolder:
    """A landing directory on storage shared by all executors. Landed files are immutable.

    Line-delimited files are read in parallel, in splits of ``piece_bytes`` bytes.
    """

    spark: SparkSession
    path: str
    piece_bytes: int = 32 << 20

    def files(self) -> DataFrame:
        """List each file's relative ``path``, ``size``, ``landed_at``, ``feed``, ``store_id`` and ``file_path``.

        ``file_path`` is relative to the store directory. ``unfinished`` flags files whose names indicate an
        in-progress write. The driver lists only the store directories; executors list their contents.
        """
        storage, root = _resolve_filesystem(self._qualified(self.path))
        feed_dirs = storage.get_file_info(fs.FileSelector(root, allow_not_found=True))
        store_paths = [
            entry.path
            for feed in feed_dirs
            for entry in _list_entries(storage, feed, recursive=False)
        ]
        store_dirs = self.spark.createDataFrame(
            pa.table({"path": pa.array(store_paths, pa.string())})
        )
        repartitioned_dirs = store_dirs.repartition(
            self.spark.sparkContext.defaultParallelism
        )
        listing = self._in_tasks(
            repartitioned_dirs,
            _list_files,
            "path string, size bigint, landed_at timestamp_ntz",
        )

        feed, store_id, name = (
            regexp_extract("path", _LANDING_PATH_PATTERN, group) for group in (1, 2, 3)
        )
        name = replace(name, lit(_NAME_CONTINUATION), lit(""))
        return listing.select(
            "*",
            _unescape(feed).alias("feed"),
            store_id.try_cast("bigint").alias("store_id"),
            when(store_id == "", col("path"))
            .otherwise(_unescape(name))
            .alias("file_path"),
            col("path").rlike(_TEMP_FILE_PATTERN).alias("unfinished"),
        )

    def read(self, files: DataFrame, is_whole_file: Column) -> DataFrame:
        """Read files listed by :meth:`files`, returning one row per split with ``body`` and ``lines_before``.

        A split contains the lines that start within its byte range. Files matching ``is_whole_file`` are
        read as a single split unless they exceed the record size limit. For files with multiple splits,
        lines are counted in a separate first pass so that file contents are never shuffled.
        """
        size = col("size")
        split_size = when(
            is_whole_file & (size <= _LONGEST_RECORD), size + 1
        ).otherwise(self.piece_bytes)
        splits = files.withColumn(
            "start", explode(sequence(lit(0), greatest(size - 1, lit(0)), split_size))
        )
        splits = splits.withColumn("end", least(col("start") + split_size, size))
        total_bytes, max_file_size = (
            files.agg(F.sum(size), F.max(size)).fillna(0).first()
        )
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, total_bytes // self.piece_bytes
        )

        def read_bodies(df: DataFrame) -> DataFrame:
            schema = df.withColumn("body", lit(b"")).schema
            return self._in_tasks(
                df.repartition(num_partitions), _read_splits, schema
            ).withColumn("body", col("body").cast("string"))

        if max_file_size <= self.piece_bytes:
            return read_bodies(splits.withColumn("lines_before", lit(0)))
        non_final = read_bodies(splits.filter(col("end") < size))
        counts = non_final.select(
            "path",
            col("end").alias("start"),
            regexp_count("body", lit("\n")).alias("n"),
        )
        line_offsets = counts.withColumn(
            "lines_before", F.sum("n").over(Window.partitionBy("path").orderBy("start"))
        )
        return read_bodies(
            lookup(splits, line_offsets.drop("n"), ["path", "start"]).fillna(
                {"lines_before": 0}
            )
        )

    def move(self, files: DataFrame, archive: str) -> None:
        """Move files listed by :meth:`files` to the same relative paths under ``archive``.

        ``archive`` must be outside the landing directory and on the same filesystem.
        """
        self._run(
            files.select("path"),
            partial(_move_files, _resolve_filesystem(self._qualified(archive))[1]),
        )

    def deliver(self, notifications: DataFrame) -> None:
        """Write each notification's ``body`` to the landing directory. A null body creates an empty file.

        Existing files are skipped, so the write is idempotent under duplicate notifications and task retries.
        """
        self._run(
            notifications.select("feed", "store_id", "file_path", "body").fillna(
                {"body": ""}
            ),
            _write_files,
        )

    def _in_tasks(
        self, df: DataFrame, func: Callable[..., Batches], schema: object
    ) -> DataFrame:
        root_uri = self._qualified(self.path)
        return df.mapInArrow(
            lambda batches: func(*_resolve_filesystem(root_uri), batches), schema
        )

    def _run(self, df: DataFrame, func: Callable[..., None]) -> None:
        result = self._in_tasks(
            df, lambda *args: iter(func(*args) or ()), "nothing int"
        )
        result.write.format("noop").mode("append").save()

    def _qualified(self, path: str) -> str:
        """Qualify a schemeless absolute path with ``fs.defaultFS`` so that Arrow resolves it as Spark does."""
        default_fs = self.spark.sql("SET fs.defaultFS").first()["value"]
        if path.startswith("/") and not default_fs.startswith("file:"):
            return default_fs.rstrip("/") + quote(path)
        return path


def _escape(name: str) -> str:
    """Percent-encode ``name`` as a single path segment that can't be mistaken for a temporary file."""
    return re.sub(
        r"\A\.|_\Z", lambda match: f"%{ord(match[0]):02X}", quote(name, safe="")
    )


def _unescape(name: Column) -> Column:
    return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"\As3a:", "s3:", uri.rstrip("/")))


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _list_entries(
    storage: fs.FileSystem, entry: fs.FileInfo, recursive: bool
) -> list[fs.FileInfo]:
    """List a directory's contents, or return ``[entry]`` if it is a file."""
    if entry.is_file:
        return [entry]
    return storage.get_file_info(
        fs.FileSelector(entry.path, allow_not_found=True, recursive=recursive)
    )


def _list_files(storage: fs.FileSystem, root: str, batches: Batches) -> Batches:
    for store_dir in _iter_rows(batches):
        entries = _list_entries(
            storage, storage.get_file_info(store_dir["path"]), recursive=True
        )
        files = [
            (file.path[len(root) + 1 :], file.size, file.mtime_ns // 1000)
            for file in entries
            if file.is_file
        ]
        if files:
            yield pa.record_batch(list(zip(*files)), _LISTING_SCHEMA)


def _read_splits(storage: fs.FileSystem, root: str, batches: Batches) -> Batches:
    for batch in batches:
        bodies = []
        for split in batch.select(["path", "start", "end"]).to_pylist():
            with storage.open_input_file(f"{root}/{split['path']}") as file:
                bodies.append(_read_split_lines(file, split["start"], split["end"]))
        yield batch.append_column("body", pa.array(bodies, pa.binary()))


def _read_split_lines(file: pa.NativeFile, start: int, end: int) -> bytes:
    file.seek(max(start - 1, 0))
    chunks = [
        file.read(end - start + 1).partition(b"\n")[2] if start else file.read(end)
    ]
    while chunks[-1] and not chunks[-1].endswith(b"\n"):
        if file.tell() - end >= _LONGEST_RECORD:
            return b"".join([*chunks, _TRUNCATION_MARKER, b"\n"])
        chunks.append(b"".join(file.read(_READ_AHEAD_BYTES).partition(b"\n")[:2]))
    return b"".join(chunks)


def _move_files(
    archive: str, storage: fs.FileSystem, root: str, batches: Batches
) -> None:
    for file in _iter_rows(batches):
        source = f"{root}/{file['path']}"
        target = f"{archive}/{file['path']}"
        if storage.get_file_info(target).is_file:
            target += f".{uuid.uuid4().hex}"
        if storage.get_file_info(source).is_file:
            storage.create_dir(target.rpartition("/")[0])
            storage.move(source, target)


def _write_files(storage: fs.FileSystem, root: str, batches: Batches) -> None:
    for row in _iter_rows(batches):
        name = _NAME_CONTINUATION.join(
            re.findall(f".{{1,{_MAX_NAME_LENGTH}}}", _escape(row["file_path"]))
        )
        store_dir = f"{root}/feed={_escape(row['feed'])}/store_id={row['store_id']}"
        _write_file_atomically(
            storage, f"{store_dir}/{name or _NAME_CONTINUATION}", row["body"].encode()
        )


def _write_file_atomically(storage: fs.FileSystem, path: str, content: bytes) -> None:
    """Write to a hidden temporary file and rename it, so that readers never see a partial file."""
    if storage.get_file_info(path).is_file:
        return
    parent = path.rpartition("/")[0]
    storage.create_dir(parent)
    temp_path = f"{parent}/.{uuid.uuid4().hex}"
    with storage.open_output_stream(temp_path, compression=None) as output:
        output.write(content)
    storage.move(temp_path, path)
