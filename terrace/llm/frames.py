"""DataFrame helpers shared by the text operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    split,
    struct,
    transform,
    xxhash64,
)

from terrace.operators.joins import broadcast_if_few, lookup
from terrace.session import materialize

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SMALL_FILE_BYTES = 128 << 20
_BLOOM_INDEX_BITS = 20


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of texts, repartitioning across all cores if it has only a few small files."""
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    has_few_files = 2 * len(df.inputFiles()) < parallelism
    if (
        has_few_files
        and df.filter(col("_metadata.file_size") > _SMALL_FILE_BYTES).isEmpty()
    ):
        return df.repartition(parallelism)
    return df


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a non-null string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty())


def split_words(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty strings."""
    return array_remove(split(text, WHITESPACE_PATTERN), "")


def identity() -> Column:
    """Build a composite join key from ``doc_id`` and a ``digest`` of the id and text.

    The key is never null, and distinguishes different texts with duplicate or null ids.
    """
    digest = xxhash64("doc_id", "text").alias("digest")
    return struct(col("doc_id").cast("long").alias("doc_id"), digest).alias("identity")


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select each document's ``identity`` and nest its columns in a ``row`` struct to avoid name collisions."""
    return docs.select(identity(), struct("*").alias("row"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for each array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared directory and clean up its intermediate shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # Spark reads the setting at DataFrame creation, so create a new one with select("*").
        return materialize(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(narrow_df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame with a few short columns and add a broadcast hint if its row count is small.

    This avoids shuffling the texts on the other side of the join whenever broadcasting is safe.
    """
    checkpointed_df = checkpoint(narrow_df)
    return broadcast_if_few(checkpointed_df, checkpointed_df.count())


def apply_bloom_filter(df: DataFrame, build_df: DataFrame, hash_col: str) -> DataFrame:
    """Keep the rows of ``df`` whose 64-bit ``hash_col`` passes a Bloom filter built from ``build_df``.

    The filter is a table of at most 2**20 64-bit cells. Each inserted hash sets three bits in one cell.
    """
    cell_index = shiftrightunsigned(hash_col, 64 - _BLOOM_INDEX_BITS)
    bits = (
        expr(f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))")
        for shift in (0, 6, 12)
    )
    bitmask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_df = build_df.groupBy(cell_index.alias("cell")).agg(
        bit_or(bitmask).alias("bits")
    )
    might_contain = (cell_index == col("cell")) & (
        col("bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")


def with_part_counts(
    df: DataFrame, group_sizes: DataFrame, key: str, part_bytes: int
) -> DataFrame:
    """Add ``n_parts``, the number of parts of size ``part_bytes`` needed for each row's group.

    ``group_sizes`` holds ``n_bytes`` per ``key``. Its other columns are joined only to groups that are split.
    """
    large_groups = group_sizes.filter(col("n_bytes") > part_bytes).withColumn(
        "n_parts", ceil(col("n_bytes") / part_bytes)
    )
    return lookup(df, broadcast_if_small(large_groups.drop("n_bytes")), [key]).fillna(
        {"n_parts": 1}
    )
