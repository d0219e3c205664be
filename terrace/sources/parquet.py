"""Read-only Parquet sources for batch and streaming reads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FILE_STREAM_OPTIONS = {
    # By default a file stream ignores files more than a week older than the newest it has seen.
    "maxFileAge": "3650000d",
    # Split a large backlog, or a full rebuild from raw, into several micro-batches.
    "maxFilesPerTrigger": 100_000,
}


@dataclass(frozen=True)
class ParquetSource:
    """A Parquet file or directory whose rows are expensive to process.

    Documents compress so well that a few megabytes can take seconds to parse. An input with too
    few splits to use half of the cores is therefore repartitioned across all of them; larger
    inputs keep their original partitioning.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read all currently available rows."""
        df = self.spark.read.parquet(self.path)
        return self._spread(df, df)

    def stream(self) -> DataFrame:
        """Stream rows from existing files, then from files added later."""
        static_df = self.spark.read.parquet(self.path)
        # A file stream requires a directory or a glob, so use a glob to support single files too.
        parent_dir, _, name = self.path.rstrip("/").rpartition("/")
        reader = self.spark.readStream.schema(static_df.schema).options(
            **FILE_STREAM_OPTIONS
        )
        return self._spread(
            reader.parquet(f"{parent_dir or '.'}/{{{name}}}"), static_df
        )

    def _spread(self, df: DataFrame, static_df: DataFrame) -> DataFrame:
        cores = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(cores)
            if 2 * static_df.rdd.getNumPartitions() < cores
            else df
        )


def get_source(spark: SparkSession, data_dir: str, name: str) -> ParquetSource:
    """Return the source for ``<data_dir>/<name>.parquet``."""
    return ParquetSource(spark, f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without repartitioning."""
    return spark.read.parquet(get_source(spark, data_dir, name).path)
