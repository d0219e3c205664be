"""Low-level operations on a managed Parquet table in the Spark catalog."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from terrace.functions.quoting import quote_name, quote_text
from terrace.sources.layout import PARTITION_COLUMN, Layout

_PROPERTY_PREFIX = "terrace."

# A row group is read by a single task, and at Parquet's default size it holds millions of documents.
# Size row groups to match Spark's smallest split instead. Reduce the dictionary page size too, so
# that high-cardinality columns fall back to plain encoding early in each row group.
_SPLITTABLE_PARQUET_OPTIONS = (
    f", parquet.block.size {4 * 2**20}, parquet.dictionary.page.size {64 * 2**10}"
)


@dataclass(frozen=True)
class CatalogEntry:
    """A handle to the catalog table with exactly this name, which may be only partially written."""

    spark: SparkSession
    name: str
    layout: Layout | None

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def scan(self) -> DataFrame:
        """Read the full table, including the partition column."""
        # Sessions cache file listings, which go stale when streams or other processes write via other sessions.
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def partitions(self) -> set[str]:
        """Return the table's partition names."""
        listing = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {
            unquote(entry.removeprefix(f"{PARTITION_COLUMN}=")) for (entry,) in listing
        }

    def has_partition(self, name: str) -> bool:
        """Return whether the named partition exists, without listing all partitions."""
        return bool(
            self.spark.sql(
                f"SHOW PARTITIONS {self.name} {_partition_clause(name)}"
            ).collect()
        )

    def marks(self) -> dict[str, Any]:
        """Return the ``terrace.*`` table properties, JSON-decoded and with the prefix removed."""
        return {
            key.removeprefix(_PROPERTY_PREFIX): json.loads(value)
            for key, value in self.spark.sql(
                f"SHOW TBLPROPERTIES {self.name}"
            ).collect()
            if key.startswith(_PROPERTY_PREFIX)
        }

    def create(
        self, schema: StructType, properties: Mapping[str, Any], splittable: bool = True
    ) -> None:
        """Create an empty table. If ``splittable``, use small row groups so each file can be read in parallel."""
        options = "partitionOverwriteMode 'dynamic'" + (
            _SPLITTABLE_PARQUET_OPTIONS if splittable else ""
        )
        partitioning = (
            f"PARTITIONED BY ({PARTITION_COLUMN} STRING)" if self.layout else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({_drop_fields(schema, [PARTITION_COLUMN]).toDDL()}) USING parquet "
            f"OPTIONS ({options}) {partitioning} {_properties_clause(properties)}"
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Evolve the table schema with new columns from ``df``, then align ``df`` to it, filling in nulls."""
        table_columns = _drop_fields(self.scan().schema, [PARTITION_COLUMN]).names
        new_fields = _drop_fields(df.schema, [*table_columns, PARTITION_COLUMN])
        if new_fields.fields:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({new_fields.toDDL()})"
            )
        input_columns = set(df.columns)
        output_columns = [
            *table_columns,
            *new_fields.names,
            *(input_columns & {PARTITION_COLUMN}),
        ]
        return df.selectExpr(
            *(
                f"{quote_name(c) if c in input_columns else 'NULL'} AS {quote_name(c)}"
                for c in output_columns
            )
        )

    def insert(
        self, df: DataFrame, overwrite: bool = False, into: str | None = None
    ) -> None:
        """Insert ``df``, whose columns must be in the table's column order.

        Rows are partitioned by their partition column if present, otherwise written to the partition
        named by ``into`` or derived from the layout. ``overwrite`` replaces only the partitions written to.
        """
        spark = df.sparkSession
        spark.catalog.refreshTable(self.name)
        if self.layout is None or PARTITION_COLUMN in df.columns:
            df.write.insertInto(self.name, overwrite)
        elif into is None and not self.layout.is_decided_by(()):
            # Rebalancing merges small partitions and splits large ones into well-sized files.
            partitioned_df = df.withColumn(PARTITION_COLUMN, self.layout.partition())
            partitioned_df.hint("rebalance", PARTITION_COLUMN).write.insertInto(
                self.name, overwrite
            )
        else:
            partition = self.layout.expression if into is None else quote_text(into)
            spark.sql(
                f"INSERT {'OVERWRITE' if overwrite else 'INTO'} {self.name} "
                f"PARTITION ({PARTITION_COLUMN} = {partition}) TABLE {{rows}}",
                rows=df,
            )

    def set_marks(self, properties: Mapping[str, Any]) -> None:
        """Set the given ``terrace.*`` table properties, leaving the others unchanged."""
        if properties:
            self.spark.sql(
                f"ALTER TABLE {self.name} SET {_properties_clause(properties)}"
            )

    def rename(self, target: CatalogEntry) -> None:
        """Rename the table to ``target``, which must not already exist."""
        self.spark.sql(f"ALTER TABLE {self.name} RENAME TO {target.name}")

    def drop_partitions(self, names: Collection[str]) -> None:
        """Drop the named partitions if they exist."""
        if names:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(map(_partition_clause, names))}"
            )

    def truncate(self) -> None:
        """Remove all rows."""
        if self.layout:
            self.drop_partitions(self.partitions())
        else:
            self.spark.sql(f"TRUNCATE TABLE {self.name}")

    def drop(self) -> None:
        """Drop the table."""
        self.spark.sql(f"DROP TABLE {self.name}")


def _partition_clause(name: str) -> str:
    return f"PARTITION ({PARTITION_COLUMN} = {quote_text(name)})"


def _drop_fields(schema: StructType, names: Collection[str]) -> StructType:
    return StructType(
        [field for field in schema.toNullable() if field.name not in names]
    )


def _properties_clause(properties: Mapping[str, Any]) -> str:
    pairs = ", ".join(
        f"{quote_text(_PROPERTY_PREFIX + key)} = {quote_text(json.dumps(value))}"
        for key, value in properties.items()
    )
    return f"TBLPROPERTIES ({pairs})" if properties else ""
