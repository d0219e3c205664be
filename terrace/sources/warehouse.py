"""Catalog namespaces for the tables of one deployment stage."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from terrace.functions.quoting import quote_text
from terrace.session import new_scratch_path
from terrace.sources.layout import Layout
from terrace.sources.table import Table

STAGES = ("dev", "prod")


@dataclass(frozen=True)
class Warehouse:
    """The raw, processed and analytics layers of one deployment stage, stored under ``root``.

    Each layer is a namespace named ``<stage>_<layer><suffix>``, which isolates dev from prod. The
    suffix lets several warehouses share one catalog.
    """

    spark: SparkSession
    root: str
    stage: str = "prod"
    suffix: str = ""

    def __post_init__(self) -> None:
        if self.stage not in STAGES:
            raise ValueError(f"unknown stage {self.stage!r}; expected one of {STAGES}")

    @classmethod
    def scratch(cls, spark: SparkSession, stage: str = "prod") -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark), stage, f"_{uuid.uuid4().hex[:12]}")

    def for_stage(self, stage: str) -> Warehouse:
        """Return the same warehouse for the given stage."""
        return replace(self, stage=stage)

    def raw(self, name: str, layout: Layout | None = None) -> Table:
        """Return a table in the raw layer, which holds unmodified documents."""
        return self._table("raw", name, layout)

    def processed(self, name: str, layout: Layout | None = None) -> Table:
        """Return a buffer, history, work or control table in the processed layer."""
        return self._table("processed", name, layout)

    def analytics(self, name: str, layout: Layout | None = None) -> Table:
        """Return a typed table in the analytics layer."""
        return self._table("analytics", name, layout)

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the stream ``name``."""
        return f"{self.root}/{self.stage}_checkpoints{self.suffix}/{name}"

    def _table(self, layer: str, name: str, layout: Layout | None) -> Table:
        namespace = f"{self.stage}_{layer}{self.suffix}"
        if not re.fullmatch(r"[a-z0-9_]+\.[a-z0-9_]+", f"{namespace}.{name}"):
            raise ValueError(
                f"{namespace}.{name} may only hold a-z, digits and underscores"
            )
        if not self.spark.catalog.databaseExists(namespace):
            location = quote_text(f"{self.root}/{namespace}")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {location}"
            )
        return Table(self.spark, f"{namespace}.{name}", layout)
