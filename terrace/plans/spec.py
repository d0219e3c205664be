"""Per-feed configuration."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame

from terrace.errors import TerraceError
from terrace.functions.json_values import PathSegment
from terrace.operators.gate import CAPTURE_INTERVAL, LOAD_THRESHOLD
from terrace.operators.mapping import Field, cast_fields, normalize
from terrace.operators.rules import Suite
from terrace.sources.layout import Layout

BusinessRule = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Versions:
    """Backfill reconciliation settings.

    ``keys`` and ``time`` identify one version of a record. ``amount`` is a SQL expression over the
    cast fields whose total must match to the cent.
    """

    keys: tuple[str, ...]
    time: str
    amount: str = "0"


@dataclass(frozen=True)
class FeedSpec:
    """Configuration for one feed.

    Attributes:
        name: The name used for the feed's tables, landing folder and registry job.
        array: The path of the array to explode into rows.
        fields: The history columns and their casts for staging.
        load_key: Key columns. A load replaces all staging rows whose key appears in its batch.
        versions: How a rebuild is reconciled with the live tables.
        layout: How staging is partitioned. Each partition is bucketed by the load key, and a load
            rewrites only the buckets in which it changes a row.
        key_buckets: The initial bucket count for staging. It increases as staging grows.
        extract_suite: Validation rules for the normalized batch, whose columns are all strings.
        transform_suite: Validation rules for the typed batch.
        business_rules: Transformations applied in order after the casts.
        optional_rules: Additional business rules, applied only when enabled.
        enabled_rules: Names of the enabled optional rules. A backfill persists them, so running jobs
            pick them up without a restart. With None, it keeps the feed's current selection.
        whole_file: Whether a landed file is a single document rather than one document per line.
        keep_empty: Whether a document with no elements still produces a row, and so replaces its key.
        threshold: A load is due once the buffer holds more documents than this.
        slot: The arrival-time interval between load threshold checks.
        set_aside_unreadable: Whether a load stores unreadable documents for later replay.
        strict_casts: Whether an invalid cast fails the load instead of producing null.
        stop_on_failure: Whether a failed suite stops the load after its results are logged.
        rebuild_every_version: Whether a backfill stages all of raw, including rows superseded by
            later loads. Otherwise each key is rebuilt from its latest load.
    """

    name: str
    array: tuple[PathSegment, ...]
    fields: tuple[Field, ...]
    load_key: tuple[str, ...]
    versions: Versions
    layout: Layout | None = None
    key_buckets: int = 1
    extract_suite: Suite = Suite("extract")
    transform_suite: Suite = Suite("transform")
    business_rules: tuple[BusinessRule, ...] = ()
    optional_rules: tuple[BusinessRule, ...] = ()
    enabled_rules: tuple[str, ...] | None = None
    whole_file: bool = False
    keep_empty: bool = False
    threshold: int = LOAD_THRESHOLD
    slot: timedelta = CAPTURE_INTERVAL
    set_aside_unreadable: bool = False
    strict_casts: bool = False
    stop_on_failure: bool = False
    rebuild_every_version: bool = False

    def __post_init__(self) -> None:
        if not self.load_key:
            raise ValueError(f"feed {self.name} needs a load key")
        if len(set(self.columns)) < len(self.columns):
            raise ValueError(f"feed {self.name} maps a column twice: {self.columns}")
        if unknown_rules := set(self.enabled_rules or ()) - {
            rule.__name__ for rule in self.optional_rules
        }:
            raise TerraceError(
                f"feed {self.name} has no optional rule {', '.join(sorted(unknown_rules))}"
            )

    @property
    def staging_layout(self) -> Layout:
        """The partition layout of the staging table."""
        layout = self.layout or Layout.by_hash()
        return (
            layout
            if layout.keys
            else layout.bucketed(*self.load_key, buckets=self.key_buckets)
        )

    @property
    def columns(self) -> list[str]:
        """The field names, in order."""
        return [field.name for field in self.fields]

    def field(self, name: str) -> Field:
        """Return the field with the given name."""
        return self.fields[self.columns.index(name)]

    def with_fields(self, *fields: Field) -> FeedSpec:
        """Return a copy with additional fields; a backfill populates them for earlier documents."""
        return replace(self, fields=self.fields + fields)

    def normalize(
        self, raw_df: DataFrame, unreadable_column: str | None = None
    ) -> DataFrame:
        """Flatten raw documents into history rows, one per array element, without casting.

        If ``unreadable_column`` is given, unreadable documents become extra rows with their text in it.
        """
        return normalize(
            raw_df, self.array, self.fields, self.keep_empty, unreadable_column
        )

    def transform(self, normalized_df: DataFrame) -> DataFrame:
        """Convert history rows to staging rows by casting fields and applying the business rules."""
        typed_df = cast_fields(normalized_df, self.fields, self.strict_casts)
        enabled_rules = (
            rule
            for rule in self.optional_rules
            if rule.__name__ in (self.enabled_rules or ())
        )
        for rule in (*self.business_rules, *enabled_rules):
            typed_df = typed_df.transform(rule)
        return typed_df
