"""Parquet tables in Spark's catalog, with writes that can be interrupted and retried.

Parquet can't be updated in place, so new data is written to a draft table and committed with a
single rename, to ``<name>__next`` (full overwrite) or ``<name>__patch`` (partition overwrite).
:meth:`Table.read` returns the old data before that rename and the new data after it. The next
write, or :meth:`Table.recover`, finalizes the commit. A table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from terrace.errors import FeedStateError
from terrace.functions.quoting import quote_text
from terrace.sources.catalog import CatalogEntry
from terrace.sources.layout import PARTITION_COLUMN, Layout
from terrace.sources.parquet import FILE_STREAM_OPTIONS

_DRAFT = "__draft"
_NEXT = "__next"
_PATCH = "__patch"
_RETIRED = "__retired"
_SHADOW_SUFFIX = "_backfill"
_PATCHED_PARTITIONS_KEY = "patched_partitions"


@dataclass(frozen=True)
class Table:
    """A managed table, addressed as ``namespace.name``.

    A table also stores *marks*: small key-value metadata in its table properties that tracks job
    progress. Marks passed to a write are committed together with its rows, so a restarted job can
    tell whether that write succeeded.

    A ``splittable`` table is written in small row groups, so all cores can read it in parallel
    regardless of how many tasks wrote it.
    """

    spark: SparkSession
    name: str
    layout: Layout | None = None
    splittable: bool = True

    def sibling(self, suffix: str, layout: Layout | None = None) -> Table:
        """Return the table named ``<name><suffix>``, by default with the same layout."""
        return Table(self.spark, self.name + suffix, layout or self.layout)

    @property
    def shadow(self) -> Table:
        """The shadow table that holds a backfill until it is promoted."""
        return self.sibling(_SHADOW_SUFFIX)

    # Reading

    def exists(self) -> bool:
        """Return whether the table or its committed replacement exists."""
        return self._entry().exists() or self._entry(_NEXT).exists()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the committed rows, optionally restricted to ``partitions``."""
        df = (self._found(_NEXT) or self._entry()).scan()
        if patch := self._pending_patch():
            df = df.filter(
                ~_partition_filter(patch.marks()[_PATCHED_PARTITIONS_KEY])
            ).unionByName(patch.scan(), allowMissingColumns=True)
        if partitions is not None:
            df = df.filter(_partition_filter(partitions))
        return df.drop(PARTITION_COLUMN)

    def stream(self, skipping: str | None = None) -> DataFrame:
        """Stream rows as files are added, excluding partitions that match the regex ``skipping``."""
        self.recover()
        df = self.spark.readStream.options(**FILE_STREAM_OPTIONS).table(self.name)
        return (
            df.filter(~col(PARTITION_COLUMN).rlike(skipping)) if skipping else df
        ).drop(PARTITION_COLUMN)

    def stored_layout(self) -> Layout | None:
        """Return the layout with the table's current bucket count."""
        return (
            self._layout_by(self.marks())
            if self.layout and self.layout.keys
            else self.layout
        )

    def partitions(self) -> set[str]:
        """Finalize any pending commit and return the stored partition names."""
        self.recover()
        return self._entry().partitions()

    def marks(self) -> dict[str, Any]:
        """Return the committed marks, or an empty dict if the table doesn't exist."""
        entry = self._found(_NEXT) or self._found()
        marks = entry.marks() if entry else {}
        if patch := self._pending_patch():
            marks |= patch.marks()
            del marks[_PATCHED_PARTITIONS_KEY]
        return marks

    def leftovers(self) -> list[str]:
        """Return the names of this table's existing shadow and temporary tables."""
        suffixes = (_SHADOW_SUFFIX, _DRAFT, _NEXT, _PATCH, _RETIRED)
        return [self.name + suffix for suffix in suffixes if self._found(suffix)]

    # Creating and replacing

    def replace(
        self, rows: DataFrame, partitions: Collection[str] | None = None, **marks: Any
    ) -> Table:
        """Create or replace the table from ``rows``, which may be derived from the table itself.

        If given, ``partitions`` must cover every row, and only those partitions are overwritten.
        Other partitions' files and any marks not passed here are preserved. If computing ``rows``
        fails, the table is unchanged.
        """
        draft = self._new_draft(rows, marks)
        draft.insert(rows)
        self._publish(draft, partitions)
        self.recover()
        return self

    def create_like(self, rows: DataFrame) -> Table:
        """Create or replace the table as an empty table with the schema of ``rows``."""
        self._publish(self._new_draft(rows, {}))
        self.recover()
        return self

    def ensure_like(self, rows: DataFrame) -> Table:
        """Create an empty table with the schema of ``rows`` if it doesn't exist."""
        if not self.exists():
            self._entry().create(rows.schema, self._bucket_marks(), self.splittable)
        return self

    def clone_from(self, source: Table) -> Table:
        """Replace the table with a deep copy of ``source``, unaffected by later writes to it."""
        return self.replace(source.read())

    def promote(self, shadow: Table, partitions: Collection[str] | None = None) -> None:
        """Replace the table, or the given partitions, with ``shadow``.

        Safe to retry: if the shadow table doesn't exist, this only finalizes any earlier promotion.
        """
        if shadow.exists():
            self.begin_promotion(shadow, partitions)
        self.recover()

    def begin_promotion(
        self, shadow: Table, partitions: Collection[str] | None = None
    ) -> None:
        """Run the first phase of a promotion: commit ``shadow`` without dropping the old data."""
        shadow.recover()
        self._publish(shadow._entry(), partitions)

    def recover(self) -> None:
        """Finalize a pending or interrupted commit using only catalog state."""
        live = self._entry()
        if replacement := self._found(_NEXT):
            if live.exists():
                live.rename(self._entry(_RETIRED))
            replacement.rename(live)
        if retired := self._found(_RETIRED):
            retired.drop()
        if patch := self._pending_patch():
            marks = patch.marks()
            empty_partitions = (
                set(marks.pop(_PATCHED_PARTITIONS_KEY)) - patch.partitions()
            )
            live.insert(live.conform(patch.scan()), overwrite=True)
            live.drop_partitions(empty_partitions)
            live.set_marks(marks)
            patch.drop()

    # Appending

    def append(self, rows: DataFrame) -> Table:
        """Append ``rows``, matching columns by name and adding new columns to the table schema."""
        rows = self._prepare(rows)
        CatalogEntry(self.spark, self.name, self.stored_layout()).insert(rows)
        return self

    def put_partitions(self, rows: DataFrame) -> None:
        """Write ``rows``, overwriting the partitions named in their partition column."""
        self._entry().insert(self._prepare(rows), overwrite=True)

    def put_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as batch ``batch_id``, overwriting any earlier attempt at that batch."""
        self._entry().insert(self._prepare(rows), overwrite=True, into=str(batch_id))

    def append_once(self, rows: DataFrame, batch_id: int) -> None:
        """Idempotently append the next batch in a numbered sequence.

        A stored batch is never rewritten, because a stream on this table would read it twice.
        """
        if not self.has_had(batch_id):
            if not self.has_batch(batch_id):
                self.put_batch(rows, batch_id)
            self._entry().set_marks({"last_batch": batch_id})

    def has_had(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` equals the ``last_batch`` mark, which indicates a replay.

        The caller will skip a replayed batch, so its commit is finalized here.
        """
        self.recover()
        last_batch = self.marks().get("last_batch")
        if last_batch is not None and batch_id < last_batch:
            raise FeedStateError(
                f"{self.name} is at batch {last_batch} and can't go back to batch {batch_id}"
            )
        return batch_id == last_batch

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a partition exists for ``batch_id``."""
        self.recover()
        return self.exists() and self._entry().has_partition(str(batch_id))

    def batches(self) -> list[int]:
        """Return the stored batch IDs in ascending order."""
        names = self.partitions() if self.exists() else ()
        return sorted(int(name) for name in names if name.removeprefix("-").isdigit())

    def read_batches(self, batch_ids: Collection[int]) -> DataFrame:
        """Read the rows of the given batches."""
        return self.read([str(batch_id) for batch_id in batch_ids])

    # Deleting data and updating metadata

    def drop_batches(self, batch_ids: Collection[int]) -> None:
        """Drop the given batches without touching other batches' files."""
        self.recover()
        self._entry().drop_partitions([str(batch_id) for batch_id in batch_ids])

    def delete(self, condition: Column) -> None:
        """Delete rows matching ``condition``, rewriting only the affected partitions."""
        self.recover()
        df = self._entry().scan()
        affected_partitions = {
            name
            for (name,) in df.filter(condition)
            .select(PARTITION_COLUMN)
            .distinct()
            .collect()
        }
        if affected_partitions:
            self.replace(
                df.filter(
                    _partition_filter(affected_partitions) & ~condition.eqNullSafe(True)
                ),
                affected_partitions,
            )

    def truncate(self) -> None:
        """Delete all rows, preserving the schema and marks."""
        self.recover()
        self._entry().truncate()

    def drop(self) -> None:
        """Drop the table if it exists."""
        if self.exists():
            self.recover()
            self._entry().drop()

    def mark(self, **marks: Any) -> None:
        """Set marks without changing any row."""
        self.recover()
        self._entry().set_marks(marks)

    def _entry(self, suffix: str = "") -> CatalogEntry:
        return CatalogEntry(self.spark, self.name + suffix, self.layout)

    def _found(self, suffix: str = "") -> CatalogEntry | None:
        entry = self._entry(suffix)
        return entry if entry.exists() else None

    def _pending_patch(self) -> CatalogEntry | None:
        return self._found(_PATCH) if self.layout else None

    def _new_draft(self, rows: DataFrame, marks: dict[str, Any]) -> CatalogEntry:
        # Register the draft before writing to it, so a failed write can be cleaned up via the catalog.
        if stale_draft := self._found(_DRAFT):
            stale_draft.drop()
        marks = self._bucket_marks() | marks
        draft = CatalogEntry(self.spark, self.name + _DRAFT, self._layout_by(marks))
        draft.create(rows.schema, marks, self.splittable)
        return draft

    def _bucket_marks(self) -> dict[str, int]:
        layout = self.stored_layout()
        return {"buckets": layout.buckets} if layout and layout.keys else {}

    def _layout_by(self, marks: dict[str, Any]) -> Layout | None:
        layout = self.layout
        return layout and layout.bucketed(
            *layout.keys, buckets=marks.get("buckets", layout.buckets)
        )

    def _publish(
        self, staged: CatalogEntry, partitions: Collection[str] | None = None
    ) -> None:
        self.recover()
        live = self._entry()
        if not live.exists():
            staged.rename(live)
        elif partitions is None:
            staged.rename(self._entry(_NEXT))
            live.rename(self._entry(_RETIRED))
        elif unexpected_partitions := staged.partitions() - set(partitions):
            raise ValueError(
                f"rows for {self.name} fall outside the replaced partitions: {unexpected_partitions}"
            )
        else:
            staged.set_marks({_PATCHED_PARTITIONS_KEY: sorted(partitions)})
            staged.rename(self._entry(_PATCH))

    def _prepare(self, rows: DataFrame) -> DataFrame:
        self.recover()
        if live := self._found():
            return live.conform(rows)
        self._entry().create(rows.schema, self._bucket_marks(), self.splittable)
        return rows


def _partition_filter(partitions: Collection[str]) -> Column:
    in_list = ", ".join(map(quote_text, sorted(partitions)))
    return expr(f"{PARTITION_COLUMN} IN ({in_list})" if in_list else "false")
