"""Apply, resume and roll back loads whose rows are already typed and assigned a load number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from terrace.operators.keyed import LOAD_NO
from terrace.plans import keyed_writes
from terrace.plans.repairs import restore_replaced_rows
from terrace.plans.spec import FeedSpec
from terrace.sources.layout import Layout
from terrace.sources.warehouse import Warehouse

_LOAD_LAYOUT = Layout.by_value(LOAD_NO)


class TypedLoadQueue:
    """A queue of numbered loads and their target history and staging tables.

    A load consists of three writes: history, staging, and removal from the queue. The first two are
    idempotent, so :meth:`run` can resume an interrupted load from any point. The tables are
    separate from those of a :class:`Feed` with the same spec.
    """

    def __init__(self, warehouse: Warehouse, spec: FeedSpec):
        self.keys = spec.load_key
        self.queue = warehouse.processed(f"{spec.name}_queued", _LOAD_LAYOUT)
        self.history = warehouse.processed(f"{spec.name}_loaded", _LOAD_LAYOUT)
        self.original = warehouse.processed(f"{spec.name}_original")
        self.staging = warehouse.analytics(
            f"stg_{spec.name}_typed", spec.staging_layout
        )

    def start(self, initial_df: DataFrame) -> None:
        """Seed staging with ``initial_df`` under a null load number, and create an empty history.

        The rows are also stored separately so that a rollback can restore them.
        """
        seed_df = initial_df.withColumn(LOAD_NO, lit(None).cast("int"))
        self.history.create_like(seed_df)
        self.staging.clone_from(self.original.replace(seed_df))

    def run(self) -> None:
        """Apply every queued load, in ascending order."""
        for load_no in self.unfinished():
            self.apply(load_no)

    def apply(self, load_no: int) -> None:
        """Write the first queued load to history and staging, then dequeue it."""
        self.write_history(load_no)
        self.write_staging(load_no)
        self.queue.drop_batches([load_no])

    def unfinished(self) -> list[int]:
        """Return the queued load numbers; the first load may be partially applied."""
        return self.queue.batches()

    def write_history(self, load_no: int) -> None:
        """Idempotently append a queued load to history."""
        self.history.append_once(self.queue.read_batches([load_no]), load_no)

    def write_staging(self, load_no: int) -> None:
        """Idempotently write a queued load to staging, replacing rows with matching keys."""
        if not self.staging.has_had(load_no):
            batch_df = self.queue.read_batches([load_no])
            keyed_writes.replace_keys(
                self.staging, batch_df, self.keys, last_batch=load_no
            )

    def withdraw(self, load_no: int) -> None:
        """Roll back one load from history and staging, preserving later loads.

        Staging is restored first, so the call is safe to retry.
        """
        other_loads_df = self.history.read(self.history.partitions() - {str(load_no)})
        restore_replaced_rows(
            self.staging,
            other_loads_df.unionByName(self.original.read()),
            self.keys,
            load_no,
        )
        self.history.drop_batches([load_no])
