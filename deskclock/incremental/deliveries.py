"""Exactly-once processing of the initial full export and the incremental batches that follow it."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskclock.marts.staging import CONVERSATIONS, EVENTS, ExportSpec
from deskclock.operators.keys import union_all
from deskclock.sources.tables import InputFolder
from deskclock.storage.scratch import batch_scratch
from deskclock.storage.store import TableStore

logger = logging.getLogger(__name__)

FULL_EXPORT_BATCH_NO = 0
UPDATE_TABLES = {
    CONVERSATIONS.table: "conversation_updates",
    EVENTS.table: "event_updates",
}


@dataclass(frozen=True)
class Delivery:
    """Cleaned DataFrames with a ``batch_no`` column, keyed by the export table they update."""

    rows: dict[str, DataFrame]

    @classmethod
    def of(cls, conversations: DataFrame, events: DataFrame) -> "Delivery":
        return cls({CONVERSATIONS.table: conversations, EVENTS.table: events})

    @classmethod
    def all_in(cls, inputs: InputFolder, *exports: ExportSpec) -> "Delivery":
        """Load all batches of the given exports: the full export as batch 0, plus its updates."""

        def load_with_updates(export: ExportSpec) -> DataFrame:
            full_export = export.clean(inputs[export.table]).withColumn(
                "batch_no", F.lit(FULL_EXPORT_BATCH_NO)
            )
            return full_export.unionByName(
                export.clean(inputs[UPDATE_TABLES[export.table]], "batch_no")
            )

        return cls({export.table: load_with_updates(export) for export in exports})

    @property
    def conversations(self) -> DataFrame:
        return self.rows[CONVERSATIONS.table]

    @property
    def events(self) -> DataFrame:
        return self.rows[EVENTS.table]

    def where(self, condition: Column) -> "Delivery":
        """Filter every table by ``condition``."""
        return Delivery({table: df.where(condition) for table, df in self.rows.items()})

    def batch(self, batch_no: int) -> "Delivery":
        """Return the rows of a single batch."""
        return self.where(F.col("batch_no") == batch_no)

    def updates(self) -> "Delivery":
        """Return the incremental batches, excluding the full export."""
        return self.where(F.col("batch_no") != FULL_EXPORT_BATCH_NO)

    def batch_numbers(self) -> list[int]:
        """Return all batch numbers in ascending order, including that of the full export."""
        update_batches = union_all(
            [df.select("batch_no") for df in self.updates().rows.values()]
        )
        return sorted(
            [
                FULL_EXPORT_BATCH_NO,
                *(batch_no for (batch_no,) in update_batches.distinct().collect()),
            ]
        )


def apply_new_batches(
    store: TableStore,
    deliveries: Delivery,
    apply_batch: Callable[[int, Delivery], object],
) -> None:
    """Apply, in order, the batches that have not yet been applied to the store.

    Each batch's writes and its progress record are committed atomically, so an interrupted run can
    safely be restarted.
    """
    for batch_no in deliveries.batch_numbers():
        if batch_no in store.progress.get("applied_batches", []):
            continue
        logger.info("applying batch %d to %s", batch_no, store.root)
        with batch_scratch(store.spark), store.transaction():
            apply_batch(batch_no, deliveries.batch(batch_no))
            store.progress.setdefault("applied_batches", []).append(batch_no)
