"""Incremental jobs that read a folder of full exports and their update tables.

Each job maintains its own store at ``output`` and applies only batches that have not yet been
applied. If ``output`` is omitted, the job creates a new store in scratch space.
"""

import warnings
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deskclock.incremental import history, retention
from deskclock.incremental.deliveries import (
    FULL_EXPORT_BATCH_NO,
    Delivery,
    apply_new_batches,
)
from deskclock.marts.staging import (
    CONVERSATIONS,
    EVENTS,
    ExportSpec,
    get_latest_events,
    get_latest_snapshots,
)
from deskclock.sources.tables import InputFolder
from deskclock.storage.store import TableStore


def conversation_status_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each conversation's status, team, assignee and level history from its snapshots."""
    _, deliveries, store = _open(spark, data_dir, output, CONVERSATIONS)
    apply_new_batches(
        store,
        deliveries,
        lambda _, batch: history.merge_history(store, batch.conversations),
    )
    return store.read(history.HISTORY)


def _open(
    spark: SparkSession, data_dir: str, output: str | None, *exports: ExportSpec
) -> tuple[InputFolder, Delivery, TableStore]:
    inputs = InputFolder(spark, data_dir)
    return inputs, Delivery.all_in(inputs, *exports), TableStore.at(spark, output)
