"""Streaming jobs over a data directory, whose event table may be a directory receiving new files.

Each call processes the files that have arrived since the last call with the same ``output`` and
returns the stored result. Without an ``output``, it starts from empty state in scratch storage.
``options`` are passed to the file source, for example ``maxFilesPerTrigger``.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deskclock.marts.staging import CONVERSATIONS, EVENTS
from deskclock.schema import RAW_CONVERSATIONS, RAW_EVENTS
from deskclock.sources.tables import InputFolder
from deskclock.storage.store import TableStore
from deskclock.streaming import (
    conversations,
    loops,
    orphans,
    queue_alerts,
    sessions,
    volume,
)
from deskclock.streaming.runner import EVENTS_BY_DATE, StreamJob, read_file_stream


def stream_stage_events(
    spark: SparkSession, data_dir: str, output: str | None = None, **options: str
) -> DataFrame:
    """Clean incoming events and append each to the staged event table exactly once."""
    store = _run_event_stream(spark, data_dir, output, options, volume.stage_events)
    return store.read(EVENTS_BY_DATE)


def stream_hourly_event_volume(
    spark: SparkSession, data_dir: str, output: str | None = None, **options: str
) -> DataFrame:
    """Maintain hourly counts of created, assigned, resolved and reopened events per account."""
    store = _run_event_stream(spark, data_dir, output, options, volume.count_hourly)
    return store.read(volume.HOURLY_VOLUME)


def stream_queue_wait_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None, **options: str
) -> DataFrame:
    """Alert on queue waits over 30 minutes, retracting alerts that late events invalidate."""
    store = _run_event_stream(
        spark, data_dir, output, options, queue_alerts.update_alerts
    )
    return queue_alerts.read_alerts(store)


def stream_orphan_events(
    spark: SparkSession, data_dir: str, output: str | None = None, **options: str
) -> DataFrame:
    """Track events whose conversation has not arrived on the snapshot stream."""
    inputs = InputFolder(spark, data_dir)
    combined_stream = orphans.union_streams(
        read_file_stream(spark, inputs.path_of(EVENTS.table), RAW_EVENTS, options),
        read_file_stream(
            spark, inputs.path_of(CONVERSATIONS.table), RAW_CONVERSATIONS, options
        ),
    )
    job = StreamJob(
        combined_stream, TableStore.at(spark, output), orphans.update_orphans
    )
    return job.catch_up().read(orphans.ORPHAN_EVENTS)


def stream_routing_loops(
    spark: SparkSession, data_dir: str, output: str | None = None, **options: str
) -> DataFrame:
    """Alert on conversations that are repeatedly reassigned within one hour."""
    store = _run_event_stream(spark, data_dir, output, options, loops.update_alerts)
    return store.read(loops.LOOP_ALERTS)


def _run_event_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    options: dict[str, str],
    process_batch: Callable[[TableStore, DataFrame], object],
) -> TableStore:
    inputs = InputFolder(spark, data_dir)
    events = read_file_stream(spark, inputs.path_of(EVENTS.table), RAW_EVENTS, options)
    return StreamJob(events, TableStore.at(spark, output), process_batch).catch_up()
