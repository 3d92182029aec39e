"""Routing loop alerts for conversations that are repeatedly reassigned."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskclock.functions.times import start_of_hour
from deskclock.marts.staging import EVENTS
from deskclock.schema import ASSIGNED, CONVERSATION_KEY
from deskclock.storage.scratch import materialize
from deskclock.storage.store import (
    Table,
    TableStore,
    partition_by_date,
    partition_by_month,
)

MIN_REASSIGNMENT_MINUTES = 10

_HOUR_KEY = [*CONVERSATION_KEY, "hour_utc"]
_HOUR_KEY_SCHEMA = (
    "instance bigint, account_id bigint, conversation_id bigint, hour_utc timestamp_ntz"
)
_CHANGE_TIMES_SCHEMA = (
    "first_change_at_utc timestamp_ntz, last_change_at_utc timestamp_ntz"
)

REASSIGNMENTS = Table(
    "reassignment_hours",
    f"{_HOUR_KEY_SCHEMA}, minutes bigint, {_CHANGE_TIMES_SCHEMA}",
    partition_by_date("hour_utc"),
    _HOUR_KEY,
)
LOOP_ALERTS = Table(
    "routing_loop_alerts",
    f"{_HOUR_KEY_SCHEMA}, busy_minutes int, {_CHANGE_TIMES_SCHEMA}",
    partition_by_month("hour_utc"),
    _HOUR_KEY,
)


def update_alerts(
    store: TableStore,
    batch: DataFrame,
    min_busy_minutes: int = MIN_REASSIGNMENT_MINUTES,
) -> None:
    """Flag conversations reassigned in at least ``min_busy_minutes`` distinct minutes of an hour.

    Each minute sets one bit in an hourly bitmask. Updates are therefore idempotent and need no
    deduplication state, and events are counted no matter how late they arrive.
    """
    event_time = F.col("created_at_utc")
    assignments = EVENTS.clean(batch).where(F.col("event_type") == ASSIGNED)
    minute_masks = assignments.dropna(
        subset=["conversation_id", "created_at_utc"]
    ).select(
        *CONVERSATION_KEY,
        start_of_hour(event_time).alias("hour_utc"),
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.minute(event_time)
        ).alias("minutes"),
        event_time.alias("first_change_at_utc"),
        event_time.alias("last_change_at_utc"),
    )
    updates = materialize(_merge_hourly_reassignments(minute_masks))
    existing = store.lookup(REASSIGNMENTS, updates, _HOUR_KEY)
    merged = store.upsert(
        REASSIGNMENTS, _merge_hourly_reassignments(existing.unionByName(updates))
    )
    minute_counts = merged.withColumn("busy_minutes", F.bit_count("minutes"))
    store.upsert(
        LOOP_ALERTS, minute_counts.where(F.col("busy_minutes") >= min_busy_minutes)
    )


def _merge_hourly_reassignments(reassignments: DataFrame) -> DataFrame:
    return reassignments.groupBy(*_HOUR_KEY).agg(
        F.bit_or("minutes").alias("minutes"),
        F.min("first_change_at_utc").alias("first_change_at_utc"),
        F.max("last_change_at_utc").alias("last_change_at_utc"),
    )
