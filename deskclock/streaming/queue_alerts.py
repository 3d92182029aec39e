"""Alerts on conversations that remain unassigned for too long.

Time is measured by the maximum event time seen, not the wall clock, so replays are deterministic.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskclock.functions.times import MINUTE, epoch_seconds, minutes_between
from deskclock.marts.journey import EVENT_ORDER
from deskclock.operators.ordered import OrderedGroups, lead_value
from deskclock.schema import CONVERSATION_KEY, RESOLVED
from deskclock.session import run_together
from deskclock.storage.scratch import materialize
from deskclock.storage.store import Table, TableStore, partition_by_id_range
from deskclock.streaming.runner import EVENTS_BY_CONVERSATION, append_new_events

MAX_WAIT_MINUTES = 30

_WAIT_SCHEMA = """
    instance bigint, account_id bigint, conversation_id bigint, event_id bigint,
    queued_at_utc timestamp_ntz, ended_at_utc timestamp_ntz, wait_minutes double
"""
ENDED_ALERTS = Table(
    "ended_wait_alerts",
    _WAIT_SCHEMA,
    partition_by_id_range("conversation_id"),
    CONVERSATION_KEY,
)
ONGOING_WAITS = Table(
    "ongoing_waits",
    _WAIT_SCHEMA,
    partition_by_id_range("conversation_id"),
    CONVERSATION_KEY,
)


def compute_queue_waits(events: DataFrame) -> DataFrame:
    """Return the queue wait started by each unassigning event; ongoing waits have a null end."""
    valid_events = events.dropna(subset=["conversation_id", "created_at_utc"])
    with_end_time = OrderedGroups.of(valid_events, CONVERSATION_KEY, EVENT_ORDER).scan(
        ended_at_utc=lead_value("created_at_utc")
    )
    is_queued = F.isnull("user_id") & ~F.col("event_type").eqNullSafe(RESOLVED)
    return with_end_time.rows.where(is_queued).select(
        *CONVERSATION_KEY,
        "event_id",
        F.col("created_at_utc").alias("queued_at_utc"),
        "ended_at_utc",
        minutes_between("created_at_utc", "ended_at_utc").alias("wait_minutes"),
    )


def update_alerts(
    store: TableStore, batch: DataFrame, max_wait_minutes: float = MAX_WAIT_MINUTES
) -> None:
    """Recompute waits only for conversations with new events, and advance the event-time clock.

    All rows of an affected conversation are replaced, which retracts any alert that a late event
    invalidates.
    """
    snapshot = store.snapshot()
    new_events = append_new_events(store, EVENTS_BY_CONVERSATION, batch)
    new_events = new_events.dropna(subset=["conversation_id", "created_at_utc"])
    max_event_time = new_events.agg(epoch_seconds(F.max("created_at_utc"))).first()[0]
    if max_event_time is None:
        return
    store.progress["clock"] = max(
        max_event_time, store.progress.get("clock", max_event_time)
    )
    store.progress["max_wait_minutes"] = max_wait_minutes

    exceeds_limit = F.col("wait_minutes") > max_wait_minutes
    is_ongoing = F.isnull("ended_at_utc")
    history = materialize(
        snapshot.lookup(EVENTS_BY_CONVERSATION, new_events, CONVERSATION_KEY)
    )
    waits = materialize(
        compute_queue_waits(history.union(new_events)).where(exceeds_limit | is_ongoing)
    )

    def replace_affected_rows(table: Table, df: DataFrame) -> None:
        store.upsert(
            table, df, replacing=store.lookup(table, new_events, CONVERSATION_KEY)
        )

    run_together(
        store.spark,
        [
            partial(replace_affected_rows, ENDED_ALERTS, waits.where(exceeds_limit)),
            partial(replace_affected_rows, ONGOING_WAITS, waits.where(is_ongoing)),
        ],
    )


def read_alerts(store: TableStore) -> DataFrame:
    """Return alerts for ended waits and for ongoing waits that currently exceed the limit."""
    max_event_time, limit = (
        F.lit(store.progress.get(name)) for name in ("clock", "max_wait_minutes")
    )
    elapsed_minutes = (max_event_time - epoch_seconds("queued_at_utc")) / MINUTE
    ongoing = store.read(ONGOING_WAITS).withColumn("wait_minutes", elapsed_minutes)
    return store.read(ENDED_ALERTS).union(ongoing.where(F.col("wait_minutes") > limit))
