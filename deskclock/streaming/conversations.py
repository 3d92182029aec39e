"""Streaming per-conversation tables: current state and service-time metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskclock.incremental.refresh import METRICS
from deskclock.marts.journey import EVENT_ORDER, join_assignee
from deskclock.operators.ordered import sort_key
from deskclock.plans.desk import Desk, StagedDesk
from deskclock.schema import (
    CONVERSATION_KEY,
    OPENED,
    RESOLVED,
    STAGED_CONVERSATIONS,
    State,
)
from deskclock.storage.scratch import materialize_all
from deskclock.storage.store import Table, TableStore, partition_by_id_range
from deskclock.streaming.runner import EVENTS_BY_CONVERSATION, append_new_events
from deskclock.streaming.volume import stage_events

# Store the full latest event, because all of its columns are part of the event sort key.
CONVERSATION_STATE = Table(
    "conversation_board",
    """
    instance bigint, account_id bigint, conversation_id bigint, current_state string,
    first_event_at_utc timestamp_ntz, event_count bigint, reopened_count bigint,
    created_at_utc timestamp_ntz, event_id bigint, event_type string, user_id bigint,
    inbox_id bigint, updated_at_utc timestamp_ntz
    """,
    partition_by_id_range("conversation_id"),
    key=CONVERSATION_KEY,
)
SNAPSHOTS = Table(
    "staged_conversations",
    STAGED_CONVERSATIONS,
    partition_by_id_range("conversation_id"),
)


def upsert_conversation_state(
    store: TableStore, batch: DataFrame, agents: DataFrame
) -> None:
    """Merge new events into each conversation's state, by event time rather than arrival order."""
    new_events = stage_events(store, batch).dropna(
        subset=["conversation_id", "created_at_utc"]
    )
    updates = new_events.withColumns(
        {
            "first_event_at_utc": F.col("created_at_utc"),
            "event_count": F.lit(1),
            "reopened_count": F.col("event_type").eqNullSafe(OPENED).cast("int"),
        }
    )
    existing = store.lookup(CONVERSATION_STATE, new_events, CONVERSATION_KEY).drop(
        "current_state"
    )
    merged = (
        existing.unionByName(updates)
        .groupBy(*CONVERSATION_KEY)
        .agg(
            F.min("first_event_at_utc").alias("first_event_at_utc"),
            F.sum("event_count").alias("event_count"),
            F.sum("reopened_count").alias("reopened_count"),
            F.max(sort_key(EVENT_ORDER)).alias("last"),
        )
        .select("*", "last.*")
    )
    state = F.when(F.col("event_type") == RESOLVED, State.RESOLVED).otherwise(
        F.col("holder_state")
    )
    store.upsert(
        CONVERSATION_STATE,
        join_assignee(merged, agents).withColumn("current_state", state),
    )


def read_conversation_state(store: TableStore) -> DataFrame:
    """Return the current state and assignee of each conversation."""
    return store.read(CONVERSATION_STATE).select(
        *CONVERSATION_KEY,
        "current_state",
        "user_id",
        F.col("event_id").alias("last_event_id"),
        F.col("created_at_utc").alias("last_event_at_utc"),
        "first_event_at_utc",
        "event_count",
        "reopened_count",
    )


def update_metrics(
    store: TableStore, batch: DataFrame, raw_tables: Mapping[str, DataFrame]
) -> None:
    """Recompute metrics from the full event history of each conversation with new events.

    ``raw_tables`` provides the static accounts, agents and snapshots. The first micro-batch
    computes all conversations, so that those without any events also get a row.
    """
    is_first_batch = store.is_empty(SNAPSHOTS)
    new_events = append_new_events(store, EVENTS_BY_CONVERSATION, batch)
    if is_first_batch:
        snapshots = store.append(SNAPSHOTS, Desk(raw_tables).distinct_conversations)
        events = store.read(EVENTS_BY_CONVERSATION)
    else:
        affected_keys = new_events.select(*CONVERSATION_KEY).dropna()
        snapshots, events = materialize_all(
            store.lookup(SNAPSHOTS, affected_keys, CONVERSATION_KEY),
            store.lookup(EVENTS_BY_CONVERSATION, affected_keys, CONVERSATION_KEY),
        )
    store.upsert(METRICS, StagedDesk.of(raw_tables, snapshots, events).metrics)
