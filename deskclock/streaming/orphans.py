"""Tracking of orphan events, which have no matching conversation in the snapshot stream yet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskclock.operators.keys import join_null_safe, union_all
from deskclock.operators.semijoin import filter_by_bloom
from deskclock.schema import ACCOUNT_KEY, CONVERSATION_KEY
from deskclock.storage.scratch import materialize
from deskclock.storage.store import Table, TableStore, partition_by_id_range
from deskclock.streaming.runner import EVENTS_BY_CONVERSATION, append_new_events

KNOWN_CONVERSATIONS = Table(
    "known_conversations",
    "instance bigint, account_id bigint, conversation_id bigint",
    partition_by_id_range("conversation_id"),
)
ORPHAN_EVENTS = Table(
    "orphan_events",
    """
    instance bigint, account_id bigint, conversation_id bigint, orphan_events bigint,
    first_event_at_utc timestamp_ntz, last_event_at_utc timestamp_ntz
    """,
    partition_by_id_range("conversation_id"),
    key=CONVERSATION_KEY,
)


def union_streams(raw_events: DataFrame, raw_snapshots: DataFrame) -> DataFrame:
    """Union the event and snapshot streams so that they share one checkpoint and one commit."""
    snapshot_keys = raw_snapshots.select(
        *ACCOUNT_KEY,
        F.col("id").alias("conversation_id"),
        F.lit(True).alias("is_snapshot")
    )
    return union_all(
        [raw_events.withColumn("is_snapshot", F.lit(False)), snapshot_keys]
    )


def update_orphans(store: TableStore, batch: DataFrame) -> None:
    """Count new events of unknown conversations and delete orphans whose conversation has arrived.

    Matched events are never needed again, so only orphans are appended to the event log.
    """
    snapshot_keys = batch.where("is_snapshot").select(*CONVERSATION_KEY).distinct()
    new_keys = store.append(
        KNOWN_CONVERSATIONS,
        snapshot_keys.subtract(
            store.lookup(KNOWN_CONVERSATIONS, snapshot_keys, CONVERSATION_KEY)
        ),
    )
    events = batch.where("not is_snapshot")
    referenced_keys = materialize(events.select(*CONVERSATION_KEY).distinct())
    known_keys = store.lookup(KNOWN_CONVERSATIONS, referenced_keys, CONVERSATION_KEY)
    unknown_keys = materialize(
        referenced_keys.join(known_keys, CONVERSATION_KEY, "left_anti")
    )
    candidates = filter_by_bloom(events, unknown_keys).distinct()
    unmatched = materialize(
        join_null_safe(candidates, unknown_keys, CONVERSATION_KEY, "left_semi")
    )
    new_events = append_new_events(store, EVENTS_BY_CONVERSATION, unmatched)
    updates = new_events.select(
        *CONVERSATION_KEY, F.lit(1), "created_at_utc", "created_at_utc"
    )
    orphans = (
        store.lookup(ORPHAN_EVENTS, new_events, CONVERSATION_KEY)
        .union(updates)
        .groupBy(*CONVERSATION_KEY)
        .agg(
            F.sum("orphan_events").alias("orphan_events"),
            F.min("first_event_at_utc").alias("first_event_at_utc"),
            F.max("last_event_at_utc").alias("last_event_at_utc"),
        )
    )
    store.upsert(
        ORPHAN_EVENTS,
        orphans,
        replacing=store.lookup(ORPHAN_EVENTS, new_keys, CONVERSATION_KEY),
    )
