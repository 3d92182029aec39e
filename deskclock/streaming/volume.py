"""Event staging and streaming hourly event counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskclock.functions.times import start_of_hour
from deskclock.schema import (
    ACCOUNT_KEY,
    ASSIGNED,
    CREATED,
    EVENT_TYPES,
    OPENED,
    RESOLVED,
)
from deskclock.storage.scratch import materialize
from deskclock.storage.store import Table, TableStore, partition_by_month
from deskclock.streaming.runner import EVENTS_BY_DATE, append_new_events

COUNTED_TYPES = {
    "created_events": CREATED,
    "assignment_events": ASSIGNED,
    "resolved_events": RESOLVED,
    "opened_events": OPENED,
}
HOURLY_VOLUME = Table(
    "hourly_event_volume",
    """
    instance bigint, account_id bigint, hour_utc timestamp_ntz, events bigint,
    created_events bigint, assignment_events bigint, resolved_events bigint, opened_events bigint,
    other_events bigint
    """,
    partition_by_month("hour_utc"),
    key=[*ACCOUNT_KEY, "hour_utc"],
)


def stage_events(store: TableStore, batch: DataFrame) -> DataFrame:
    """Deduplicate the batch against the staged table, then append and return the new events."""
    return append_new_events(store, EVENTS_BY_DATE, batch)


def count_hourly(store: TableStore, batch: DataFrame) -> None:
    """Add new events to the hourly counts by event time, no matter how late they arrive."""
    event_type = F.col("event_type")
    count_exprs = {
        "events": F.count("*"),
        **{
            name: F.count_if(event_type == counted_type)
            for name, counted_type in COUNTED_TYPES.items()
        },
        "other_events": F.count("*") - F.count_if(event_type.isin(EVENT_TYPES)),
    }
    batch_counts = materialize(
        stage_events(store, batch)
        .groupBy(*ACCOUNT_KEY, start_of_hour("created_at_utc").alias("hour_utc"))
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    combined = store.lookup(HOURLY_VOLUME, batch_counts, HOURLY_VOLUME.key).unionByName(
        batch_counts
    )
    totals = combined.groupBy(*HOURLY_VOLUME.key).agg(
        *[F.sum(name).alias(name) for name in count_exprs]
    )
    store.upsert(HOURLY_VOLUME, totals)
