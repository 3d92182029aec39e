"""Sessionization of human agent activity by inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskclock.functions.times import (
    MINUTE,
    epoch_seconds,
    seconds_between,
    start_of_month,
)
from deskclock.marts.journey import join_assignee
from deskclock.schema import AGENT_KEY, RESOLVED, State
from deskclock.storage.scratch import materialize
from deskclock.storage.store import Table, TableStore, partition_by_month
from deskclock.streaming.volume import stage_events

SESSION_GAP_MINUTES = 30

SESSIONS = Table(
    "agent_sessions",
    """
    instance bigint, user_id bigint, session_start_utc timestamp_ntz, session_end_utc timestamp_ntz,
    events bigint, resolved_events bigint
    """,
    partition_by_month("session_start_utc"),
    key=[*AGENT_KEY, "session_start_utc"],
)


def update_sessions(
    store: TableStore,
    batch: DataFrame,
    agents: DataFrame,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> None:
    """Merge new activity into nearby stored sessions; a late event can merge two sessions.

    Events are pre-aggregated into fixed time buckets of ``gap_minutes``. The per-user window then
    processes at most one new row per bucket, regardless of the user's event volume.
    """
    event_time = F.col("created_at_utc")
    start = F.col("session_start_utc")
    end = F.col("session_end_utc")
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    activity = (
        join_assignee(stage_events(store, batch), agents)
        .where((F.col("holder_state") == State.HUMAN) & event_time.isNotNull())
        .select(
            *AGENT_KEY,
            event_time.alias("session_start_utc"),
            event_time.alias("session_end_utc"),
            F.lit(1).alias("events"),
            F.col("event_type")
            .eqNullSafe(RESOLVED)
            .cast("int")
            .alias("resolved_events"),
            F.floor(epoch_seconds(event_time) / (gap_minutes * MINUTE)).alias(
                "session"
            ),
        )
    )
    partial_sessions = materialize(_merge_sessions(activity))
    agent_time_ranges = partial_sessions.groupBy(*AGENT_KEY).agg(
        (F.min(start) - gap).alias("earliest"), (F.max(end) + gap).alias("latest")
    )
    # Sessions are partitioned by start month, so extend the lookback by the longest session.
    max_session_seconds = store.progress.get("longest_session_seconds", 0)
    lookback = gap + F.make_dt_interval(mins=F.lit(max_session_seconds // MINUTE + 1))
    month_bounds = start_of_month(start - lookback), start_of_month(end + gap)
    months = F.explode(F.sequence(*month_bounds, F.expr("interval 1 month")))
    candidate_sessions = (
        store.lookup(
            SESSIONS,
            partial_sessions.withColumn("session_start_utc", months),
            AGENT_KEY,
        )
        .join(agent_time_ranges, AGENT_KEY)
        .where((end >= F.col("earliest")) & (start <= F.col("latest")))
        .drop("earliest", "latest")
    )
    agent_window = Window.partitionBy(*AGENT_KEY).orderBy(start)
    max_previous_end = F.max(end).over(
        agent_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = (
        candidate_sessions.unionByName(partial_sessions)
        .withColumn("follows_gap", start > max_previous_end + gap)
        .withColumn("session", F.count_if("follows_gap").over(agent_window))
    )
    upserted = store.upsert(
        SESSIONS, _merge_sessions(sessionized), replacing=candidate_sessions
    )
    (batch_max_seconds,) = upserted.agg(F.max(seconds_between(start, end))).first()
    store.progress["longest_session_seconds"] = max(
        max_session_seconds, batch_max_seconds or 0
    )


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    sessions = intervals.groupBy(*AGENT_KEY, "session").agg(
        F.min("session_start_utc").alias("session_start_utc"),
        F.max("session_end_utc").alias("session_end_utc"),
        F.sum("events").alias("events"),
        F.sum("resolved_events").alias("resolved_events"),
    )
    return sessions.drop("session")
