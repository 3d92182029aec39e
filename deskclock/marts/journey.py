"""Reconstruct each conversation's journey from its events.

Each event starts an interval that ends at the next event. The interval's state is derived from that
event's user; assignees are never forward-filled. The last timestamped event is terminal, so an open
conversation accrues no time after it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskclock.functions.times import (
    MINUTE,
    minutes_between,
    seconds_between,
    minutes_to_seconds,
)
from deskclock.operators.keys import order_keys_by_cardinality
from deskclock.operators.ordered import OrderedGroups, lead_value, position
from deskclock.operators.rollup import total_minutes
from deskclock.operators.skew import HotKeys, join_dimension
from deskclock.schema import (
    ACCOUNT_KEY,
    ACTIVE_STATES,
    AGENT_KEY,
    CONTEXT_COLUMNS,
    CONVERSATION_INBOX_KEY,
    CONVERSATION_KEY,
    CREATED,
    OPENED,
    RESOLVED,
    SERVICE_STATES,
    State,
)

# Sort by timestamp, then ID. The other columns only break ties between versions of the same event.
EVENT_ORDER = [
    "created_at_utc",
    "event_id",
    "event_type",
    "user_id",
    "inbox_id",
    "updated_at_utc",
]

STATE_TOTALS = {
    "active_journey_minutes": ACTIVE_STATES,
    "queue_minutes": [State.QUEUE],
    "service_minutes": SERVICE_STATES,
    "ai_service_minutes": [State.AI],
    "human_service_minutes": [State.HUMAN],
    "unknown_service_minutes": [State.UNKNOWN],
}
EVENT_COUNTS = {"reopened_count": OPENED, "resolved_event_count": RESOLVED}
RESOLUTION_DURATION_COLUMNS = {
    "minutes_until_first_resolution": "first_resolved_at_utc",
    "minutes_until_last_resolution": "last_resolved_at_utc",
}
REPLY_DURATION_COLUMNS = {
    "minutes_until_first_reply": "first_reply_created_at_utc",
    "minutes_until_first_human_reply": "first_human_reply_created_at_utc",
}


def deduplicate_agents(agents: DataFrame) -> DataFrame:
    """Return one row per instance and user, flagged as AI if any of the user's records is."""
    return agents.groupBy(*AGENT_KEY).agg(
        F.min("agent_name").alias("agent_name"),
        F.min("agent_role").alias("agent_role"),
        F.bool_or("is_ai_agent").alias("is_ai_agent"),
    )


def join_assignee(df: DataFrame, agents: DataFrame) -> DataFrame:
    """Join agent attributes for ``user_id`` and derive ``holder_state`` from the assignee type."""
    agent_state = F.when(F.col("is_ai_agent"), State.AI).otherwise(State.HUMAN)
    unmatched_state = F.when(F.isnull("user_id"), State.QUEUE).otherwise(State.UNKNOWN)
    joined = join_dimension(
        df, agents.withColumn("holder_state", agent_state), AGENT_KEY
    )
    return joined.withColumn(
        "holder_state", F.coalesce("holder_state", unmatched_state)
    )


def build_event_timeline(events: OrderedGroups) -> OrderedGroups:
    """Number each conversation's staged events and add the next event's timestamp and type."""
    return events.with_columns(event_at_utc=F.col("created_at_utc")).scan(
        event_sequence=position(),
        next_event_at_utc=lead_value("created_at_utc"),
        next_event_type=lead_value("event_type"),
    )


def timeline(timeline_df: DataFrame) -> DataFrame:
    """Select the published columns from the output of :func:`build_event_timeline`."""
    return timeline_df.select(
        "event_id",
        "instance",
        "account_id",
        "inbox_id",
        "conversation_id",
        "event_type",
        "user_id",
        "event_at_utc",
        "event_sequence",
        "next_event_at_utc",
        "next_event_type",
    )


def classify_steps(timeline_df: DataFrame, agents: DataFrame) -> DataFrame:
    """Add the start, end, duration, assignee and state of the interval that each event starts."""
    state = (
        F.when(F.isnull("next_event_at_utc"), State.TERMINAL)
        .when(F.col("event_type") == RESOLVED, State.RESOLVED)
        .otherwise(F.col("holder_state"))
    )
    steps = join_assignee(timeline_df, agents).withColumns(
        {
            "interval_start_at_utc": F.col("event_at_utc"),
            "interval_end_at_utc": F.col("next_event_at_utc"),
            "interval_seconds": seconds_between("event_at_utc", "next_event_at_utc"),
            "assigned_user_id": F.col("user_id"),
            "assigned_agent_name": F.col("agent_name"),
            "assigned_agent_role": F.col("agent_role"),
            "interval_state": state,
        }
    )
    return steps.withColumn("interval_minutes", F.col("interval_seconds") / MINUTE)


def is_in_states(*states: str) -> Column:
    """Return a predicate that is true when ``interval_state`` is one of ``states``."""
    return F.col("interval_state").isin(*states)


def seconds_in_states(*states: str) -> Column:
    """Return ``interval_seconds`` if the interval is in one of ``states``, otherwise 0."""
    return F.when(is_in_states(*states), F.col("interval_seconds")).otherwise(0)


def intervals(
    steps: DataFrame,
    conversations: DataFrame,
    accounts: DataFrame,
    hot_event_keys: HotKeys,
    hot_snapshot_keys: HotKeys,
) -> DataFrame:
    """Enrich steps with conversation and account attributes.

    A step fans out to one row per conflicting version of either. Unmatched steps are retained.
    """
    snapshots = conversations.select(
        *CONVERSATION_KEY,
        "inbox_name",
        "team_name",
        "display_id",
        "resolution_level",
        F.col("status").alias("current_status"),
        # Distinguishes versions that match on the columns above, so the skew join can spread them.
        F.xxhash64("*").alias("snapshot_hash"),
    )
    enriched = hot_event_keys.left_join_many(steps, snapshots, hot_snapshot_keys)
    return join_dimension(enriched, accounts, ACCOUNT_KEY).select(
        *CONTEXT_COLUMNS,
        "event_id",
        "event_sequence",
        "event_type",
        "interval_start_at_utc",
        "interval_end_at_utc",
        "interval_minutes",
        "assigned_user_id",
        "assigned_agent_name",
        "assigned_agent_role",
        "is_ai_agent",
        "interval_state",
    )


def event_summary(intervals: DataFrame, **extra: Column) -> DataFrame:
    """Aggregate milestone timestamps, event counts and minutes per state by conversation and inbox.

    The total is null for a state that never occurs. ``extra`` aggregates run in the same pass.
    """
    event_type = F.col("event_type")
    start = F.col("interval_start_at_utc")
    minutes = F.col("interval_minutes")
    resolved_at = F.when(event_type == RESOLVED, start)
    summary = intervals.groupBy(*ACCOUNT_KEY, "inbox_id", "conversation_id").agg(
        F.min(F.when(event_type == CREATED, start)).alias("created_at_utc"),
        F.min(resolved_at).alias("first_resolved_at_utc"),
        F.max(resolved_at).alias("last_resolved_at_utc"),
        *[
            F.count_if(event_type == target_type).alias(name)
            for name, target_type in EVENT_COUNTS.items()
        ],
        *[
            total_minutes(F.when(is_in_states(*states), minutes)).column.alias(name)
            for name, states in STATE_TOTALS.items()
        ],
        *[aggregate.alias(name) for name, aggregate in extra.items()],
    )
    return summary.select(
        "*", *_duration_columns("created_at_utc", RESOLUTION_DURATION_COLUMNS)
    )


def build_event_summary_from_steps(
    steps: OrderedGroups, snapshots: OrderedGroups, accounts: DataFrame
) -> DataFrame:
    """Compute the same result as ``event_summary(intervals(...))`` without the join fan-out."""

    def count_duplicate_keys(
        df: DataFrame, keys: list[str], count_col: str
    ) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(F.count("*").alias(count_col))
            .where(f"{count_col} > 1")
        )

    summary = steps.per_group(event_summary)
    snapshot_versions = count_duplicate_keys(
        snapshots.rows, CONVERSATION_KEY, "snapshot_versions"
    )
    account_versions = count_duplicate_keys(accounts, ACCOUNT_KEY, "account_versions")
    with_counts = summary.join(
        snapshot_versions, order_keys_by_cardinality(CONVERSATION_KEY), "left"
    )
    with_counts = join_dimension(with_counts, account_versions, ACCOUNT_KEY)
    one = F.lit(1)
    duplicate_count = F.coalesce("snapshot_versions", one) * F.coalesce(
        "account_versions", one
    )
    return _scale_by_duplicate_count(with_counts, duplicate_count).select(
        *summary.columns
    )


def build_journey_summary(
    conversations: DataFrame,
    accounts: DataFrame,
    summary: DataFrame,
    hot_snapshot_keys: HotKeys,
) -> DataFrame:
    """Left join staged conversations to their :func:`event_summary` on conversation and inbox.

    Resolution times are measured from the creation event, falling back to the snapshot's creation
    time if that event is missing. Reply times come from the snapshot, so they are always measured
    from the snapshot's creation time.
    """
    snapshots = join_dimension(conversations, accounts, ACCOUNT_KEY)
    return _select_journey_columns(
        _join_event_summary(snapshots, summary, hot_snapshot_keys)
    )


def build_journey_summary_from_steps(
    steps: OrderedGroups,
    snapshots: OrderedGroups,
    accounts: DataFrame,
    hot_snapshot_keys: HotKeys,
    **extra: Column,
) -> DataFrame:
    """Compute :func:`build_journey_summary` and any ``extra`` aggregates in one pass per input."""
    enriched = snapshots.transform(lambda df: join_dimension(df, accounts, ACCOUNT_KEY))
    summary = steps.per_group(lambda df: event_summary(df, **extra))
    joined = _join_event_summary(
        enriched.with_group_size("copies").rows, summary, hot_snapshot_keys
    )
    return _select_journey_columns(
        _scale_by_duplicate_count(joined, F.col("copies")), *extra
    )


def sample_journeys(journeys: DataFrame, size: int = 10) -> DataFrame:
    """Return the journey summaries with the lowest conversation IDs, for spot-checking a build."""
    label_cols = ["account_name", "inbox_name", "team_name", "resolution_level"]
    sort_cols = [
        "conversation_id",
        *ACCOUNT_KEY,
        *label_cols,
        "inbox_id",
        "minutes_until_first_resolution",
    ]
    sample = journeys.orderBy(*map(F.asc_nulls_last, sort_cols)).limit(size)
    return sample.select(
        "conversation_id",
        *label_cols,
        "queue_minutes",
        "service_minutes",
        "ai_service_minutes",
        "human_service_minutes",
        "minutes_until_first_resolution",
        "has_events",
        "has_created_event",
        "has_resolution_event",
    )


def _duration_columns(start_col: str, end_cols: dict[str, str]) -> list[Column]:
    return [
        minutes_between(start_col, end_col).alias(name)
        for name, end_col in end_cols.items()
    ]


def _scale_by_duplicate_count(summary: DataFrame, duplicate_count: Column) -> DataFrame:
    """Scale counts and totals to match the fan-out from conflicting conversation or account rows."""
    counts = {name: duplicate_count * F.col(name) for name in EVENT_COUNTS}
    totals = {
        name: duplicate_count * minutes_to_seconds(name) / MINUTE
        for name in STATE_TOTALS
    }
    return summary.withColumns(counts | totals)


def _join_event_summary(
    snapshots: DataFrame, summary: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    snapshots = snapshots.withColumnsRenamed(
        {"status": "current_status", "created_at_utc": "conversation_created_at_utc"}
    )
    summary = summary.withColumnRenamed("created_at_utc", "event_created_at_utc")
    return hot_keys.join(snapshots, summary, CONVERSATION_INBOX_KEY, "left")


def _select_journey_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    created_at = F.coalesce("event_created_at_utc", "conversation_created_at_utc")
    zero = F.lit(0)
    return df.withColumn("created_at_utc", created_at).select(
        *CONTEXT_COLUMNS,
        "conversation_created_at_utc",
        "event_created_at_utc",
        "created_at_utc",
        *RESOLUTION_DURATION_COLUMNS.values(),
        *[
            F.coalesce(name, zero).alias(name)
            for name in [*EVENT_COUNTS, *STATE_TOTALS]
        ],
        *_duration_columns("created_at_utc", RESOLUTION_DURATION_COLUMNS),
        *REPLY_DURATION_COLUMNS.values(),
        *_duration_columns("conversation_created_at_utc", REPLY_DURATION_COLUMNS),
        F.isnotnull("reopened_count").alias("has_events"),
        F.isnotnull("event_created_at_utc").alias("has_created_event"),
        F.isnotnull("first_resolved_at_utc").alias("has_resolution_event"),
        *extra_cols,
    )
