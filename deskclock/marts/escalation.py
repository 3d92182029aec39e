"""Escalation metrics: time to first human assignment, and from there to the first human reply."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskclock.functions.times import minutes_between
from deskclock.marts.journey import is_in_states
from deskclock.marts.measures import aggregate_measures
from deskclock.operators.ordered import OrderedGroups, running_sum
from deskclock.operators.skew import HotKeys, join_dimension
from deskclock.schema import (
    ACCOUNT_KEY,
    CONTEXT_COLUMNS,
    CONVERSATION_INBOX_KEY,
    CONVERSATION_KEY,
    State,
)

WAIT_COLUMN = "human_wait_until_first_reply_minutes"
MEAN_WAIT_COLUMN = f"avg_{WAIT_COLUMN}"
MEDIAN_WAIT_COLUMN = f"median_{WAIT_COLUMN}"

AGENT_MEASURES = (
    "escalated_conversations",
    "escalated_conversations_with_human_reply",
    MEAN_WAIT_COLUMN,
    MEDIAN_WAIT_COLUMN,
    "avg_minutes_until_human_assignment",
    "avg_human_service_minutes",
    "avg_resolution_time_minutes",
    "conversations_with_reply_before_assignment",
    "conversations_with_quality_issue",
)
TEAM_MEASURES = tuple(
    name
    for name in AGENT_MEASURES
    if name != "conversations_with_reply_before_assignment"
)

_ASSIGNMENT_COLUMNS = {
    "first_human_assignee_id": "assigned_user_id",
    "first_human_assignee_name": "assigned_agent_name",
    "first_human_assigned_at_utc": "interval_start_at_utc",
}


def first_human_assignment(intervals: DataFrame) -> DataFrame:
    """Return each conversation's first human service interval. No prior AI interval is required.

    An assignment that is the conversation's last event does not start an interval and is ignored.
    """
    first_interval = F.min_by(
        F.struct("inbox_id", *_ASSIGNMENT_COLUMNS.values()), "event_sequence"
    ).alias("first")
    assignments = (
        intervals.where(is_in_states(State.HUMAN))
        .groupBy(*CONVERSATION_KEY)
        .agg(first_interval)
    )
    return assignments.select(
        *ACCOUNT_KEY,
        "first.inbox_id",
        "conversation_id",
        *[
            F.col(f"first.{source}").alias(name)
            for name, source in _ASSIGNMENT_COLUMNS.items()
        ],
    )


def build_escalation_metrics(
    metrics: DataFrame, assignments: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Compute both wait times for conversations first assigned to a human in their own inbox."""
    return _add_wait_times(
        hot_keys.join(metrics, assignments, CONVERSATION_INBOX_KEY, "inner")
    )


def add_human_step_count(steps: OrderedGroups) -> OrderedGroups:
    """Add ``human_steps``, an inclusive running count of each conversation's human intervals."""
    return steps.scan(human_steps=running_sum(is_in_states(State.HUMAN).cast("int")))


def first_assignment_aggregates() -> dict[str, Column]:
    """Return aggregates that extract the first human assignment after :func:`add_human_step_count`.

    Computing them with the event summary avoids a second pass over the events and a join.
    """
    is_first = is_in_states(State.HUMAN) & (F.col("human_steps") == 1)
    output_cols = ["first_human_assignee_id", "first_human_assigned_at_utc"]
    return {
        name: F.max(F.when(is_first, F.col(_ASSIGNMENT_COLUMNS[name])))
        for name in output_cols
    }


def build_escalation_metrics_from_facts(
    facts: DataFrame, agents: DataFrame
) -> DataFrame:
    """Compute :func:`build_escalation_metrics` from facts with :func:`first_assignment_aggregates`."""
    agent_names = agents.select(
        "instance",
        F.col("user_id").alias("first_human_assignee_id"),
        F.col("agent_name").alias("first_human_assignee_name"),
    )
    escalated = facts.where(F.isnotnull("first_human_assignee_id"))
    return _add_wait_times(
        join_dimension(escalated, agent_names, ["instance", "first_human_assignee_id"])
    )


def _add_wait_times(escalated: DataFrame) -> DataFrame:
    assigned_at = "first_human_assigned_at_utc"
    replied_at = "first_human_reply_created_at_utc"
    wait_minutes = minutes_between(assigned_at, replied_at)
    return escalated.select(
        *CONTEXT_COLUMNS,
        "created_at_utc",
        *_ASSIGNMENT_COLUMNS,
        replied_at,
        wait_minutes.alias(WAIT_COLUMN),
        minutes_between("created_at_utc", assigned_at).alias(
            "minutes_until_human_assignment"
        ),
        "resolution_time_minutes",
        "queue_minutes",
        "human_service_minutes",
        "ai_service_minutes",
        "was_reopened",
        "has_data_quality_issue",
        F.isnotnull(replied_at).alias("has_first_human_reply"),
        (wait_minutes < 0).alias("has_human_reply_before_assignment"),
    )


def by_agent(escalations: DataFrame) -> DataFrame:
    """Aggregate by first human assignee, attributing all of a conversation's minutes to them."""
    renamed = escalations.withColumnsRenamed(
        {
            "first_human_assignee_id": "agent_user_id",
            "first_human_assignee_name": "agent_name",
        }
    )
    return aggregate_measures(
        renamed, ["instance", "agent_user_id", "agent_name"], AGENT_MEASURES
    )


def by_team(
    escalations: DataFrame, measures: Sequence[str] = TEAM_MEASURES
) -> DataFrame:
    """Aggregate by account and team. Rows with a null team form their own group."""
    return aggregate_measures(
        escalations, ["account_id", "account_name", "team_name"], measures
    )
