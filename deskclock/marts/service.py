"""The per-conversation service-time table and its rollups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskclock.marts.measures import aggregate_measures
from deskclock.schema import SERVICE_TIME_METRICS, column_names

ALL_MEASURES = [
    "conversations",
    "resolved_conversations",
    "reopened_conversations",
    "avg_resolution_time_minutes",
    "median_resolution_time_minutes",
    "avg_queue_minutes",
    "avg_service_minutes",
    "avg_ai_service_minutes",
    "avg_human_service_minutes",
    "avg_first_reply_time_minutes",
    "avg_first_human_reply_time_minutes",
    "conversations_with_quality_issue",
]


def all_measures_except(*excluded: str) -> list[str]:
    """Return :data:`ALL_MEASURES` without the excluded names, preserving order."""
    return [name for name in ALL_MEASURES if name not in excluded]


CORE_MEASURES = all_measures_except(
    "reopened_conversations",
    "median_resolution_time_minutes",
    "avg_first_human_reply_time_minutes",
)


def service_time_metrics(journeys: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build the central service-time fact table.

    Resolution time is measured to the last resolution, so it spans reopenings. A conversation
    with an unknown status and no resolution event gets null flags rather than false.
    ``passthrough_cols`` are appended after the fact table's columns.
    """
    has_resolved_status = F.col("current_status") == "resolved"
    has_resolution = F.col("has_resolution_event")
    has_issue = (
        ~F.col("has_created_event")
        | (has_resolved_status & ~has_resolution)
        | (F.col("unknown_service_minutes") > 0)
    )
    return journeys.withColumns(
        {
            "is_resolved": has_resolved_status | has_resolution,
            "was_reopened": F.col("reopened_count") > 0,
            "resolution_time_minutes": F.col("minutes_until_last_resolution"),
            "first_resolution_time_minutes": F.col("minutes_until_first_resolution"),
            "first_reply_time_minutes": F.col("minutes_until_first_reply"),
            "first_human_reply_time_minutes": F.col("minutes_until_first_human_reply"),
            "has_data_quality_issue": has_issue,
        }
    ).select(*column_names(SERVICE_TIME_METRICS), *passthrough_cols)


def by_account(
    metrics: DataFrame, measures: Sequence[str] = tuple(ALL_MEASURES)
) -> DataFrame:
    """Aggregate by account, combining accounts that share an id and name across instances."""
    return aggregate_measures(metrics, ["account_id", "account_name"], measures)


def by_inbox(metrics: DataFrame) -> DataFrame:
    """Aggregate the core measures by account and inbox."""
    keys = ["account_id", "account_name", "inbox_id", "inbox_name"]
    return aggregate_measures(metrics, keys, CORE_MEASURES)


def by_team(metrics: DataFrame) -> DataFrame:
    """Aggregate the core measures by account and team; null teams form their own group."""
    return aggregate_measures(
        metrics, ["account_id", "account_name", "team_name"], CORE_MEASURES
    )


def by_resolution_level(
    metrics: DataFrame, measures: Sequence[str] = tuple(ALL_MEASURES)
) -> DataFrame:
    """Aggregate by resolution level across all tenants; null levels form their own group."""
    return aggregate_measures(metrics, ["resolution_level"], measures)


def sort_by_level(level_rollup: DataFrame) -> DataFrame:
    """Sort a rollup by resolution level in ascending order, nulls last."""
    return level_rollup.orderBy(F.asc_nulls_last("resolution_level"))


def lookup_conversation(metrics: DataFrame, conversation_id: int) -> DataFrame:
    """Return the milestones of all conversations with the given id, across tenants."""
    return metrics.where(F.col("conversation_id") == conversation_id).select(
        "conversation_id",
        "account_name",
        "inbox_name",
        "team_name",
        "resolution_level",
        "created_at_utc",
        "first_resolved_at_utc",
        "last_resolved_at_utc",
        "first_resolution_time_minutes",
        "resolution_time_minutes",
    )
