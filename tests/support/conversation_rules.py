"""Plain Python reference implementations of the per-conversation tables."""

from collections import defaultdict
from datetime import datetime

from deskclock.schema import SERVICE_TIME_METRICS, column_names

EVENT_SUMMARY_SCHEMA = """
    instance bigint, account_id bigint, inbox_id bigint, conversation_id bigint,
    created_at_utc timestamp_ntz, first_resolved_at_utc timestamp_ntz,
    last_resolved_at_utc timestamp_ntz, reopened_count bigint, resolved_event_count bigint,
    active_journey_minutes double, queue_minutes double, service_minutes double,
    ai_service_minutes double, human_service_minutes double, unknown_service_minutes double,
    minutes_until_first_resolution double, minutes_until_last_resolution double
"""

# Maps each interval state to the total columns that include its duration.
TOTAL_COLUMNS_BY_STATE = {
    "queue": ["queue_minutes", "active_journey_minutes"],
    "ai_service": ["ai_service_minutes", "service_minutes", "active_journey_minutes"],
    "human_service": [
        "human_service_minutes",
        "service_minutes",
        "active_journey_minutes",
    ],
    "unknown_assignee_service": [
        "unknown_service_minutes",
        "service_minutes",
        "active_journey_minutes",
    ],
}

# Metrics that are aliases of journey summary columns.
JOURNEY_COLUMN_BY_METRIC = {
    "resolution_time_minutes": "minutes_until_last_resolution",
    "first_resolution_time_minutes": "minutes_until_first_resolution",
    "first_reply_time_minutes": "minutes_until_first_reply",
    "first_human_reply_time_minutes": "minutes_until_first_human_reply",
}

LABEL_COLUMNS = ["account_name", "inbox_name", "team_name", "resolution_level"]


def minutes(start: datetime | None, end: datetime | None) -> float | None:
    if start is None or end is None:
        return None
    return (
        end.replace(microsecond=0) - start.replace(microsecond=0)
    ).total_seconds() / 60


def summarize_events(intervals: list[dict]) -> list[dict]:
    columns = column_names(EVENT_SUMMARY_SCHEMA)
    journeys = defaultdict(list)
    for interval in intervals:
        journeys[tuple(interval[name] for name in columns[:4])].append(interval)
    summaries = []
    for key, journey in journeys.items():
        event_times, total_seconds = defaultdict(list), defaultdict(int)
        for interval in journey:
            event_times[interval["event_type"]].append(
                interval["interval_start_at_utc"]
            )
            for column in TOTAL_COLUMNS_BY_STATE.get(interval["interval_state"], []):
                total_seconds[column] += round(60 * interval["interval_minutes"])
        row = dict.fromkeys(columns) | dict(zip(columns, key))
        row.update((column, seconds / 60) for column, seconds in total_seconds.items())
        row["reopened_count"] = len(event_times["conversation_opened"])
        row["resolved_event_count"] = len(event_times["conversation_resolved"])
        row["created_at_utc"] = min(
            filter(None, event_times["conversation_created"]), default=None
        )
        if resolutions := sorted(filter(None, event_times["conversation_resolved"])):
            row["first_resolved_at_utc"] = resolutions[0]
            row["last_resolved_at_utc"] = resolutions[-1]
            row["minutes_until_first_resolution"] = minutes(
                row["created_at_utc"], resolutions[0]
            )
            row["minutes_until_last_resolution"] = minutes(
                row["created_at_utc"], resolutions[-1]
            )
        summaries.append(row)
    return summaries


def compute_service_times(journeys: list[dict]) -> list[dict]:
    metrics = []
    for journey in journeys:
        row = {
            name: journey.get(JOURNEY_COLUMN_BY_METRIC.get(name, name))
            for name in column_names(SERVICE_TIME_METRICS)
        }
        # A resolution event is authoritative. Without one, fall back to the current status
        # and flag a resolved status as a data quality issue.
        if journey["has_resolution_event"]:
            is_resolved, has_quality_issue = True, False
        elif journey["current_status"] is None:
            is_resolved = has_quality_issue = None
        else:
            is_resolved = has_quality_issue = journey["current_status"] == "resolved"
        if not journey["has_events"] or not journey["has_created_event"]:
            has_quality_issue = True
        if journey["unknown_service_minutes"] > 0:
            has_quality_issue = True
        row["is_resolved"], row["has_data_quality_issue"] = (
            is_resolved,
            has_quality_issue,
        )
        row["was_reopened"] = journey["reopened_count"] > 0
        metrics.append(row)
    return metrics


def lookup(metrics: list[dict]) -> list[dict]:
    columns = ["conversation_id", *LABEL_COLUMNS]
    columns += ["created_at_utc", "first_resolved_at_utc", "last_resolved_at_utc"]
    columns += ["first_resolution_time_minutes", "resolution_time_minutes"]
    return [
        {n: row[n] for n in columns}
        for row in metrics
        if row["conversation_id"] == 100002
    ]


def sample(journeys: list[dict]) -> list[dict]:
    sort_columns = ["conversation_id", "instance", "account_id", *LABEL_COLUMNS]
    sort_columns += ["inbox_id", "minutes_until_first_resolution"]
    columns = ["conversation_id", *LABEL_COLUMNS]
    columns += [
        "queue_minutes",
        "service_minutes",
        "ai_service_minutes",
        "human_service_minutes",
    ]
    columns += ["minutes_until_first_resolution"]
    columns += ["has_events", "has_created_event", "has_resolution_event"]
    nulls_last = sorted(
        journeys, key=lambda row: [(row[n] is None, row[n]) for n in sort_columns]
    )
    return [{name: row[name] for name in columns} for row in nulls_last[:10]]
