"""Single source of truth for the measures used in rollups, reports and dashboards.

``avg_X`` and ``median_X`` are the mean and exact median of duration column ``X``. Both ignore nulls
but include zero and negative values: a negative duration is a data quality issue, and filtering it
out would hide the problem.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deskclock.operators.rollup import (
    Measure,
    Percentile,
    count_where,
    mean_minutes,
    median_minutes,
    rollup,
    row_count,
    total_minutes,
)

ROW_COUNT_MEASURES = ["conversations", "escalated_conversations"]
FLAG_COUNT_MEASURES = {
    "resolved_conversations": "is_resolved",
    "reopened_conversations": "was_reopened",
    "conversations_with_quality_issue": "has_data_quality_issue",
    "escalated_conversations_with_human_reply": "has_first_human_reply",
    "answered_conversations": "has_first_human_reply",
    "conversations_with_reply_before_assignment": "has_human_reply_before_assignment",
}


def get_measure(name: str) -> Measure | Percentile:
    """Look up a measure by name. An unprefixed duration column name resolves to its sum."""
    if name in ROW_COUNT_MEASURES:
        return row_count()
    if name in FLAG_COUNT_MEASURES:
        return count_where(FLAG_COUNT_MEASURES[name])
    if name.startswith("avg_"):
        return mean_minutes(name.removeprefix("avg_"))
    if name.startswith("median_"):
        return median_minutes(name.removeprefix("median_"))
    if name.endswith("_minutes"):
        return total_minutes(name)
    raise ValueError(f"unknown measure '{name}'")


def aggregate_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Group per-conversation rows by ``keys`` and compute the named measures."""
    return rollup(df, keys, {name: get_measure(name) for name in measures})
