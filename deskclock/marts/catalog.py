"""Catalog of per-conversation metrics, with their definitions and profiling statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskclock.operators.keys import union_all
from deskclock.operators.rollup import mean_minutes

DEFINITIONS = {
    "service_time_metrics": {
        "resolution_time_minutes": "From creation to the last resolution, reopenings included.",
        "first_resolution_time_minutes": "From creation to the first resolution.",
        "queue_minutes": "Time open and assigned to nobody.",
        "service_minutes": "Time open and assigned to anyone.",
        "ai_service_minutes": "Time assigned to an AI agent.",
        "human_service_minutes": "Time assigned to a human agent.",
        "unknown_service_minutes": "Time assigned to a user who is not in the agent list.",
        "first_reply_time_minutes": "From creation to the first reply by anyone.",
        "first_human_reply_time_minutes": "From creation to the first reply by a human.",
    },
    "human_escalation_metrics": {
        "minutes_until_human_assignment": "From creation to the first assignment to a human.",
        "human_wait_until_first_reply_minutes": "From that assignment to the first human reply.",
    },
}


def build_metric_catalog(metrics: DataFrame, escalations: DataFrame) -> DataFrame:
    """Return one row per metric with its definition, coverage and range, scanning each table once."""
    return union_all(
        [
            _profile_metrics(metrics, "service_time_metrics"),
            _profile_metrics(escalations, "human_escalation_metrics"),
        ]
    )


def _profile_metrics(df: DataFrame, table_name: str) -> DataFrame:
    profiles = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(metric).alias("metric"),
            F.lit(definition).alias("definition"),
            F.count(metric).alias("measured_conversations"),
            F.try_divide(F.count(metric), F.count("*")).alias("coverage"),
            F.count_if(F.col(metric) < 0).alias("negative_values"),
            F.min(metric).alias("min_minutes"),
            mean_minutes(metric).column.alias("avg_minutes"),
            F.max(metric).alias("max_minutes"),
        )
        for metric, definition in DEFINITIONS[table_name].items()
    ]
    return df.agg(F.array(*profiles).alias("entries")).select(F.inline("entries"))
