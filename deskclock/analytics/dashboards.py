"""Dashboard tables built from per-conversation service times."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskclock.functions.text import split_labels
from deskclock.functions.times import (
    MINUTE,
    minutes_between,
    time_literal,
    minutes_to_seconds,
)
from deskclock.functions.zones import validate_iana_zone, to_local_time
from deskclock.marts.measures import get_measure, aggregate_measures
from deskclock.operators.keys import join_null_safe
from deskclock.operators.rollup import (
    Percentile,
    cube,
    median_minutes,
    rollup,
    row_count,
)
from deskclock.operators.skew import HotKeys, join_dimension
from deskclock.schema import ACCOUNT_KEY, CONVERSATION_KEY
from deskclock.storage.scratch import materialize

TEAM_KEY = [*ACCOUNT_KEY, "team_name"]
TRAILING_DAYS = 7

CUBE_MEASURES = [
    "conversations",
    "resolved_conversations",
    "reopened_conversations",
    "avg_resolution_time_minutes",
    "avg_queue_minutes",
    "avg_ai_service_minutes",
    "avg_human_service_minutes",
    "avg_first_reply_time_minutes",
]
PERCENTILE_METRICS = [
    "resolution_time_minutes",
    "first_reply_time_minutes",
    "queue_minutes",
    "human_service_minutes",
]
PERCENTILES = {"p50": 50, "p90": 90, "p99": 99, "max_value": 100}


@dataclass(frozen=True)
class SlaTarget:
    """An SLA threshold: the maximum minutes allowed for a duration column."""

    duration: str
    allowed_minutes: float


DEFAULT_TARGETS = {
    "first_reply": SlaTarget("first_reply_time_minutes", 15),
    "resolution": SlaTarget("resolution_time_minutes", 24 * 60),
}


def kpi_cube(metrics: DataFrame) -> DataFrame:
    """Aggregate KPIs over every combination of account, team, inbox and resolution level."""
    dimensions = ["team_name", "inbox_name", "resolution_level"]
    cells = cube(
        metrics.withColumn("account", F.struct(*ACCOUNT_KEY)),
        ["account", *dimensions],
        {name: get_measure(name) for name in CUBE_MEASURES},
    )
    return cells.select("rolled_up", "account.*", *dimensions, *CUBE_MEASURES)


def percentiles(metrics: DataFrame) -> DataFrame:
    """Compute the exact median and tail percentiles, which averages hide, per account and metric."""
    unpivoted = metrics.unpivot(ACCOUNT_KEY, PERCENTILE_METRICS, "metric", "minutes")
    measures = {
        name: Percentile("minutes", percent) for name, percent in PERCENTILES.items()
    }
    return rollup(
        unpivoted.where(F.isnotnull("minutes")),
        [*ACCOUNT_KEY, "metric"],
        {"value_count": row_count(), **measures},
    )


def with_local_created_time(metrics: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``created_locally`` in the account's time zone, dropping rows with no creation time."""
    zones = (
        accounts.select("timezone")
        .distinct()
        .withColumn("zone", validate_iana_zone("timezone"))
    )
    with_zone = join_dimension(
        metrics.where(F.isnotnull("created_at_utc")), zones, ["timezone"]
    )
    return with_zone.withColumn(
        "created_locally", to_local_time("created_at_utc", "zone")
    )


def daily_trend(metrics: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute daily and rolling 7-day metrics per account and local date, filling date gaps."""
    aggregates = {
        "conversations": F.count("*"),
        "resolved_conversations": F.count_if("is_resolved"),
        "seconds": F.sum(minutes_to_seconds("resolution_time_minutes")),
        "timed": F.count("resolution_time_minutes"),
    }
    active_days = (
        with_local_created_time(metrics, accounts)
        .groupBy(*ACCOUNT_KEY, F.col("created_locally").cast("date").alias("day"))
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    )
    next_active_day = F.lead("day").over(
        Window.partitionBy(*ACCOUNT_KEY).orderBy("day")
    )
    is_active = F.col("local_date") == F.col("day")
    all_days = (
        active_days.withColumn(
            "quiet_until", F.coalesce(F.date_sub(next_active_day, 1), "day")
        )
        .withColumn("local_date", F.explode(F.sequence("day", "quiet_until")))
        .withColumns(
            {name: F.when(is_active, F.col(name)).otherwise(0) for name in aggregates}
        )
    )
    rolling_window = (
        Window.partitionBy(*ACCOUNT_KEY)
        .orderBy("local_date")
        .rowsBetween(1 - TRAILING_DAYS, 0)
    )

    def avg_minutes(seconds: Column, count: Column) -> Column:
        return F.try_divide(seconds, count * MINUTE)

    rolling_avg = avg_minutes(
        F.sum("seconds").over(rolling_window), F.sum("timed").over(rolling_window)
    )
    return all_days.select(
        *ACCOUNT_KEY,
        "local_date",
        "conversations",
        "resolved_conversations",
        avg_minutes(F.col("seconds"), F.col("timed")).alias(
            "avg_resolution_time_minutes"
        ),
        F.sum("conversations").over(rolling_window).alias("conversations_7d"),
        rolling_avg.alias("avg_resolution_time_minutes_7d"),
    )


def arrival_heatmap(metrics: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate arrivals and wait times by account, local weekday (1 is Monday) and hour."""
    cell_key = [*ACCOUNT_KEY, "local_weekday", "local_hour"]
    avg_measures = ["avg_queue_minutes", "avg_first_human_reply_time_minutes"]
    arrivals = with_local_created_time(metrics, accounts).withColumns(
        {
            "local_weekday": F.weekday("created_locally") + 1,
            "local_hour": F.hour("created_locally"),
        }
    )
    share = F.col("conversations") / F.sum("conversations").over(
        Window.partitionBy(*ACCOUNT_KEY)
    )
    cells = aggregate_measures(arrivals, cell_key, ["conversations", *avg_measures])
    return cells.select(*cell_key, "conversations", share.alias("share"), *avg_measures)


def sla_breaches(
    metrics: DataFrame,
    report_time: datetime,
    targets: Mapping[str, SlaTarget] = DEFAULT_TARGETS,
) -> DataFrame:
    """Count met, breached, pending and unmeasured conversations per team and SLA target.

    An open conversation that has already exceeded the target counts as a breach. Excluding those
    would improve a team's breach rate the longer it leaves them open.
    """

    def classify_outcome(target: SlaTarget) -> Column:
        minutes = F.col(target.duration)
        age_minutes = minutes_between("created_at_utc", time_literal(report_time))
        return (
            F.when(minutes <= target.allowed_minutes, "met")
            .when(minutes.isNotNull(), "breached")
            .when(F.col("is_resolved") | F.isnull("created_at_utc"), "unmeasured")
            .when(age_minutes > target.allowed_minutes, "breached")
            .otherwise("pending")
        )

    outcomes = metrics.select(
        *TEAM_KEY, *[classify_outcome(t).alias(name) for name, t in targets.items()]
    )
    outcome_counts = (
        outcomes.unpivot(TEAM_KEY, list(targets), "target", "outcome")
        .groupBy(*TEAM_KEY, "target")
        .agg(
            *[
                F.count_if(F.col("outcome") == name).alias(name)
                for name in ("met", "breached", "pending", "unmeasured")
            ]
        )
    )
    met_or_breached = F.col("met") + F.col("breached")
    return outcome_counts.withColumn(
        "breach_rate", F.try_divide("breached", met_or_breached)
    )


def service_time_by_label(
    metrics: DataFrame, latest_snapshots: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Aggregate service times by account and label.

    A conversation counts under each of its labels, or under null if it has none.
    """
    labels = latest_snapshots.select(
        *CONVERSATION_KEY, split_labels("cached_label_list").alias("labels")
    )
    with_labels = hot_keys.join(metrics, labels, CONVERSATION_KEY, "left")
    return aggregate_measures(
        with_labels.withColumn("label", F.explode_outer("labels")),
        [*ACCOUNT_KEY, "label"],
        [
            "conversations",
            "reopened_conversations",
            "human_service_minutes",
            "avg_resolution_time_minutes",
        ],
    )


def survival_curve(metrics: DataFrame, report_time: datetime) -> DataFrame:
    """Compute the Kaplan-Meier share of unresolved conversations per resolution level and minute.

    Open conversations are right-censored at ``report_time``. The window runs over pre-aggregated
    rows, one per level and minute, rather than over individual conversations.
    """
    resolution_minutes = F.col("first_resolution_time_minutes")
    is_open = ~F.col("is_resolved").eqNullSafe(True)
    censored_minutes = F.when(
        is_open, minutes_between("created_at_utc", time_literal(report_time))
    )
    per_minute = (
        metrics.withColumn(
            "duration_minutes",
            F.floor(F.coalesce(resolution_minutes, censored_minutes)),
        )
        .where(F.col("duration_minutes") >= 0)
        .groupBy("resolution_level", "duration_minutes")
        .agg(
            F.count("*").alias("leaving"), F.count(resolution_minutes).alias("resolved")
        )
    )
    level_window = Window.partitionBy("resolution_level").orderBy("duration_minutes")
    running_window = level_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = level_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    at_risk = (
        F.sum("leaving").over(full_window)
        - F.sum("leaving").over(running_window)
        + F.col("leaving")
    )
    return per_minute.withColumn("at_risk", at_risk).select(
        "resolution_level",
        "duration_minutes",
        "at_risk",
        "resolved",
        (F.col("leaving") - F.col("resolved")).alias("censored"),
        F.product(1 - F.col("resolved") / F.col("at_risk"))
        .over(running_window)
        .alias("unresolved_share"),
    )


def slowest_per_team(metrics: DataFrame, top_n: int) -> DataFrame:
    """Return each team's ``top_n`` slowest conversations with their ratio to the team median."""
    minutes = F.col("resolution_time_minutes")
    median = F.col("team_median_minutes")
    durations = materialize(
        metrics.where(minutes.isNotNull())
        .select(*TEAM_KEY, "conversation_id", minutes)
        .distinct()
    )
    rank_window = Window.partitionBy(*TEAM_KEY).orderBy(
        minutes.desc(), "conversation_id"
    )
    ranked = durations.withColumn("slow_rank", F.row_number().over(rank_window))
    medians = rollup(
        durations,
        TEAM_KEY,
        {"team_median_minutes": median_minutes("resolution_time_minutes")},
    )
    slowest = ranked.where(F.col("slow_rank") <= top_n)
    return join_null_safe(slowest, medians, TEAM_KEY, "inner").select(
        *TEAM_KEY,
        "slow_rank",
        "conversation_id",
        minutes,
        median,
        F.when(median > 0, minutes / median).alias("times_median"),
    )
