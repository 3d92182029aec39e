"""Health alerts for the event feed.

Days and hours are compared week over week, so low weekend volume does not trigger alerts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskclock.functions.times import HOUR, WEEK, epoch_seconds, from_epoch
from deskclock.marts.checks import lacks_resolution_time
from deskclock.operators.keys import union_all
from deskclock.schema import ACCOUNT_KEY, CONVERSATION_KEY
from deskclock.storage.scratch import materialize

METRICS = ["events", "orphan_events", "missing_resolution_time"]
BASELINE_LAG_DAYS = 7
# Alert when volume drops, or a defect count grows, by more than this factor.
ALERT_FACTOR = 2
MIN_DEFECTS_FOR_ALERT = 5
# A gap counts as an outage if the same hours had at least this much activity a week earlier.
MIN_MISSED_ACTIVITY = 15


def compute_daily_health(
    events: DataFrame, conversations: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return one row per instance, metric and day in the event date range, with ``is_alert``."""
    daily_counts = materialize(_compute_daily_counts(events, conversations, metrics))
    event_days = daily_counts.where(F.isnotnull("events"))
    date_range = event_days.agg(
        F.sequence(F.min("check_date"), F.max("check_date"))
    ).scalar()
    instance_dates = (
        event_days.select("instance").distinct().withColumn("span", date_range)
    )
    metric_values = (
        instance_dates.select("instance", F.explode("span").alias("check_date"))
        .join(daily_counts, ["instance", "check_date"], "left")
        .fillna(0, METRICS)
        .unpivot(["instance", "check_date"], METRICS, "metric", "metric_value")
    )
    window = Window.partitionBy("instance", "metric").orderBy("check_date")
    value = F.col("metric_value")
    baseline = F.col("week_before_value")
    has_dropped = value * ALERT_FACTOR < baseline
    has_spiked = (value >= MIN_DEFECTS_FOR_ALERT) & (value > baseline * ALERT_FACTOR)
    is_alert = F.when(F.col("metric") == "events", has_dropped).otherwise(has_spiked)
    with_baseline = metric_values.withColumn(
        "week_before_value", F.lag(value, BASELINE_LAG_DAYS).over(window)
    )
    return with_baseline.withColumn("is_alert", is_alert.eqNullSafe(True))


def detect_feed_outages(
    events: DataFrame, min_missed_activity: int = MIN_MISSED_ACTIVITY
) -> DataFrame:
    """Find gaps of full hours in which an account sent no events but was active a week earlier.

    Hourly activity is the number of distinct conversations with events, so duplicate rows and
    routing loops cannot inflate it. Each active hour is duplicated with a one-week offset, so the
    window processes two rows per active hour regardless of how long the gaps are.
    """
    hour = F.col("hour")
    weeks_later = F.col("weeks_later")
    hourly_activity = (
        events.where(F.isnotnull("created_at_utc"))
        .select(
            *CONVERSATION_KEY,
            F.floor(epoch_seconds("created_at_utc") / HOUR).alias("hour"),
        )
        .distinct()
        .groupBy(*ACCOUNT_KEY, "hour")
        .agg(F.count("*").alias("activity"))
        .withColumn("weeks_later", F.explode(F.lit([0, 1])))
        .withColumn("hour", hour + weeks_later * (WEEK // HOUR))
    )
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("hour", "weeks_later")
    preceding_window = account_window.rowsBetween(Window.unboundedPreceding, -1)
    active_hour = F.when(weeks_later == 0, hour)
    silent_from = F.col("silent_from")
    missed_activity = F.when(
        (weeks_later == 1) & (hour >= silent_from), F.col("activity")
    )
    gaps = (
        hourly_activity.withColumn(
            "silent_from", F.max(active_hour).over(preceding_window) + 1
        )
        .groupBy(*ACCOUNT_KEY, "silent_from")
        .agg(
            F.max(active_hour).alias("resumed"),
            F.sum(missed_activity).alias("activity_week_before"),
        )
        .dropna()
    )
    return gaps.where(F.col("activity_week_before") >= min_missed_activity).select(
        *ACCOUNT_KEY,
        from_epoch("silent_from", "HOUR").alias("silent_from_utc"),
        from_epoch("resumed", "HOUR").alias("resumed_at_utc"),
        (F.col("resumed") - silent_from).alias("silent_hours"),
        "activity_week_before",
    )


def _compute_daily_counts(
    events: DataFrame, conversations: DataFrame, metrics: DataFrame
) -> DataFrame:
    check_date = F.col("created_at_utc").cast("date").alias("check_date")
    known_keys = conversations.select(
        *CONVERSATION_KEY, F.lit(True).alias("is_known")
    ).distinct()
    event_counts = (
        events.groupBy(*CONVERSATION_KEY, check_date)
        .agg(F.count("*").alias("events"))
        .join(known_keys, CONVERSATION_KEY, "left")
        .withColumn("orphan_events", F.when(F.isnull("is_known"), F.col("events")))
    )
    missing_times = metrics.where(lacks_resolution_time()).select(
        "instance", check_date, F.lit(1).alias("missing_resolution_time")
    )
    totals = [F.sum(name).alias(name) for name in METRICS]
    return (
        union_all([event_counts, missing_times])
        .groupBy("instance", "check_date")
        .agg(*totals)
    )
