"""Service times measured within each account's business hours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskclock.analytics.flow import WORK_STATES
from deskclock.functions.times import MINUTE, epoch_seconds
from deskclock.functions.zones import (
    MAX_OFFSET_SPAN_SECONDS,
    validate_iana_zone,
    find_offset_transition,
    business_seconds_between,
    utc_offset,
)
from deskclock.marts.journey import is_in_states, seconds_in_states
from deskclock.operators.ordered import sort_key
from deskclock.operators.skew import join_dimension
from deskclock.schema import ACCOUNT_KEY, CONVERSATION_KEY

OPEN_HOUR = "business_open_hour"
CLOSE_HOUR = "business_close_hour"


def get_business_calendars(accounts: DataFrame) -> DataFrame:
    """Return each account's ``zone`` and business hours, dropping it if any value is invalid."""
    first = F.min(sort_key(["timezone", OPEN_HOUR, CLOSE_HOUR])).alias("first")
    deduped = accounts.groupBy(*ACCOUNT_KEY).agg(first).select(*ACCOUNT_KEY, "first.*")
    has_valid_hours = F.col(OPEN_HOUR).between(0, 24) & F.col(CLOSE_HOUR).between(0, 24)
    calendars = deduped.select(
        *ACCOUNT_KEY,
        validate_iana_zone("timezone").alias("zone"),
        OPEN_HOUR,
        CLOSE_HOUR,
    )
    return calendars.where(has_valid_hours & F.isnotnull("zone"))


def business_service_times(steps: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each conversation's business minutes per work state and total off-hours minutes.

    Intervals are split into spans with at most one UTC offset transition. Business seconds on each
    side of a transition are computed in closed form, so the cost is independent of span length.
    All four metrics are null for an account without a business calendar.
    """
    start = F.col("start")
    end = F.col("end")
    zone = F.col("zone")
    offset_before = F.col("offset_before")
    offset_after = F.col("offset_after")
    transition = F.col("change")
    transition_time = find_offset_transition(start, end, zone, offset_before)
    spans = (
        join_dimension(steps, get_business_calendars(accounts), ACCOUNT_KEY)
        .withColumn("first", F.zeroifnull(epoch_seconds("interval_start_at_utc")))
        .withColumn("last", F.col("first") + seconds_in_states(*WORK_STATES.values()))
        .withColumn(
            "start",
            F.explode(F.sequence("first", "last", F.lit(MAX_OFFSET_SPAN_SECONDS))),
        )
        .withColumn("end", F.least(start + MAX_OFFSET_SPAN_SECONDS, "last"))
        .withColumn("offset_before", utc_offset(start, zone))
        .withColumn("offset_after", utc_offset(end, zone))
        .withColumn(
            "change",
            F.when(offset_before != offset_after, transition_time).otherwise(end),
        )
    )
    hours = F.col(OPEN_HOUR), F.col(CLOSE_HOUR)
    seconds_before = business_seconds_between(
        start + offset_before, transition + offset_before, *hours
    )
    seconds_after = business_seconds_between(
        transition + offset_after, end + offset_after, *hours
    )
    with_business_seconds = spans.withColumn("open", seconds_before + seconds_after)
    return with_business_seconds.groupBy(*CONVERSATION_KEY).agg(
        *[
            (F.sum(F.col("open") * is_in_states(state).cast("int")) / MINUTE).alias(
                f"business_{name}"
            )
            for name, state in WORK_STATES.items()
        ],
        (F.sum(end - start - F.col("open")) / MINUTE).alias("off_hours_minutes"),
    )
