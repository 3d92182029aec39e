"""Human staffing requirements per hour of the week, based on the Erlang C queueing model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskclock.analytics.business_hours import get_business_calendars
from deskclock.functions.times import HOUR, MINUTE, WEEK, epoch_seconds
from deskclock.functions.zones import to_local_time
from deskclock.marts.journey import is_in_states
from deskclock.operators.skew import join_dimension
from deskclock.schema import ACCOUNT_KEY, State

MAX_WAITING_SHARE = 0.2
CONVERSATIONS_PER_AGENT = 3
# Seat counts more than this multiple of sqrt(load) away from the load do not affect the result.
_SEARCH_RADIUS = 10


def seats_needed(offered_load: Column, max_waiting_share: float) -> Column:
    """Return the minimum number of seats with a wait probability of at most ``max_waiting_share``.

    A seat is capacity for one concurrent conversation, and ``offered_load`` is the mean number of
    conversations in progress. The Erlang B recursion converges regardless of its starting point, so
    it starts just below the load and needs only O(sqrt(load)) iterations.
    """
    radius = F.ceil(_SEARCH_RADIUS * (F.sqrt(offered_load) + 1))
    lower_bound = F.greatest(F.floor(offered_load) - radius, F.lit(0))

    def erlang_step(acc: Column, seats: Column) -> Column:
        p_block = (
            offered_load * acc["blocked"] / (seats + offered_load * acc["blocked"])
        )
        p_wait = F.when(
            seats > offered_load,
            seats * p_block / (seats - offered_load * (1 - p_block)),
        )
        min_seats = F.coalesce(
            acc["enough"], F.when(p_wait <= max_waiting_share, seats)
        )
        return F.struct(p_block.alias("blocked"), min_seats.alias("enough"))

    initial = F.struct(
        F.lit(1.0).alias("blocked"), F.lit(None).cast("bigint").alias("enough")
    )
    return F.aggregate(
        F.sequence(lower_bound + 1, F.floor(offered_load) + radius),
        initial,
        erlang_step,
    )["enough"]


def staffing_requirements(
    steps: DataFrame,
    accounts: DataFrame,
    max_waiting_share: float = MAX_WAITING_SHARE,
    conversations_per_agent: int = CONVERSATIONS_PER_AGENT,
) -> DataFrame:
    """Compute human workload and required agents per account, local weekday (1 is Monday) and hour.

    Work is attributed to the hour in which it starts. The load is averaged over the weeks between
    the account's first and last assignment. Accounts without a valid calendar fall back to UTC.
    """
    slot_key = [*ACCOUNT_KEY, "local_weekday", "local_hour"]
    local_time = to_local_time("event_at_utc", "zone")
    event_epoch = epoch_seconds("event_at_utc")
    slot_totals = (
        join_dimension(
            steps.where(is_in_states(State.HUMAN)),
            get_business_calendars(accounts),
            ACCOUNT_KEY,
        )
        .withColumns(
            {
                "local_weekday": F.weekday(local_time) + 1,
                "local_hour": F.hour(local_time),
            }
        )
        .groupBy(*slot_key)
        .agg(
            F.count("*").alias("assignments"),
            F.sum("interval_seconds").alias("seconds"),
            F.min(event_epoch).alias("first"),
            F.max(event_epoch).alias("last"),
        )
    )
    account_window = Window.partitionBy(*ACCOUNT_KEY)
    num_weeks = (
        F.floor(
            (F.max("last").over(account_window) - F.min("first").over(account_window))
            / WEEK
        )
        + 1
    )
    return (
        slot_totals.select(
            *slot_key,
            "assignments",
            (F.col("seconds") / (F.col("assignments") * MINUTE)).alias(
                "avg_handling_minutes"
            ),
            (F.col("seconds") / (num_weeks * HOUR)).alias("offered_load"),
        )
        .withColumn(
            "seats_needed", seats_needed(F.col("offered_load"), max_waiting_share)
        )
        .withColumn(
            "agents_needed", F.ceil(F.col("seats_needed") / conversations_per_agent)
        )
    )
