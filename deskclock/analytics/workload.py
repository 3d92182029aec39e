"""Agent workload, backlog and concurrency metrics.

Overlaps are counted with a sweep line instead of an interval self-join. Each interval emits +1 at
its start and -1 at its end, and a running sum of these deltas gives the number of open intervals.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskclock.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    epoch_seconds,
    from_epoch,
    minutes_between,
    time_literal,
)
from deskclock.marts.escalation import MEAN_WAIT_COLUMN, MEDIAN_WAIT_COLUMN, WAIT_COLUMN
from deskclock.marts.journey import EVENT_ORDER, is_in_states, join_assignee
from deskclock.marts.measures import aggregate_measures
from deskclock.operators.keys import union_all
from deskclock.operators.ordered import OrderedGroups, running_sum, sort_key
from deskclock.operators.skew import HotKeys
from deskclock.schema import (
    ACCOUNT_KEY,
    ACTIVE_STATES,
    AGENT_KEY,
    CONVERSATION_KEY,
    RESOLVED,
    SERVICE_STATES,
    State,
)
from deskclock.storage.scratch import materialize, materialize_all

BACKLOG_COUNTS = {
    "in_queue": State.QUEUE,
    "with_ai": State.AI,
    "with_human": State.HUMAN,
    "with_unknown": State.UNKNOWN,
}


def _interval_deltas(start: Column | str, end: Column | str) -> Column:
    """Expand an interval into two (``moment``, ``change``) rows: +1 at the start, -1 at the end."""
    return F.stack(F.lit(2), start, F.lit(1), end, F.lit(-1)).alias("moment", "change")


def service_time_by_holder(steps: DataFrame) -> DataFrame:
    """Aggregate service time by assignee, whether an AI, a human or an unknown user."""
    assignee_key = [*AGENT_KEY, "agent_name", "service_state"]
    per_conversation = (
        steps.where(is_in_states(*SERVICE_STATES))
        .withColumnRenamed("interval_state", "service_state")
        .groupBy(*assignee_key, "account_id", "conversation_id")
        .agg(
            F.count("*").alias("intervals"), F.sum("interval_seconds").alias("seconds")
        )
    )
    return per_conversation.groupBy(*assignee_key).agg(
        F.sum("intervals").alias("intervals"),
        F.count("*").alias("conversations"),
        (F.sum("seconds") / MINUTE).alias("service_minutes"),
        (F.sum("seconds") / (F.count("*") * MINUTE)).alias(
            "avg_minutes_per_conversation"
        ),
    )


def hourly_backlog(steps: DataFrame) -> DataFrame:
    """Count each account's conversations in each active state at every hour boundary.

    Deltas are pre-aggregated by hour, so the window processes at most one row per account and hour.
    """

    def ceil_to_epoch_hour(column_name: str) -> Column:
        previous_microsecond = F.col(column_name) - F.expr("interval 1 microsecond")
        return F.floor(epoch_seconds(previous_microsecond) / HOUR) + 1

    delta = F.col("change")
    intervals = steps.where(is_in_states(*ACTIVE_STATES)).withColumns(
        {
            "first_hour": ceil_to_epoch_hour("interval_start_at_utc"),
            "end_hour": ceil_to_epoch_hour("interval_end_at_utc"),
            "queued_at": F.when(
                is_in_states(State.QUEUE), F.col("interval_start_at_utc")
            ),
        }
    )
    hourly_deltas = (
        intervals.where(F.col("first_hour") < F.col("end_hour"))
        .select(
            *ACCOUNT_KEY,
            "interval_state",
            "queued_at",
            _interval_deltas("first_hour", "end_hour"),
        )
        .groupBy(*ACCOUNT_KEY, "moment")
        .agg(
            F.min(F.when(delta < 0, F.col("queued_at"))).alias("queued_at"),
            *[
                F.sum(F.when(is_in_states(state), delta).otherwise(0)).alias(name)
                for name, state in BACKLOG_COUNTS.items()
            ],
        )
    )
    # Scan in reverse time order: the open count is the negated sum of all later deltas, and the
    # longest wait belongs to the earliest-starting queue interval among those that end later.
    descending_window = Window.partitionBy(*ACCOUNT_KEY).orderBy(F.desc("moment"))
    later_hours_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    backlog_periods = hourly_deltas.withColumns(
        {
            **{name: -F.sum(name).over(later_hours_window) for name in BACKLOG_COUNTS},
            "queued_at": F.min("queued_at").over(later_hours_window),
            "next_change": F.lag("moment").over(descending_window),
        }
    ).where(F.greatest(*BACKLOG_COUNTS) > 0)
    hourly_rows = backlog_periods.withColumn(
        "hour", F.explode(F.sequence("moment", F.col("next_change") - 1))
    )
    hour_start = from_epoch("hour", "HOUR")
    longest_wait = F.when(
        F.col("in_queue") > 0, minutes_between("queued_at", hour_start)
    )
    return hourly_rows.select(
        *ACCOUNT_KEY,
        hour_start.alias("hour_utc"),
        *BACKLOG_COUNTS,
        longest_wait.alias("longest_queue_minutes"),
    )


def open_backlog(events: DataFrame, agents: DataFrame, as_of: datetime) -> DataFrame:
    """Return the conversations that were open at ``as_of``, with their assignee and age.

    Only each conversation's first and last events are used, so the input need not be deduplicated.
    """
    cutoff = time_literal(as_of)
    events_to_date = events.where(
        F.isnotnull("conversation_id") & (F.col("created_at_utc") <= cutoff)
    )
    event_bounds = events_to_date.groupBy(*CONVERSATION_KEY).agg(
        F.min("created_at_utc").alias("first_at"),
        F.max(sort_key(EVENT_ORDER)).alias("last"),
    )
    open_conversations = event_bounds.where(
        ~F.col("last.event_type").eqNullSafe(RESOLVED)
    ).select(*CONVERSATION_KEY, "first_at", "last.user_id", "last.created_at_utc")
    return join_assignee(open_conversations, agents).select(
        *CONVERSATION_KEY,
        "user_id",
        F.col("holder_state").alias("open_state"),
        F.col("created_at_utc").alias("state_since_utc"),
        minutes_between("created_at_utc", cutoff).alias("minutes_in_state"),
        minutes_between("first_at", cutoff).alias("age_minutes"),
    )


def concurrency(steps: DataFrame) -> DataFrame:
    """Compute assigned time, busy time and peak concurrency per human agent and UTC day.

    Deltas are pre-aggregated by second, so each window partition has at most one row per second of
    the day.
    """
    start = F.col("start")
    end = F.col("end")
    day = F.col("day")
    agent_day_key = [*AGENT_KEY, "day"]
    daily_intervals = materialize(
        steps.where(is_in_states(State.HUMAN) & (F.col("interval_seconds") > 0))
        .withColumn("start", epoch_seconds("interval_start_at_utc"))
        .withColumn("end", start + F.col("interval_seconds"))
        .withColumn(
            "day", F.explode(F.sequence(F.floor(start / DAY), F.floor((end - 1) / DAY)))
        )
        .select(
            *agent_day_key,
            "account_id",
            "conversation_id",
            F.greatest(start, day * DAY).alias("start"),
            F.least(end, (day + 1) * DAY).alias("end"),
        )
    )
    assigned_totals = daily_intervals.groupBy(*agent_day_key).agg(
        F.count_distinct("account_id", "conversation_id").alias("conversations"),
        (F.sum(end - start) / MINUTE).alias("assigned_minutes"),
    )
    day_window = Window.partitionBy(*agent_day_key).orderBy("moment")
    cumulative_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    open_counts = (
        daily_intervals.select(*agent_day_key, _interval_deltas(start, end))
        .groupBy(*agent_day_key, "moment")
        .agg(F.sum("change").alias("change"))
        .select(
            *agent_day_key,
            F.sum("change").over(cumulative_window).alias("open"),
            (F.lead("moment").over(day_window) - F.col("moment")).alias("lasts"),
        )
    )
    busy_totals = open_counts.groupBy(*agent_day_key).agg(
        (F.sum(F.when(F.col("open") > 0, F.col("lasts"))) / MINUTE).alias(
            "busy_minutes"
        ),
        F.max("open").alias("peak_concurrent"),
    )
    daily_stats = assigned_totals.join(busy_totals, agent_day_key).withColumn(
        "day", F.date_from_unix_date(day.cast("int"))
    )
    return daily_stats.withColumnRenamed("day", "work_date")


def wait_by_load(escalations: DataFrame, steps: DataFrame) -> DataFrame:
    """Aggregate the wait for a first human reply by agent load.

    Load is the number of other conversations the agent had open at the time of assignment.
    """
    start = F.col("interval_start_at_utc")
    end = F.col("interval_end_at_utc")
    intervals, assignments = materialize_all(
        steps.where(is_in_states(State.HUMAN) & (start < end)).select(
            *CONVERSATION_KEY, "user_id", start.alias("moment"), end
        ),
        escalations.select(
            *CONVERSATION_KEY,
            F.col("first_human_assignee_id").alias("user_id"),
            F.col("first_human_assigned_at_utc").alias("moment"),
            "has_first_human_reply",
            WAIT_COLUMN,
        ),
    )
    # The running count includes the assignment's own interval, unless that has zero length.
    own_intervals = intervals.drop("interval_end_at_utc").withColumn("own", F.lit(1))
    query_points = assignments.join(
        own_intervals, [*CONVERSATION_KEY, "user_id", "moment"], "left"
    )
    deltas = intervals.select(
        *CONVERSATION_KEY, "user_id", _interval_deltas("moment", end)
    )
    deltas = deltas.withColumn("is_reading", F.lit(False))
    sweep = OrderedGroups.of(
        union_all(
            [
                deltas,
                query_points.withColumns(
                    {"change": F.lit(0), "is_reading": F.lit(True)}
                ),
            ]
        ),
        AGENT_KEY,
        ["moment", "is_reading", "account_id", "conversation_id"],
        HotKeys.detect(deltas, AGENT_KEY),
    )
    agent_loads = (
        sweep.scan(held=running_sum("change"))
        .rows.where("is_reading")
        .withColumn("agent_load", F.col("held") - F.zeroifnull("own"))
    )
    measures = [
        "escalated_conversations",
        "answered_conversations",
        MEAN_WAIT_COLUMN,
        MEDIAN_WAIT_COLUMN,
    ]
    return aggregate_measures(
        agent_loads, ["instance", "agent_load"], measures
    ).withColumnsRenamed(
        {
            MEAN_WAIT_COLUMN: "avg_wait_minutes",
            MEDIAN_WAIT_COLUMN: "median_wait_minutes",
        }
    )
