"""Datasets for the predictive models: a label and the features known at prediction time.

Features are tokens such as ``team=Payments``. They are hashed, so new tenants, teams and
conversation labels need no vocabulary, and missing or unseen features contribute nothing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskclock.analytics.business_hours import (
    CLOSE_HOUR,
    OPEN_HOUR,
    get_business_calendars,
)
from deskclock.analytics.flow import WORK_STATES
from deskclock.functions import ColumnOrName
from deskclock.functions.text import split_labels
from deskclock.functions.times import minutes_between
from deskclock.functions.zones import to_local_time
from deskclock.marts.journey import is_in_states, seconds_in_states
from deskclock.operators.ordered import OrderedGroups, last_non_null_before, running_sum
from deskclock.operators.skew import join_dimension
from deskclock.schema import (
    ACCOUNT_KEY,
    CONVERSATION_KEY,
    OPENED,
    RESOLVED,
    SERVICE_STATES,
    State,
)

REOPEN_WINDOW_DAYS = 7


def tokens(**features: ColumnOrName) -> Column:
    """Return an array with a ``name=value`` token for each non-null feature."""
    token_cols = [
        F.concat(F.lit(f"{name}="), value) for name, value in features.items()
    ]
    return F.array_compact(F.array(*token_cols))


def _log_bucket(value: ColumnOrName) -> Column:
    return F.floor(F.log1p(value))


def add_features(
    df: DataFrame, accounts: DataFrame, at: str, **extra_features: ColumnOrName
) -> DataFrame:
    """Add a ``facts`` column of feature tokens.

    The tokens cover the account, the intake columns, the local time of the ``at`` timestamp column
    and any ``extra_features``.
    """
    local_time = to_local_time(at, "zone")
    hour = F.hour(local_time)
    open_hour = F.col(OPEN_HOUR)
    close_hour = F.col(CLOSE_HOUR)
    is_open = F.when(
        open_hour <= close_hour, (hour >= open_hour) & (hour < close_hour)
    ).otherwise((hour >= open_hour) | (hour < close_hour))
    feature_tokens = tokens(
        account=F.concat_ws(":", *ACCOUNT_KEY),
        inbox=F.lower("inbox_name"),
        team=F.lower("team_name"),
        is_open=is_open,
        hours_until_open=F.when(~is_open, _log_bucket(F.pmod(open_hour - hour, 24))),
        is_weekend=F.weekday(local_time) >= 5,
        **extra_features,
    )
    labels = split_labels(F.coalesce("cached_label_list", F.lit("")))
    labels = F.transform(labels, lambda label: F.concat(F.lit("label="), label))
    with_calendar = join_dimension(df, get_business_calendars(accounts), ACCOUNT_KEY)
    return with_calendar.withColumn("facts", F.concat(feature_tokens, labels))


def _join_intake_columns(df: DataFrame, latest_snapshots: DataFrame) -> DataFrame:
    intake_cols = ["inbox_name", "team_name", "cached_label_list"]
    return df.join(
        latest_snapshots.select(*CONVERSATION_KEY, *intake_cols),
        CONVERSATION_KEY,
        "left",
    )


def build_escalation_dataset(
    latest_snapshots: DataFrame, assignments: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return each conversation's intake features and whether it ``escalated`` to a human."""
    escalated = assignments.select(*CONVERSATION_KEY, F.lit(True).alias("escalated"))
    samples = (
        latest_snapshots.where(F.isnotnull("created_at_utc"))
        .join(escalated, CONVERSATION_KEY, "left")
        .fillna(False, "escalated")
    )
    return add_features(samples, accounts, "created_at_utc").select(
        *CONVERSATION_KEY, "created_at_utc", "escalated", "facts"
    )


def build_handling_time_dataset(
    steps: OrderedGroups, latest_snapshots: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return features at first human assignment and ``actual_minutes`` to the next resolution."""
    event_at = F.col("event_at_utc")
    is_human = is_in_states(State.HUMAN)
    resolved_at = F.when(F.col("event_type") == RESOLVED, event_at)
    steps_with_counts = steps.scan(human_steps=running_sum(is_human.cast("int"))).rows
    is_before = F.col("human_steps") == 0
    is_first_assignment = is_human & (F.col("human_steps") == 1)
    assigned_at = F.max(F.when(is_first_assignment, event_at))
    # A resolution with the same timestamp as the assignment counts even if it sorts before it.
    tied_resolved_at = F.when(
        F.max(F.when(is_before, resolved_at)) == assigned_at, assigned_at
    )
    samples = (
        steps_with_counts.groupBy(*CONVERSATION_KEY)
        .agg(
            assigned_at.alias("assigned_at_utc"),
            F.max(F.when(is_first_assignment, F.col("user_id"))).alias("assignee"),
            F.coalesce(tied_resolved_at, F.min(F.when(~is_before, resolved_at))).alias(
                "resolved_at_utc"
            ),
            *_point_in_time_aggregates(is_before),
        )
        .where(F.isnotnull("assigned_at_utc"))
    )
    with_features = add_features(
        _join_intake_columns(samples, latest_snapshots),
        accounts,
        "assigned_at_utc",
        assignee=F.concat_ws(":", "instance", "assignee"),
        **_journey_features(),
    )
    actual_minutes = minutes_between("assigned_at_utc", "resolved_at_utc").alias(
        "actual_minutes"
    )
    return with_features.select(
        *CONVERSATION_KEY, "assigned_at_utc", "resolved_at_utc", actual_minutes, "facts"
    )


def build_reopening_dataset(
    steps: OrderedGroups, latest_snapshots: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return features at first resolution and whether the conversation ``reopened`` in a week."""
    event_at = F.col("event_at_utc")
    event_type = F.col("event_type")
    is_resolution = event_type.eqNullSafe(RESOLVED)
    serving_agent = F.when(
        is_in_states(*SERVICE_STATES), F.struct("interval_state", "user_id")
    )
    steps_with_counts = steps.where(event_at.isNotNull()).scan(
        resolutions=running_sum(is_resolution.cast("int")),
        last_server=last_non_null_before(serving_agent),
    )
    is_before = F.col("resolutions") == 0
    is_first_resolution = is_resolution & (F.col("resolutions") == 1)
    samples = (
        steps_with_counts.rows.groupBy(*CONVERSATION_KEY)
        .agg(
            F.max(F.when(is_first_resolution, event_at)).alias("resolved_at_utc"),
            F.max(F.when(is_first_resolution, F.col("last_server"))).alias("resolver"),
            F.min(F.when(~is_before & (event_type == OPENED), event_at)).alias(
                "reopened_at_utc"
            ),
            *_point_in_time_aggregates(is_before),
        )
        .where(F.isnotnull("resolved_at_utc"))
    )
    with_features = add_features(
        _join_intake_columns(samples, latest_snapshots),
        accounts,
        "resolved_at_utc",
        resolver_kind="resolver.interval_state",
        resolver=F.concat_ws(":", "instance", "resolver.user_id"),
        **_journey_features(),
    )
    deadline = F.col("resolved_at_utc") + F.make_dt_interval(F.lit(REOPEN_WINDOW_DAYS))
    reopened = (F.col("reopened_at_utc") <= deadline).eqNullSafe(True).alias("reopened")
    return with_features.select(*CONVERSATION_KEY, "resolved_at_utc", reopened, "facts")


def _point_in_time_aggregates(is_before: Column) -> list[Column]:
    """Return aggregates over only the steps that ended before prediction time."""
    state_seconds = [
        F.sum(F.when(is_before, seconds_in_states(state))).alias(f"{state}_seconds")
        for state in WORK_STATES.values()
    ]
    return [F.count_if(is_before).alias("earlier_steps"), *state_seconds]


def _journey_features() -> dict[str, Column]:
    duration_buckets = {
        state: _log_bucket(f"{state}_seconds") for state in WORK_STATES.values()
    }
    return {"earlier_steps": F.floor(F.log1p("earlier_steps") * 3), **duration_buckets}
