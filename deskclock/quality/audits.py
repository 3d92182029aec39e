"""Row-level audits that explain the counts reported by each layer's quality checks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskclock.functions.times import DAY, HOUR, MINUTE, WEEK, seconds_between
from deskclock.marts import staging
from deskclock.marts.journey import EVENT_ORDER, seconds_in_states
from deskclock.operators.keys import (
    order_keys_by_cardinality,
    join_null_safe,
    join_copartitioned,
    union_with_label,
)
from deskclock.operators.ordered import (
    OrderedGroups,
    max_before,
    last_non_null_before,
    sort_key,
)
from deskclock.operators.semijoin import filter_by_bloom
from deskclock.operators.skew import join_dimension
from deskclock.schema import (
    ACCOUNT_KEY,
    ACTIVE_STATES,
    AGENT_KEY,
    ASSIGNED,
    CONVERSATION_INBOX_KEY,
    CONVERSATION_KEY,
    CREATED,
    EVENT_KEY,
    OPENED,
    RESOLVED,
)
from deskclock.storage.scratch import materialize, materialize_all

DATASET_KEYS = {
    "accounts": (staging.ACCOUNTS, ACCOUNT_KEY),
    "agents": (staging.AGENTS, AGENT_KEY),
    "conversations": (staging.CONVERSATIONS, CONVERSATION_KEY),
    "conversation_events": (staging.EVENTS, EVENT_KEY),
}
# Exclusive upper bounds in seconds. A delay is assigned to the first matching band.
DELAY_BANDS = {
    "negative": 0,
    "under_1_minute": MINUTE,
    "under_1_hour": HOUR,
    "under_1_day": DAY,
    "under_7_days": WEEK,
}
WRITE_ORDER = [
    "updated_at_utc",
    *(name for name in EVENT_ORDER if name != "updated_at_utc"),
]


def find_conflicting_keys(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Return the keys that have multiple staged rows, with the columns that differ.

    Duplicate keys are found from the key columns alone, so few other rows are cleaned and compared.
    """

    def find_duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
        return df.groupBy(*key).count().where(F.col("count") > 1).select(*key)

    tables = [
        (export.clean(raw[export.table]), key) for export, key in DATASET_KEYS.values()
    ]
    duplicate_keys = materialize_all(
        *[find_duplicate_keys(df, key) for df, key in tables]
    )
    conflicts = [
        _find_conflicts(filter_by_bloom(df, keys_df).distinct(), key).select(
            "instance",
            "account_id" if "account_id" in key else F.lit(None).alias("account_id"),
            F.col(key[-1]).alias("entity_id"),
            "versions",
            "differing_columns",
        )
        for (df, key), keys_df in zip(tables, duplicate_keys)
    ]
    return union_with_label("dataset", dict(zip(DATASET_KEYS, conflicts)))


def _find_conflicts(staged_df: DataFrame, key: list[str]) -> DataFrame:
    version_count = F.count("*")

    def name_if_differing(column: str) -> Column:
        is_partly_null = F.count(column).between(1, version_count - 1)
        return F.when(is_partly_null | (F.min(column) != F.max(column)), column)

    value_columns = sorted(set(staged_df.columns) - set(key))
    differing_columns = F.array_compact(F.array(*map(name_if_differing, value_columns)))
    key_stats = staged_df.groupBy(*key).agg(
        version_count.alias("versions"), differing_columns.alias("differing_columns")
    )
    return key_stats.where(F.col("versions") > 1)


def reconcile_snapshots(latest_snapshots: DataFrame, events: DataFrame) -> DataFrame:
    """Find conversations whose snapshot and event log disagree, or that are missing from either."""

    def get_last_event(*event_types: str) -> Column:
        is_eligible = F.col("event_type").isin(*event_types) & F.isnotnull(
            "created_at_utc"
        )
        return F.max(F.when(is_eligible, sort_key(EVENT_ORDER)))

    event_summary = (
        events.where(F.isnotnull("conversation_id"))
        .groupBy(*CONVERSATION_KEY)
        .agg(
            F.count("*").alias("event_count"),
            get_last_event(RESOLVED, OPENED).alias("last_lifecycle"),
            get_last_event(ASSIGNED).alias("last_assignment"),
            F.min(F.struct("inbox_id")).alias("lowest_inbox"),
            F.max(F.struct("inbox_id")).alias("highest_inbox"),
        )
    )
    snapshots = latest_snapshots.select(
        *CONVERSATION_KEY,
        "status",
        "current_assignee_id",
        F.struct("inbox_id").alias("inbox"),
    )
    inbox = F.col("inbox")
    mismatches = {
        "status_mismatch": F.col("status").eqNullSafe("resolved")
        != F.col("last_lifecycle.event_type").eqNullSafe(RESOLVED),
        "assignee_mismatch": F.isnotnull("last_assignment")
        & ~F.equal_null("last_assignment.user_id", "current_assignee_id"),
        "inbox_mismatch": (F.col("lowest_inbox") != inbox)
        | (F.col("highest_inbox") != inbox),
    }
    findings = (
        F.when(F.isnull("event_count"), F.lit(["no_events"]))
        .when(inbox.isNull(), F.lit(["no_snapshot"]))
        .otherwise(
            F.array(
                *[F.when(condition, name) for name, condition in mismatches.items()]
            )
        )
    )
    return (
        snapshots.join(event_summary, CONVERSATION_KEY, "full")
        .select(
            *CONVERSATION_KEY,
            F.explode(findings).alias("finding"),
            F.zeroifnull("event_count").alias("event_count"),
        )
        .where(F.isnotnull("finding"))
    )


def reconcile_minutes(
    steps: OrderedGroups, conversations: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Reconcile the active minutes in the event log with those in the metrics, per account.

    The metrics exclude time from events with no snapshot or outside their snapshot's inbox, and
    count time again for each conflicting version of a snapshot or account (join fan-out).
    """

    def sum_active_seconds(df: DataFrame) -> DataFrame:
        active_seconds = F.sum(seconds_in_states(*ACTIVE_STATES)).cast("double")
        return df.groupBy(*CONVERSATION_INBOX_KEY).agg(active_seconds.alias("seconds"))

    def count_versions(df: DataFrame, key: list[str], alias: str) -> DataFrame:
        return df.groupBy(*key).agg(F.count("*").alias(alias))

    def sum_minutes(weight: Column) -> Column:
        return F.sum(F.col("seconds") * weight.cast("double")) / MINUTE

    key = order_keys_by_cardinality(CONVERSATION_KEY)
    joined = steps.per_group(sum_active_seconds).join(
        count_versions(conversations, key, "snapshots"), key, "left"
    )
    inbox_versions = count_versions(conversations, CONVERSATION_INBOX_KEY, "in_inbox")
    joined = join_copartitioned(joined, inbox_versions, key, ["inbox_id"], "left")
    joined = join_dimension(
        joined, count_versions(accounts, ACCOUNT_KEY, "accounts"), ACCOUNT_KEY
    )
    # Each metrics row for the inbox counts the time once per snapshot and account version.
    account_versions = F.coalesce("accounts", F.lit(1.0))
    fan_out = F.zeroifnull(
        (F.col("in_inbox") * account_versions) * (F.col("snapshots") * account_versions)
    )
    return joined.groupBy(*ACCOUNT_KEY).agg(
        sum_minutes(F.lit(1)).alias("logged_minutes"),
        sum_minutes(F.isnull("snapshots")).alias("minutes_without_snapshot"),
        sum_minutes(F.isnotnull("snapshots") & F.isnull("in_inbox")).alias(
            "minutes_in_other_inbox"
        ),
        sum_minutes(F.greatest(fan_out - 1, F.lit(0))).alias("minutes_counted_again"),
        sum_minutes(fan_out).alias("reported_minutes"),
    )


def profile_late_events(events_in_write_order: OrderedGroups) -> DataFrame:
    """Count total and out-of-order events per instance and delay band.

    ``events_in_write_order`` holds each conversation's staged events in :data:`WRITE_ORDER`. Ties
    on write time are broken by event time, so events written together are never out of order
    relative to each other.
    """
    event_time = F.col("created_at_utc")
    delay = F.col("delay")
    band = F.coalesce(
        F.when(delay.isNull(), "unknown"),
        *[F.when(delay < bound, name) for name, bound in DELAY_BANDS.items()],
        F.lit("7_days_or_more"),
    )
    is_eligible = delay.isNotNull() & F.isnotnull("conversation_id")
    band_stats = (
        events_in_write_order.scan(latest_written=max_before(event_time))
        .rows.withColumn("delay", seconds_between(event_time, "updated_at_utc"))
        .groupBy("instance", band.alias("delay_band"))
        .agg(
            F.count("*").alias("events"),
            F.max(delay).alias("max_delay_seconds"),
            F.count_if(is_eligible & (F.col("latest_written") > event_time)).alias(
                "overtaken"
            ),
        )
    )
    return band_stats.select(
        "instance",
        "delay_band",
        "events",
        (F.col("events") / F.sum("events").over(Window.partitionBy("instance"))).alias(
            "share"
        ),
        "max_delay_seconds",
        F.col("overtaken").alias("out_of_order_events"),
    )


def find_sequence_violations(linked_events: OrderedGroups) -> DataFrame:
    """Find events that violate the lifecycle. These still open or close their conversation."""
    event_type = F.col("event_type")
    timed_events = linked_events.where(
        F.isnotnull("conversation_id") & F.isnotnull("event_at_utc")
    )
    closed_state = F.when(event_type.isin(RESOLVED, OPENED), event_type == RESOLVED)
    is_closed = F.col("was_closed").eqNullSafe(True)
    violation = (
        F.when(
            (event_type == CREATED) & (F.col("event_sequence") > 1), "created_not_first"
        )
        .when((event_type == OPENED) & ~is_closed, "opened_while_open")
        .when((event_type == RESOLVED) & is_closed, "resolved_while_closed")
        .when((event_type == ASSIGNED) & is_closed, "assigned_while_closed")
    )
    return (
        timed_events.scan(was_closed=last_non_null_before(closed_state))
        .rows.withColumn("violation", violation)
        .where(F.isnotnull("violation"))
        .select(
            *CONVERSATION_KEY, "event_sequence", "event_id", "event_at_utc", "violation"
        )
    )


def draw_stratified_sample(latest_snapshots: DataFrame, per_stratum: int) -> DataFrame:
    """Return a sample stratified by account and resolution level, with sampling weights.

    Conversations are selected by a hash of their key, so the sample is deterministic.
    """
    stratum_key = [*ACCOUNT_KEY, "resolution_level"]
    population = materialize(latest_snapshots.select(*stratum_key, "conversation_id"))
    window = Window.partitionBy(*stratum_key).orderBy("digest")
    sample = (
        population.withColumn(
            "digest", F.sha2(F.concat_ws(":", *CONVERSATION_KEY), 256)
        )
        .withColumn("sample_no", F.row_number().over(window))
        .where(F.col("sample_no") <= per_stratum)
    )
    stratum_sizes = population.groupBy(*stratum_key).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return join_null_safe(sample, stratum_sizes, stratum_key, "inner").select(
        *CONVERSATION_KEY,
        "resolution_level",
        "sample_no",
        "stratum_size",
        weight.alias("weight"),
    )
