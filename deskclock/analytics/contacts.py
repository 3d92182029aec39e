"""Contact analytics: repeat contacts, episodes, cohort retention and identity resolution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskclock.functions.times import DAY, MINUTE, WEEK, minutes_between, start_of_month
from deskclock.operators.components import find_component_roots
from deskclock.operators.keys import window_by_keys
from deskclock.operators.ordered import (
    OrderedGroups,
    max_before,
    lag_value,
    running_sum,
)
from deskclock.operators.rollup import (
    Measure,
    count_where,
    mean_minutes,
    median_minutes,
    rollup,
    row_count,
)
from deskclock.operators.skew import join_skewed
from deskclock.schema import (
    ACCOUNT_KEY,
    CONTACT_KEY,
    CONVERSATION_KEY,
    OPENED,
    RESOLVED,
)
from deskclock.storage.scratch import materialize

REPEAT_WITHIN_MINUTES = WEEK // MINUTE
EPISODE_GAP_MINUTES = 3 * DAY // MINUTE


def repeat_rate(
    latest_snapshots: DataFrame, within_minutes: float = REPEAT_WITHIN_MINUTES
) -> DataFrame:
    """Compute each account's repeat contact rate.

    A conversation is a repeat if it starts within ``within_minutes`` of the start of the contact's
    previous conversation.
    """
    order_cols = ["created_at_utc", "conversation_id"]
    starts = materialize(latest_snapshots.select(*CONTACT_KEY, *order_cols).dropna())
    gap = minutes_between("previous_start", "created_at_utc")
    gaps = (
        OrderedGroups.of(starts, CONTACT_KEY, order_cols)
        .scan(previous_start=lag_value("created_at_utc"))
        .rows.withColumn("repeat_gap", F.when(gap <= within_minutes, gap))
    )
    return rollup(
        gaps,
        ACCOUNT_KEY,
        {
            "conversations": row_count(),
            "contacts": count_where(F.isnull("previous_start")),
            "repeat_conversations": count_where(F.isnotnull("repeat_gap")),
            "repeat_rate": Measure([F.count("repeat_gap"), F.count("*")], F.try_divide),
            "median_repeat_gap_minutes": median_minutes("repeat_gap"),
        },
    )


def episodes(
    latest_snapshots: DataFrame,
    events: DataFrame,
    gap_minutes: float = EPISODE_GAP_MINUTES,
) -> DataFrame:
    """Sessionize each contact's conversations into episodes, splitting on gaps over ``gap_minutes``.

    A customer who writes again the day after a resolution still has the same problem, so episodes
    capture time that per-conversation metrics miss. A conversation ends at its last resolution, or
    at its start time if it was never resolved. Duplicate events do not affect the result.
    """
    event_type = F.col("event_type")
    start = F.col("created_at_utc")
    outcomes = (
        events.where(event_type.isin(RESOLVED, OPENED))
        .groupBy(*CONVERSATION_KEY)
        .agg(
            F.max(F.when(event_type == RESOLVED, start)).alias("resolved_at"),
            F.bool_or(event_type == OPENED).alias("was_reopened"),
        )
    )
    order_cols = ["created_at_utc", "conversation_id"]
    starts = latest_snapshots.select(*CONTACT_KEY, *order_cols).dropna()
    conversations = materialize(starts.join(outcomes, CONVERSATION_KEY, "left"))
    end = F.greatest(start, "resolved_at")
    is_same_episode = (minutes_between("earlier_end", start) <= gap_minutes).eqNullSafe(
        True
    )
    sessionized = (
        OrderedGroups.of(conversations, CONTACT_KEY, order_cols)
        .scan(earlier_end=max_before(end))
        .scan(episode_no=running_sum((~is_same_episode).cast("int")))
    )
    return sessionized.rows.groupBy(*CONTACT_KEY, "episode_no").agg(
        F.min(start).alias("started_at_utc"),
        F.max(end).alias("ended_at_utc"),
        minutes_between(F.min(start), F.max(end)).alias("episode_minutes"),
        F.count("*").alias("conversations"),
        F.count("resolved_at").alias("resolved_conversations"),
        F.count_if("was_reopened").alias("reopened_conversations"),
    )


def first_contact_resolution(episodes: DataFrame) -> DataFrame:
    """Compute each account's first contact resolution (FCR) rate from :func:`episodes`.

    A resolved episode counts as FCR if it has a single conversation that was never reopened.
    """
    is_resolved = F.col("resolved_conversations") > 0
    is_single_contact = (F.col("conversations") == 1) & (
        F.col("reopened_conversations") == 0
    )
    is_fcr = is_resolved & is_single_contact
    minutes = F.col("episode_minutes")
    return rollup(
        episodes,
        ACCOUNT_KEY,
        {
            "episodes": row_count(),
            "resolved_episodes": count_where(is_resolved),
            "resolved_at_first_contact": count_where(is_fcr),
            "first_contact_rate": Measure(
                [F.count_if(is_fcr), F.count_if(is_resolved)], F.try_divide
            ),
            "avg_minutes_at_first_contact": mean_minutes(F.when(is_fcr, minutes)),
            "avg_minutes_otherwise": mean_minutes(
                F.when(is_resolved & ~is_fcr, minutes)
            ),
        },
    )


def cohort_retention(latest_snapshots: DataFrame) -> DataFrame:
    """Compute monthly retention per account, with contacts cohorted by their first active month.

    Conversations are deduplicated to contact-months first, so each window partition has at most one
    row per month.
    """
    cohort_key = [*ACCOUNT_KEY, "cohort_month"]
    month = start_of_month("created_at_utc").alias("month")

    def month_index(date_col: str) -> Column:
        return F.year(date_col) * 12 + F.month(date_col)

    cohort_counts = (
        latest_snapshots.select(*CONTACT_KEY, month)
        .dropna()
        .distinct()
        .withColumn("cohort_month", F.min("month").over(window_by_keys(CONTACT_KEY)))
        .withColumn("months_later", month_index("month") - month_index("cohort_month"))
        .groupBy(*cohort_key, "months_later")
        .agg(F.count("*").alias("contacts"))
    )
    cohort_size = F.max("contacts").over(window_by_keys(cohort_key))
    return cohort_counts.withColumn("returning_share", F.col("contacts") / cohort_size)


def resolve_contact_identities(conversations: DataFrame) -> DataFrame:
    """Group contacts into connected components linked by shared inbox identities.

    Each identity's contacts are linked to its minimum contact ID rather than pairwise, so the edge
    count stays linear in the number of contacts, even for a widely shared identity.
    """
    identity_key = [*ACCOUNT_KEY, "contact_inbox_id"]
    group_key = [*ACCOUNT_KEY, "group_contact_id"]
    with_contact = conversations.where(F.isnotnull("contact_id"))
    identity_contacts = with_contact.select(*identity_key, "contact_id").dropna()
    shared_identities = (
        identity_contacts.groupBy(*identity_key)
        .agg(F.min("contact_id").alias("parent"), F.max("contact_id").alias("largest"))
        .where(F.col("parent") < F.col("largest"))
    )
    edges = join_skewed(
        identity_contacts.distinct(),
        shared_identities,
        identity_key,
        "inner",
        like=identity_contacts,
    )
    edges = edges.withColumnRenamed("contact_id", "node").where(
        F.col("parent") < F.col("node")
    )
    roots = find_component_roots(edges, ACCOUNT_KEY).withColumnRenamed(
        "node", "contact_id"
    )
    contact_conversations = with_contact.select(
        *CONTACT_KEY, "conversation_id"
    ).distinct()
    members = materialize(
        join_skewed(
            contact_conversations, roots, CONTACT_KEY, "left", like=with_contact
        )
        .withColumn("group_contact_id", F.coalesce("parent", "contact_id"))
        .drop("parent")
    )
    group_sizes = members.groupBy(*group_key).agg(
        F.count_distinct("contact_id").alias("group_size"),
        F.count_distinct("conversation_id").alias("group_conversations"),
    )
    contacts = members.drop("conversation_id").distinct()
    return join_skewed(contacts, group_sizes, group_key, "inner", like=members).select(
        *CONTACT_KEY, "group_contact_id", "group_size", "group_conversations"
    )
