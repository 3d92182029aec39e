"""Conversation flow between the queue, the AI and human agents.

All analyses read ``EventLog.journey_steps``: one row per deduplicated conversation event, with
the interval that it starts, whether or not the conversation has a snapshot.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskclock.functions.times import MINUTE, minutes_between, seconds_between
from deskclock.marts.journey import is_in_states, seconds_in_states
from deskclock.operators.ordered import (
    OrderedGroups,
    lead_value,
    last_non_null_before,
    lag_value,
    running_sum,
)
from deskclock.operators.rollup import mean_minutes
from deskclock.schema import (
    ACCOUNT_KEY,
    AGENT_KEY,
    CONVERSATION_KEY,
    OPENED,
    RESOLVED,
    SERVICE_STATES,
    State,
)
from deskclock.storage.scratch import materialize

WORK_STATES = {
    "queue_minutes": State.QUEUE,
    "ai_service_minutes": State.AI,
    "human_service_minutes": State.HUMAN,
}
PATH_SEPARATOR = ">"
STEPS_PER_PATH_CHUNK = 10_000
# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z_SCORE = 1.96


def work_minutes_aggregates() -> list[Column]:
    """Return aggregates that sum queue, AI and human minutes over steps, or 0 if there are none."""
    return [
        (F.sum(seconds_in_states(state)) / MINUTE).alias(name)
        for name, state in WORK_STATES.items()
    ]


def _is_event(event_type: str) -> Column:
    return F.col("event_type").eqNullSafe(event_type)


def _reporting_state() -> Column:
    """Return the step's state, reporting a final resolution as resolved rather than terminal."""
    return F.when(_is_event(RESOLVED), State.RESOLVED).otherwise(
        F.col("interval_state")
    )


def ai_containment(steps: OrderedGroups) -> DataFrame:
    """Compute per account how often the AI serves first, resolves alone or escalates to a human."""

    def first_step(*states: str) -> Column:
        return F.min(F.when(is_in_states(*states), F.col("event_sequence")))

    with_human_steps = steps.scan(
        human_steps=running_sum(is_in_states(State.HUMAN).cast("int"))
    ).rows
    ai_seconds_before_human = F.when(
        F.col("human_steps") == 0, seconds_in_states(State.AI)
    )
    conversations = with_human_steps.groupBy(*CONVERSATION_KEY).agg(
        (first_step(State.AI) == first_step(*SERVICE_STATES)).alias("is_ai_first"),
        F.bool_or(is_in_states(State.HUMAN)).alias("met_human"),
        F.bool_or(is_in_states(State.HUMAN, State.UNKNOWN)).alias("left_the_ai"),
        F.bool_or(_is_event(RESOLVED)).alias("was_resolved"),
        F.bool_or(_is_event(OPENED)).alias("was_reopened"),
        (F.sum(ai_seconds_before_human) / MINUTE).alias("ai_minutes"),
    )
    is_escalated = F.col("is_ai_first") & F.col("met_human")
    is_contained = F.col("is_ai_first") & F.col("was_resolved") & ~F.col("left_the_ai")
    avg_ai_minutes = mean_minutes(F.when(is_escalated, F.col("ai_minutes")))
    return conversations.groupBy(*ACCOUNT_KEY).agg(
        F.count("*").alias("conversations"),
        F.count_if("is_ai_first").alias("ai_first"),
        F.count_if(is_escalated).alias("handed_to_human"),
        F.count_if(is_contained).alias("contained"),
        F.count_if(is_contained & F.col("was_reopened")).alias("contained_reopened"),
        F.try_divide(F.count_if(is_contained), F.count_if("is_ai_first")).alias(
            "containment_rate"
        ),
        avg_ai_minutes.column.alias("avg_ai_minutes_before_human"),
    )


def resolution_cycles(steps: OrderedGroups) -> DataFrame:
    """Split each conversation into cycles at its reopen events and compute durations per cycle."""
    is_reopen = _is_event(OPENED)
    is_resolution = _is_event(RESOLVED)
    start = F.col("interval_start_at_utc")
    closes_cycle = is_resolution & ~F.col("was_closed").eqNullSafe(True)
    # Mark each reopen and each cycle's first resolution; the next reopen reads the latest marker.
    marker = F.when(
        is_reopen | closes_cycle,
        F.struct(F.when(is_resolution, start).alias("resolved_at")),
    )
    with_markers = (
        steps.where(start.isNotNull())
        .scan(
            cycle_no=running_sum(is_reopen.cast("int")),
            was_closed=last_non_null_before(
                F.when(is_reopen | is_resolution, is_resolution)
            ),
        )
        .scan(last_mark=last_non_null_before(marker))
        .rows
    )
    started_at = F.min(start)
    resolved_at = F.min(F.when(is_resolution, start))
    previously_resolved_at = F.min(F.when(is_reopen, F.col("last_mark.resolved_at")))
    return with_markers.groupBy(*CONVERSATION_KEY, "cycle_no").agg(
        started_at.alias("started_at_utc"),
        resolved_at.alias("resolved_at_utc"),
        minutes_between(started_at, resolved_at).alias("minutes_to_resolution"),
        minutes_between(previously_resolved_at, started_at).alias(
            "minutes_since_resolution"
        ),
        *work_minutes_aggregates(),
    )


def state_transitions(steps: OrderedGroups) -> DataFrame:
    """Compute state transition counts, probabilities and average dwell times per account."""
    transitions = steps.scan(to_state=lead_value(_reporting_state())).rows.where(
        ~is_in_states(State.TERMINAL)
    )
    from_state = F.col("interval_state").alias("from_state")
    transition_counts = transitions.groupBy(*ACCOUNT_KEY, from_state, "to_state").agg(
        F.count("*").alias("transitions"),
        mean_minutes("interval_minutes").column.alias("avg_minutes_before"),
    )
    total_outgoing = F.sum("transitions").over(
        Window.partitionBy(*ACCOUNT_KEY, "from_state")
    )
    return transition_counts.select(
        *ACCOUNT_KEY,
        "from_state",
        "to_state",
        "transitions",
        (F.col("transitions") / total_outgoing).alias("probability"),
        "avg_minutes_before",
    )


def path_variants(steps: OrderedGroups) -> DataFrame:
    """Return the distinct state paths with their frequency and average duration.

    Paths are encoded as one letter per state and assembled from bounded-size chunks, so no single
    task collects every step of a runaway routing loop, only the encoded path string.
    """
    states = [State.QUEUE, *SERVICE_STATES, State.RESOLVED, State.TERMINAL]
    state_by_letter = F.create_map(
        *[F.lit(text) for state in states for text in (state[0], state)]
    )

    def concat_in_order(order_col: str, letters: Column) -> Column:
        entry = F.when(
            letters.isNotNull(), F.struct(order_col, letters.alias("letters"))
        )
        return F.array_join(F.sort_array(F.collect_list(entry))["letters"], "").alias(
            "letters"
        )

    encoded = steps.with_columns(letter=F.left(_reporting_state(), F.lit(1)))
    encoded = encoded.scan(before=lag_value("letter"))
    letter_if_changed = F.nullif("letter", "before")
    chunk_id = F.floor(F.col("event_sequence") / STEPS_PER_PATH_CHUNK).alias("piece")
    total_seconds = F.sum("interval_seconds").alias("interval_seconds")
    variants = materialize(
        encoded.rows.groupBy(*CONVERSATION_KEY, chunk_id)
        .agg(concat_in_order("event_sequence", letter_if_changed), total_seconds)
        .groupBy(*CONVERSATION_KEY)
        .agg(concat_in_order("piece", F.col("letters")), total_seconds)
        .groupBy("letters")
        .agg(F.count("*").alias("conversations"), total_seconds)
    )
    conversations = F.col("conversations")
    state_names = F.transform(
        F.split("letters", ""), lambda letter: state_by_letter[letter]
    )
    return variants.select(
        F.array_join(state_names, PATH_SEPARATOR).alias("path"),
        F.length("letters").cast("bigint").alias("path_length"),
        conversations,
        (conversations / variants.agg(F.sum(conversations)).scalar()).alias("share"),
        (F.zeroifnull("interval_seconds") / (conversations * MINUTE)).alias(
            "avg_total_minutes"
        ),
    )


def handoffs(steps: OrderedGroups) -> DataFrame:
    """Count handoffs between each pair of users, with the average queue wait in between."""
    assignee = F.struct("user_id", "interval_state", "queued_seconds")
    service_steps = (
        steps.scan(queued_seconds=running_sum(seconds_in_states(State.QUEUE)))
        .where(is_in_states(*SERVICE_STATES))
        .scan(previous=lag_value(assignee))
    )
    pair_key = ["instance", "from_user_id", "to_user_id", "from_state", "to_state"]
    handoff_events = service_steps.rows.where(
        F.col("previous.user_id") != F.col("user_id")
    ).select(
        *CONVERSATION_KEY,
        F.col("previous.user_id").alias("from_user_id"),
        F.col("user_id").alias("to_user_id"),
        F.col("previous.interval_state").alias("from_state"),
        F.col("interval_state").alias("to_state"),
        (F.col("queued_seconds") - F.col("previous.queued_seconds")).alias("waited"),
    )
    per_conversation = handoff_events.groupBy(
        *pair_key, "account_id", "conversation_id"
    ).agg(F.count("*").alias("handoffs"), F.sum("waited").alias("waited"))
    return per_conversation.groupBy(*pair_key).agg(
        F.sum("handoffs").alias("handoffs"),
        F.count("*").alias("conversations"),
        (F.sum("waited") / (F.sum("handoffs") * MINUTE)).alias(
            "avg_queue_wait_minutes"
        ),
    )


def inbox_transfers(steps: OrderedGroups) -> DataFrame:
    """Count transfers per account and inbox pair, with the average conversation age at transfer.

    A transfer is two consecutive events in different inboxes. Events with a null timestamp or inbox
    are skipped.
    """
    valid_steps = steps.where(F.isnotnull("event_at_utc") & F.isnotnull("inbox_id"))
    seconds_since_previous = seconds_between("previous.event_at_utc", "event_at_utc")
    transfers = (
        valid_steps.scan(previous=lag_value(F.struct("inbox_id", "event_at_utc")))
        .scan(age=running_sum(F.zeroifnull(seconds_since_previous)))
        .rows.where(F.col("previous.inbox_id") != F.col("inbox_id"))
        .withColumn("from_inbox_id", F.col("previous.inbox_id"))
        .withColumnRenamed("inbox_id", "to_inbox_id")
    )
    pair_key = [*ACCOUNT_KEY, "from_inbox_id", "to_inbox_id"]
    per_conversation = transfers.groupBy(*pair_key, "conversation_id").agg(
        F.count("*").alias("transfers"), F.sum(F.col("age").cast("double")).alias("age")
    )
    return per_conversation.groupBy(*pair_key).agg(
        F.sum("transfers").alias("transfers"),
        F.count("*").alias("conversations"),
        (F.sum("age") / (F.sum("transfers") * MINUTE)).alias("avg_age_minutes"),
    )


def reopen_rates(steps: OrderedGroups) -> DataFrame:
    """Compute each user's reopen rate, attributing each resolution to the last assignee.

    ``reopen_rate_floor`` is the lower bound of the rate's Wilson score interval. Ranking by it keeps
    a user with a single resolution that was reopened from ranking first.
    """
    assignee = F.when(
        is_in_states(*SERVICE_STATES), F.struct("user_id", "agent_name", "holder_state")
    )
    resolutions = (
        steps.scan(server=last_non_null_before(assignee))
        .where(F.isnotnull("event_at_utc") & (_is_event(RESOLVED) | _is_event(OPENED)))
        .scan(is_undone=lead_value(_is_event(OPENED)))
        .rows.where(_is_event(RESOLVED) & F.isnotnull("server"))
        .select("instance", "server.*", "is_undone")
    )
    count = F.count("*")
    rate = F.count_if("is_undone") / count
    z2_over_n = CONFIDENCE_Z_SCORE**2 / count
    lower_bound = (
        rate + z2_over_n / 2 - F.sqrt(z2_over_n * (rate * (1 - rate) + z2_over_n / 4))
    ) / (1 + z2_over_n)
    return resolutions.groupBy(*AGENT_KEY, "agent_name", "holder_state").agg(
        count.alias("resolutions"),
        F.count_if("is_undone").alias("reopened"),
        rate.alias("reopen_rate"),
        lower_bound.alias("reopen_rate_floor"),
    )
