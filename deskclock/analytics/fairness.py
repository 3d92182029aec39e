"""Fairness metrics: FIFO violations in queues and case-mix-adjusted agent handling times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskclock.functions.times import MINUTE, minutes_between
from deskclock.marts.journey import is_in_states
from deskclock.operators.inversions import ROWS_PER_BLOCK, count_inversions
from deskclock.operators.keys import join_null_safe, union_all
from deskclock.operators.linear import solve_linear_system
from deskclock.operators.ordered import (
    OrderedGroups,
    last_non_null_before,
    lag_value,
    running_sum,
)
from deskclock.operators.skew import join_dimension
from deskclock.schema import ACCOUNT_KEY, AGENT_KEY, CONVERSATION_KEY, State
from deskclock.storage.scratch import materialize

QUEUE_KEY = [*ACCOUNT_KEY, "inbox_id"]

# Shrinks each effect as if it had this many additional observations with zero effect.
RIDGE_PENALTY = 5.0
EFFECT_TOLERANCE = 1e-12


def queue_overtaking(
    steps: OrderedGroups, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Compute queue depth on arrival and FIFO violations for each wait ended by a human agent.

    A wait is a contiguous period in the queue, attributed to the inbox where it was picked up.
    Violations are counted in both directions: waits that overtook it and waits that it skipped.
    """
    is_queued = is_in_states(State.QUEUE)
    was_queued = F.col("was_queued").eqNullSafe(True)
    queued_at = F.col("queued_at_utc")
    taken_at = F.col("taken_at_utc")
    weight = F.col("weight")
    waits = materialize(
        steps.scan(was_queued=lag_value(is_queued))
        .scan(
            queued_at_utc=last_non_null_before(
                F.when(is_queued & ~was_queued, F.col("event_at_utc"))
            )
        )
        .rows.where(is_in_states(State.HUMAN) & was_queued)
        .withColumnRenamed("event_at_utc", "taken_at_utc")
        .select(
            *CONVERSATION_KEY,
            "event_sequence",
            "inbox_id",
            "user_id",
            queued_at,
            taken_at,
        )
    )
    span_key = [*QUEUE_KEY, "queued_at_utc", "taken_at_utc"]
    spans = materialize(waits.groupBy(*span_key).agg(F.count("*").alias("weight")))
    inversions = count_inversions(
        spans, QUEUE_KEY, "queued_at_utc", "taken_at_utc", rows_per_block
    )

    # Break timestamp ties in this order: dequeues, queue depth reads for arrivals, then enqueues.
    nonzero_spans = spans.where(queued_at < taken_at)
    sweep_events = materialize(
        union_all(
            [
                inversions.withColumns(
                    {"at": queued_at, "turn": F.lit(1), "change": F.lit(0)}
                ),
                nonzero_spans.withColumns(
                    {"at": taken_at, "turn": F.lit(0), "change": -weight}
                ),
                nonzero_spans.withColumns(
                    {"at": queued_at, "turn": F.lit(2), "change": weight}
                ),
            ]
        )
    )
    ordered_events = OrderedGroups.of(
        sweep_events, QUEUE_KEY, ["at", "turn", "queued_at_utc", "taken_at_utc"]
    )
    counts = ordered_events.scan(waiting_ahead=running_sum("change")).rows.where(
        "turn = 1"
    )
    return join_null_safe(waits, counts, span_key, "inner").select(
        *waits.columns,
        minutes_between(queued_at, taken_at).alias("wait_minutes"),
        "waiting_ahead",
        F.col("passed_by").alias("overtaken_by"),
        F.col("passed").alias("skipped"),
    )


def adjusted_handling_times(
    steps: DataFrame, snapshots: DataFrame, ridge_penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Estimate each human agent's ``time_factor``: handling time relative to peers on similar work.

    A ridge regression per instance decomposes each case's log handling time into user, inbox and
    team effects. ``snapshots`` must have one row per conversation.
    """
    steps_by_case = steps.where(is_in_states(State.HUMAN)).groupBy(
        *CONVERSATION_KEY, "user_id"
    )
    cases = steps_by_case.agg(F.sum("interval_seconds").alias("seconds"))
    covariates = snapshots.select(*CONVERSATION_KEY, "inbox_id", "team_name")
    cells = materialize(
        cases.join(covariates, CONVERSATION_KEY, "left")
        .groupBy(*ACCOUNT_KEY, "user_id", "inbox_id", "team_name")
        .agg(
            F.count("*").alias("cases"),
            F.sum("seconds").alias("seconds"),
            F.sum(F.log1p(F.col("seconds") / MINUTE)).alias("outcome"),
        )
    )
    means = cells.groupBy("instance").agg(
        (F.sum("outcome") / F.sum("cases")).alias("mean")
    )
    effect_ids = [
        F.to_json(F.struct(*key), {"ignoreNullFields": "false"})
        for key in (AGENT_KEY, [*ACCOUNT_KEY, "inbox_id"], [*ACCOUNT_KEY, "team_name"])
    ]
    # At the optimum, each effect equals the sum of its cases' residuals divided by the penalty.
    centered_outcome = F.col("outcome") - F.col("cases") * F.col("mean")
    coefficient = (
        F.when(F.isnull("depends_on"), centered_outcome).otherwise(-F.col("cases"))
        / ridge_penalty
    )
    terms = (
        join_dimension(cells, materialize(means), ["instance"])
        .withColumn("unknown", F.explode(F.array(*effect_ids)))
        .withColumn("depends_on", F.explode(F.array(F.lit(None), *effect_ids)))
        .groupBy(
            F.col("instance").cast("string").alias("system"), "unknown", "depends_on"
        )
        .agg(F.sum(coefficient).alias("weight"))
    )
    users = cells.groupBy(*AGENT_KEY, effect_ids[0].alias("unknown")).agg(
        F.sum("cases").alias("cases"),
        (F.sum("seconds") / (F.sum("cases") * MINUTE)).alias("avg_minutes"),
    )
    fitted = users.join(
        solve_linear_system(materialize(terms), EFFECT_TOLERANCE), "unknown"
    )
    return fitted.select(
        *AGENT_KEY, "cases", "avg_minutes", F.exp("value").alias("time_factor")
    )
