"""Handoff graph analytics: PageRank of users and expected remaining work time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskclock.functions.times import MINUTE
from deskclock.marts.journey import is_in_states
from deskclock.operators.keys import union_all
from deskclock.operators.linear import solve_linear_system
from deskclock.operators.ordered import OrderedGroups, lead_value
from deskclock.schema import ACCOUNT_KEY, ACTIVE_STATES, AGENT_KEY
from deskclock.storage.scratch import materialize

DAMPING = 0.85


def _node_id(*columns: str) -> Column:
    return F.concat_ws(":", *columns)


def handoff_rank(handoffs: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute the weighted PageRank of users in each instance's ``flow.handoffs`` graph.

    Teleportation and dangling nodes contribute equally to every user in an instance, so the scores
    are the solution of x = 1 + damping * (incoming edge contributions), normalized to sum to 1.
    """
    edges = materialize(
        handoffs.select("instance", "from_user_id", "to_user_id", "handoffs")
    )
    zero = F.lit(0)
    incoming = edges.select("instance", "to_user_id", "handoffs", zero)
    outgoing = edges.select("instance", "from_user_id", zero, "handoffs")
    users = materialize(
        incoming.union(outgoing)
        .toDF(*AGENT_KEY, "handoffs_in", "handoffs_out")
        .groupBy(*AGENT_KEY)
        .agg(*[F.sum(name).alias(name) for name in ("handoffs_in", "handoffs_out")])
        .withColumn("unknown", _node_id(*AGENT_KEY))
    )
    out_degrees = users.select(
        "instance", F.col("user_id").alias("from_user_id"), "handoffs_out"
    )
    edge_terms = edges.join(out_degrees, ["instance", "from_user_id"]).select(
        _node_id("instance").alias("system"),
        _node_id("instance", "to_user_id").alias("unknown"),
        _node_id("instance", "from_user_id").alias("depends_on"),
        (damping * F.col("handoffs") / F.col("handoffs_out")).alias("weight"),
    )
    teleport_terms = users.select(
        _node_id("instance").alias("system"), "unknown", F.lit(1.0).alias("weight")
    )
    raw_scores = materialize(
        users.join(
            solve_linear_system(union_all([teleport_terms, edge_terms])), "unknown"
        )
    )
    totals = raw_scores.groupBy("instance").agg(F.sum("value").alias("total"))
    score = (F.col("value") / F.col("total")).alias("score")
    return raw_scores.join(totals, "instance").select(
        *AGENT_KEY, "handoffs_in", "handoffs_out", score
    )


def expected_remaining_time(steps: OrderedGroups) -> DataFrame:
    """Estimate the remaining work time once a conversation reaches a holder (a user or the queue).

    Each account's holders form a Markov chain that is absorbed at a resolution or the last event.
    The result is the expected time to absorption, with all cycles fully accounted for.
    """
    holder_key = [*ACCOUNT_KEY, "user_id"]
    holder = F.when(is_in_states(*ACTIVE_STATES), F.struct("user_id"))
    next_node_id = F.when(
        F.isnotnull("next_holder"), _node_id(*ACCOUNT_KEY, "next_holder.user_id")
    )
    transitions = materialize(
        steps.scan(next_holder=lead_value(holder))
        .rows.where(is_in_states(*ACTIVE_STATES))
        .groupBy(*holder_key, "holder_state", "next_holder")
        .agg(F.count("*").alias("traffic"), F.sum("interval_seconds").alias("seconds"))
        .withColumns(
            {
                "system": _node_id(*ACCOUNT_KEY),
                "unknown": _node_id(*holder_key),
                "depends_on": next_node_id,
            }
        )
    )
    holders = materialize(
        transitions.groupBy(*holder_key, "holder_state", "system", "unknown").agg(
            F.sum("traffic").alias("intervals"),
            (F.sum("seconds") / (F.sum("traffic") * MINUTE)).alias("avg_minutes"),
        )
    )
    transition_terms = (
        transitions.where(F.isnotnull("depends_on"))
        .join(holders.select("unknown", "intervals"), "unknown")
        .withColumn("weight", F.col("traffic") / F.col("intervals"))
        .select("system", "unknown", "depends_on", "weight")
    )
    dwell_terms = holders.select(
        "system", "unknown", F.col("avg_minutes").alias("weight")
    )
    # Downstream time is never negative; this clamp only guards against floating-point rounding.
    remaining = F.greatest("value", "avg_minutes").alias("expected_remaining_minutes")
    return holders.join(
        solve_linear_system(union_all([dwell_terms, transition_terms])), "unknown"
    ).select(*holder_key, "holder_state", "intervals", "avg_minutes", remaining)
