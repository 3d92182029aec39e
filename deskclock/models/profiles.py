"""Clustering and anomaly detection for conversation journeys."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskclock.analytics.flow import WORK_STATES, work_minutes_aggregates
from deskclock.functions.times import MINUTE
from deskclock.marts.journey import is_in_states, seconds_in_states
from deskclock.operators.ordered import OrderedGroups, last_non_null_before
from deskclock.operators.skew import join_dimension
from deskclock.schema import (
    ACCOUNT_KEY,
    ASSIGNED,
    CONVERSATION_KEY,
    OPENED,
    SERVICE_STATES,
    State,
)
from deskclock.storage.scratch import materialize

CLUSTER_SEED = 11
CLUSTER_ITERATIONS = 60
CLUSTER_TOLERANCE = 5e-3

# A journey is anomalous if a signal reaches this multiple of its account's upper baseline. The
# baseline converges to the 99th percentile, so overnight waits are normal where they are common.
# In small samples one outlier would dominate it, so it is shrunk toward the 95th percentile,
# which is weighted as SMOOTHING_PRIOR observations.
ANOMALY_SCORE_THRESHOLD = 3.0
HIGH_QUANTILE, STEADY_QUANTILE = 0.99, 0.95
SMOOTHING_PRIOR = 300


def cluster_conversations(
    steps: DataFrame, num_clusters: int
) -> tuple[DataFrame, DataFrame]:
    """Return each conversation with its ``cluster_no``, and each cluster's centroid and size.

    K-means runs on log-transformed queue, AI and human minutes, so that a few week-long
    conversations do not dominate the clusters. Clusters are numbered by descending size.
    """
    log_features = {f"log_{name}": F.log1p(name) for name in WORK_STATES}
    journeys = materialize(
        steps.groupBy(*CONVERSATION_KEY).agg(*work_minutes_aggregates())
    )
    points = journeys.withColumn(
        "features", array_to_vector(F.array(*log_features.values()))
    )
    distinct_points = materialize(points.groupBy("features").count())
    num_clusters = min(num_clusters, distinct_points.count())
    if num_clusters < 2:
        clustered = points.withColumn("prediction", F.lit(0))
    else:
        kmeans = KMeans(
            k=num_clusters,
            seed=CLUSTER_SEED,
            maxIter=CLUSTER_ITERATIONS,
            tol=CLUSTER_TOLERANCE,
        )
        clustered = kmeans.setWeightCol("count").fit(distinct_points).transform(points)
    size_window = Window.orderBy(F.desc("conversations"), "prediction")
    centroids = materialize(
        clustered.groupBy("prediction")
        .agg(
            F.count("*").alias("conversations"),
            *[F.avg(value).alias(name) for name, value in log_features.items()],
        )
        .withColumn("cluster_no", F.row_number().over(size_window) - 1)
    )
    with_cluster_no = join_dimension(clustered, centroids, ["prediction"])
    members = with_cluster_no.select(*journeys.columns, "cluster_no")
    return members, centroids.select("cluster_no", "conversations", *log_features)


def compute_anomaly_signals(steps: OrderedGroups) -> DataFrame:
    """Compute per-conversation counts and durations for which high values indicate an anomaly."""
    user = F.col("user_id")
    previous_user = F.col("previous_user")
    is_in_service = is_in_states(*SERVICE_STATES)
    queue_seconds = seconds_in_states(State.QUEUE)
    with_previous_user = steps.scan(
        previous_user=last_non_null_before(F.when(is_in_service, user))
    ).rows
    signals = {
        "routing_loop": F.count_if(F.col("event_type") == ASSIGNED),
        "repeated_reopening": F.count_if(F.col("event_type") == OPENED),
        "slow_pickup": F.sum(F.when(previous_user.isNull(), queue_seconds)) / MINUTE,
        "stalled_handoff": F.max(
            F.when(previous_user.isNotNull() & (queue_seconds > 0), queue_seconds)
        )
        / MINUTE,
        "stuck_with_ai": F.max(
            F.when(is_in_states(State.AI), F.col("interval_minutes"))
        ),
        "stuck_with_human": F.max(
            F.when(is_in_states(State.HUMAN), F.col("interval_minutes"))
        ),
    }
    return with_previous_user.groupBy(*CONVERSATION_KEY).agg(
        *[expr.cast("double").alias(name) for name, expr in signals.items()]
    )


def compute_account_baselines(signals: DataFrame) -> DataFrame:
    """Compute the baselines for each account and signal.

    ``typical_value`` is the approximate median and ``high_value`` is a smoothed upper percentile.
    """
    quantiles = F.percentile_approx("value", [0.5, STEADY_QUANTILE, HIGH_QUANTILE])
    blend_weight = F.count("*") / (F.count("*") + SMOOTHING_PRIOR)
    high_value = F.expm1(
        (1 - blend_weight) * F.log1p(quantiles[1])
        + blend_weight * F.log1p(quantiles[2])
    )
    return (
        _unpivot_signals(signals)
        .groupBy(*ACCOUNT_KEY, "reason")
        .agg(quantiles[0].alias("typical_value"), high_value.alias("high_value"))
    )


def detect_anomalous_journeys(
    signals: DataFrame, baselines: DataFrame, min_score: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Return conversations scoring at least ``min_score`` against their account's baselines.

    Each row includes the highest-scoring anomaly and a comma-separated list of all reasons.
    """
    anomalies = (
        join_dimension(_unpivot_signals(signals), baselines, [*ACCOUNT_KEY, "reason"])
        .withColumn("score", (1 + F.col("value")) / (1 + F.col("high_value")))
        .where(F.col("score") >= min_score)
    )
    anomaly = F.struct("score", "reason", "value", "typical_value", "high_value")
    top_anomaly = F.max(anomaly).alias("strongest")
    reasons = F.array_join(F.sort_array(F.collect_list("reason")), ",").alias(
        "all_reasons"
    )
    flagged = anomalies.groupBy(*CONVERSATION_KEY).agg(top_anomaly, reasons)
    return flagged.select(*CONVERSATION_KEY, "strongest.*", "all_reasons")


def _unpivot_signals(signals: DataFrame) -> DataFrame:
    return signals.unpivot(CONVERSATION_KEY, None, "reason", "value").where(
        F.isnotnull("value")
    )
