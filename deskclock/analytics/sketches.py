"""Small mergeable sketches that let dashboards avoid rescanning every conversation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskclock.schema import ACCOUNT_KEY, CONTACT_KEY

# A KLL sketch of this size has a rank error of about 0.15% and uses about 50 kB.
QUANTILE_SKETCH_SIZE = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A HyperLogLog sketch with 2**14 registers has an error of about 0.8% and uses at most 16 kB.
DISTINCT_SKETCH_BITS = 14
# A frequent-items sketch has a count error of at most 3.5 / FREQUENT_SKETCH_SIZE of all rows.
FREQUENT_SKETCH_SIZE = 1 << 15
FREQUENT_SKETCH_MERGE_PARTITIONS = 256

ALL_TIME_PERIOD = "all"


def _rollup_periods() -> Column:
    """Explode a sketch row into its month (if ``day`` is not null) and the all-time period."""
    month = F.left(F.col("day").cast("string"), F.lit(len("YYYY-MM")))
    return F.explode(F.array_compact(F.array(month, F.lit(ALL_TIME_PERIOD))))


def _created_date() -> Column:
    return F.col("created_at_utc").cast("date").alias("day")


def daily_resolution_sketches(metrics: DataFrame) -> DataFrame:
    """Build a quantile sketch of resolution times per resolution level and UTC creation date."""
    resolved = metrics.where(F.isnotnull("resolution_time_minutes"))
    return resolved.groupBy("resolution_level", _created_date()).agg(
        F.count("*").alias("value_count"),
        F.kll_sketch_agg_double("resolution_time_minutes", QUANTILE_SKETCH_SIZE).alias(
            "sketch"
        ),
    )


def resolution_percentiles(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and all-time percentiles per level from :func:`daily_resolution_sketches`."""
    merged = (
        sketches.withColumn("period", _rollup_periods())
        .groupBy("resolution_level", "period")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
        for name, q in QUANTILES.items()
    }
    return merged.withColumns(estimates).drop("sketch")


def daily_contact_sketches(conversations: DataFrame) -> DataFrame:
    """Build a distinct-count sketch of contacts per account and UTC creation date."""
    valid_conversations = conversations.dropna(subset=["contact_id", "created_at_utc"])
    return valid_conversations.groupBy(*ACCOUNT_KEY, _created_date()).agg(
        F.count("*").alias("conversations"),
        F.hll_sketch_agg("contact_id", DISTINCT_SKETCH_BITS).alias("sketch"),
    )


def distinct_contacts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and all-time contacts per account from :func:`daily_contact_sketches`."""
    return (
        sketches.withColumn("period", _rollup_periods())
        .groupBy(*ACCOUNT_KEY, "period")
        .agg(
            F.sum("conversations").alias("conversations"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_contacts"),
        )
    )


def frequent_contacts(conversations: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every contact with at least ``min_share`` of conversations, and none below half that.

    Each task builds one sketch, which avoids a shuffle by contact. The sketches are merged in two
    stages so that no single task has to merge all of them on a large cluster.
    """
    if min_share / 4 < 3.5 / FREQUENT_SKETCH_SIZE:
        raise ValueError(f"the sketch is too coarse for a share of {min_share}")
    sketch_size = F.lit(FREQUENT_SKETCH_SIZE)
    contacts = conversations.where(F.isnotnull("contact_id")).select(
        F.concat_ws(":", *CONTACT_KEY).alias("contact"),
        (F.spark_partition_id() % FREQUENT_SKETCH_MERGE_PARTITIONS).alias("merger"),
    )
    merged = (
        contacts.groupBy("merger")
        .agg(
            F.count("*").alias("rows"),
            F.call_function("approx_top_k_accumulate", "contact", sketch_size).alias(
                "sketch"
            ),
        )
        # Group by a constant, because a global aggregation fails in a task that has no sketches.
        .groupBy(F.lit(True).alias("everyone"))
        .agg(
            F.sum("rows").alias("total_conversations"),
            F.call_function("approx_top_k_combine", "sketch", sketch_size).alias(
                "sketch"
            ),
        )
    )
    top_k = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(int(2 / min_share))
    )
    key_parts = F.split("item", ":").cast("array<bigint>")
    return (
        merged.select("total_conversations", F.inline(top_k))
        .where(F.col("count") >= 0.75 * min_share * F.col("total_conversations"))
        .select(
            *[key_parts[index].alias(name) for index, name in enumerate(CONTACT_KEY)],
            F.col("count").alias("estimated_conversations"),
            "total_conversations",
        )
    )
