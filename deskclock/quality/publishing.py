"""Publish the per-conversation marts to dashboards, quarantining accounts with bad data."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskclock.operators.skew import join_dimension
from deskclock.schema import ACCOUNT_KEY, HUMAN_ESCALATION_METRICS, SERVICE_TIME_METRICS
from deskclock.session import run_together
from deskclock.storage.scratch import materialize
from deskclock.storage.store import Table, TableStore

MAX_FLAGGED_RATIO = 0.25

_PARTITION_BY_ACCOUNT = "concat(instance, '_', account_id)"
_UNPARTITIONED = "'all'"

METRICS = Table("service_time_metrics", SERVICE_TIME_METRICS, _PARTITION_BY_ACCOUNT)
ESCALATIONS = Table(
    "human_escalation_metrics", HUMAN_ESCALATION_METRICS, _PARTITION_BY_ACCOUNT
)
HELD_METRICS = Table(
    "held_service_time_metrics", SERVICE_TIME_METRICS, _PARTITION_BY_ACCOUNT
)
HELD_ESCALATIONS = Table(
    "held_human_escalation_metrics", HUMAN_ESCALATION_METRICS, _PARTITION_BY_ACCOUNT
)
ALERTS = Table(
    "held_account_alerts",
    "instance bigint, account_id bigint, conversations bigint, flagged_conversations bigint",
    _UNPARTITIONED,
)


def publish_passing_accounts(
    store: TableStore,
    metrics: DataFrame,
    escalations: DataFrame,
    max_flagged_ratio: float = MAX_FLAGGED_RATIO,
) -> DataFrame:
    """Publish passing accounts and return each account's status and published row counts.

    An account with too many flagged conversations keeps its previously published rows. Its new rows
    are quarantined in the held tables, with an alert, until a later run replaces them. All writes
    commit atomically. Both marts are read several times, so they should be materialized.
    """
    flagged_count = F.count_if("has_data_quality_issue")
    is_published = F.col("is_published")
    account_status = materialize(
        metrics.groupBy(*ACCOUNT_KEY).agg(
            F.count("*").alias("conversations"),
            flagged_count.alias("flagged_conversations"),
            (flagged_count <= F.count("*") * max_flagged_ratio).alias("is_published"),
        )
    )
    passing_partitions = store.partitions_of(
        METRICS, account_status.where(is_published)
    )
    marts = [
        (metrics, METRICS, HELD_METRICS),
        (escalations, ESCALATIONS, HELD_ESCALATIONS),
    ]
    with store.transaction():
        writes = [partial(store.overwrite, ALERTS, account_status.where(~is_published))]
        for df, published_table, held_table in marts:
            with_status = join_dimension(df, account_status, ACCOUNT_KEY)
            passing_df, held_df = with_status.where(is_published), with_status.where(
                ~is_published
            )
            writes.append(
                partial(
                    store.replace_partitions,
                    published_table,
                    passing_df,
                    passing_partitions,
                )
            )
            writes.append(partial(store.overwrite, held_table, held_df))
        run_together(store.spark, writes)

    tables_to_count = {
        "published_metric_rows": METRICS,
        "published_escalation_rows": ESCALATIONS,
    }
    for name, table in tables_to_count.items():
        counts = store.read(table).groupBy(*ACCOUNT_KEY).agg(F.count("*").alias(name))
        account_status = account_status.join(counts, ACCOUNT_KEY, "left").fillna(
            0, name
        )
    return account_status


def read_account(
    store: TableStore, table: Table, instance: int, account_id: int
) -> DataFrame:
    """Read one account's rows from a published or held mart, scanning only its partition."""
    return store.read(table, [f"{instance}_{account_id}"])
