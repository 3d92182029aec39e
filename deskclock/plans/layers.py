"""Build the model as persisted layers, each of which can be rebuilt from its upstream layers.

Each layer finishes by writing its quality checks and registering them as a view of the same name.

Staging buckets snapshots and events by conversation key. The large derived tables preserve that
bucketing, so downstream windows, aggregations and joins need no shuffle.
"""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import dropwhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskclock.errors import LayerFailedError
from deskclock.marts import checks, escalation, journey, reports, service, staging
from deskclock.marts.measures import aggregate_measures
from deskclock.operators.keys import order_keys_by_cardinality, union_with_label
from deskclock.operators.skew import HotKeys, estimate_size_bytes
from deskclock.plans.desk import StagedDesk
from deskclock.schema import CONVERSATION_KEY
from deskclock.session import counting_session, local_table, run_together
from deskclock.sources import csv_export
from deskclock.sources.ingest import RAW_LAYER
from deskclock.sources.tables import InputFolder, get_candidate_names
from deskclock.storage.files import escape_glob, join
from deskclock.storage.warehouse import BucketSpec, StoredLayer, Warehouse

logger = logging.getLogger(__name__)

STAGING_SOURCES = {
    "stg_accounts": staging.ACCOUNTS,
    "stg_agents": staging.AGENTS,
    "stg_conversations": staging.CONVERSATIONS,
    "stg_conversation_events": staging.EVENTS,
}
SERVICE_ROLLUPS = {
    "service_time_by_account": service.by_account,
    "service_time_by_inbox": service.by_inbox,
    "service_time_by_team": service.by_team,
    "service_time_by_resolution_level": service.by_resolution_level,
}
ESCALATION_ROLLUPS = {
    "human_escalation_by_agent": escalation.by_agent,
    "human_escalation_by_team": escalation.by_team,
}
REPORT_FOLDER = "report_files"
UNFINISHED = "unfinished"

# Relations whose size scales with the number of conversations and events.
LARGE_RELATIONS = [
    "stg_conversations",
    "stg_conversation_events",
    "conversation_event_timeline",
    "conversation_journey_intervals",
    "conversation_journey_event_summary",
    "conversation_journey_summary",
    "service_time_metrics",
    "first_human_assignment",
    "human_escalation_metrics",
]

BUCKETED_TABLES = ["stg_conversations", "stg_conversation_events"]
# Target compressed input size per bucket, small enough for a task to sort in memory.
BYTES_PER_BUCKET = 16 << 20
MAX_BUCKETS = 100_000
# Maximum size of one conversation's events, in buckets, capped at one core's share of the data.
# Above this, bucketing is disabled and downstream layers split the hot key across tasks.
MAX_BUCKET_SKEW = 4


def load_raw(warehouse: Warehouse, inputs: InputFolder) -> None:
    """Validate that all four exports have their required columns, then write them unfiltered."""
    warehouse.require_outside(RAW_LAYER, inputs.path)
    raw_dfs = inputs.read_all(export.table for export in staging.EXPORTS)
    for export, df in zip(staging.EXPORTS, raw_dfs):
        export.require_columns(df)
    with warehouse.building(RAW_LAYER) as layer:
        layer.write_all(
            {export.table: inputs[export.table] for export in staging.EXPORTS}
        )


def build_staging(warehouse: Warehouse, raw: InputFolder | None = None) -> DataFrame:
    """Stage the raw tables (the warehouse's by default) and return the quality checks."""
    raw = raw or _read_raw_tables(warehouse)
    cleaned = {
        name: export.clean(raw[export.table])
        for name, export in STAGING_SOURCES.items()
    }
    with warehouse.building("staging") as layer:
        if buckets := _plan_conversation_buckets(warehouse, raw):
            cleaned |= {name: buckets.gather(cleaned[name]) for name in BUCKETED_TABLES}
        deduplicated = {name: df.distinct() for name, df in cleaned.items()}
        layer.write_all(deduplicated, **dict.fromkeys(BUCKETED_TABLES, buckets))
        checks_df = checks.staging_checks(
            *[layer[name] for name in STAGING_SOURCES],
            raw_conversation_rows=checks.row_total(raw[staging.CONVERSATIONS.table]),
            raw_event_rows=checks.row_total(raw[staging.EVENTS.table]),
        )
        return _finalize_layer(layer, "data_quality_checks", checks_df)


def build_journey(warehouse: Warehouse) -> DataFrame:
    """Rebuild the journey layer from staging and return its quality checks."""
    staging_layer = warehouse.layer("staging")
    accounts, agents, conversations, events = (
        staging_layer[name] for name in STAGING_SOURCES
    )
    desk = StagedDesk(
        raw={},
        accounts=accounts,
        agent_records=agents,
        cleaned_conversations=conversations,
        cleaned_events=events,
    )
    if buckets := staging_layer.buckets_of("stg_conversation_events"):
        desk.hot_events = desk.hot_snapshots = HotKeys(CONVERSATION_KEY)
    with warehouse.building("journey") as layer:
        agents, timeline, _ = run_together(
            warehouse.spark,
            [
                partial(layer.write, "dim_agents_by_user", desk.agents),
                lambda: layer.write(
                    "conversation_event_timeline", desk.timeline, buckets
                ),
                lambda: desk.hot_snapshots,
            ],
        )
        steps = journey.classify_steps(timeline, agents)
        hot_keys = desk.hot_events, desk.hot_snapshots
        intervals = journey.intervals(steps, conversations, accounts, *hot_keys)
        intervals = layer.write("conversation_journey_intervals", intervals, buckets)
        summary = journey.event_summary(intervals)
        summary = layer.write("conversation_journey_event_summary", summary, buckets)
        journeys = journey.build_journey_summary(
            conversations, accounts, summary, desk.hot_snapshots
        )
        journeys = layer.write("conversation_journey_summary", journeys, buckets)
        checks_df = checks.journey_checks(timeline, intervals, journeys)
        return _finalize_layer(layer, "journey_quality_checks", checks_df)


def build_service_metrics(warehouse: Warehouse) -> DataFrame:
    """Build service-time metrics and rollups from the journey layer and return the checks."""
    journeys = warehouse.layer("journey")["conversation_journey_summary"]
    buckets = warehouse.layer("journey").buckets_of("conversation_journey_summary")
    with warehouse.building("service_metrics") as layer:
        # The metrics only rename and compare columns, so the rollups need not wait for that write.
        metrics = service.service_time_metrics(journeys)
        tables = {name: rollup(metrics) for name, rollup in SERVICE_ROLLUPS.items()}
        tables["service_time_metrics"] = metrics
        checks_df = checks.service_metrics_checks(metrics)
        checks_name = "service_metrics_quality_checks"
        return _finalize_layer(
            layer, checks_name, checks_df, tables, service_time_metrics=buckets
        )


def build_escalation(warehouse: Warehouse) -> DataFrame:
    """Build escalations from the journey and service-metrics layers and return the checks."""
    intervals = warehouse.layer("journey")["conversation_journey_intervals"]
    metrics = warehouse.layer("service_metrics")["service_time_metrics"]
    buckets = warehouse.layer("journey").buckets_of("conversation_journey_intervals")
    with warehouse.building("escalation") as layer:
        first_assignments = escalation.first_human_assignment(intervals)
        get_hot_keys = HotKeys if buckets else partial(HotKeys.detect, metrics)
        first_assignments, hot_keys = run_together(
            warehouse.spark,
            [
                partial(
                    layer.write, "first_human_assignment", first_assignments, buckets
                ),
                partial(get_hot_keys, CONVERSATION_KEY),
            ],
        )
        escalations = escalation.build_escalation_metrics(
            metrics, first_assignments, hot_keys
        )
        escalations = layer.write("human_escalation_metrics", escalations)
        rollups = {
            name: rollup(escalations) for name, rollup in ESCALATION_ROLLUPS.items()
        }
        checks_df = checks.escalation_checks(escalations)
        return _finalize_layer(
            layer, "human_escalation_quality_checks", checks_df, rollups
        )


def publish_report(
    warehouse: Warehouse,
    folder: str | None = None,
    wording: reports.InsightTemplates = reports.DEFAULT_INSIGHT_TEMPLATES,
) -> DataFrame:
    """Write the six report tables, export each as ``NAME.csv``, and return the CSV records."""
    spark, folder = warehouse.spark, folder or join(warehouse.root, REPORT_FOLDER)
    service_layer = warehouse.layer("service_metrics")
    escalation_layer = warehouse.layer("escalation")
    # Each report is a single file, so sort its rollup (one row per account, team or agent)
    # in a single partition.
    levels = service_layer["service_time_by_resolution_level"].coalesce(1)
    accounts = service_layer["service_time_by_account"].coalesce(1)
    teams = escalation_layer["human_escalation_by_team"].coalesce(1)
    agents = escalation_layer["human_escalation_by_agent"].coalesce(1)
    sorted_reports = {
        reports.RESOLUTION_LEVEL.name: reports.RESOLUTION_LEVEL.table(levels),
        reports.ACCOUNT_RANKING.name: reports.ACCOUNT_RANKING.table(accounts),
        reports.HUMAN_WAIT_BY_TEAM.name: reports.HUMAN_WAIT_BY_TEAM.table(teams),
        reports.HUMAN_WAIT_BY_AGENT.name: reports.HUMAN_WAIT_BY_AGENT.table(agents),
        "report_key_insights": reports.build_key_insights(
            levels, accounts, teams, wording
        ),
    }
    kpis = aggregate_measures(
        service_layer["service_time_metrics"], [], reports.KPIS.measures
    )
    with warehouse.building("report") as layer:

        def export_csv(name: str, df: DataFrame) -> None:
            csv_export.write_report(df, join(folder, f"{name}.csv"))

        def publish_kpis(name: str = reports.KPIS.name) -> None:
            export_csv(name, layer.write(name, reports.KPIS.table(kpis)).coalesce(1))

        jobs = [
            partial(job, *item)
            for item in sorted_reports.items()
            for job in (layer.write, export_csv)
        ]
        run_together(spark, [publish_kpis, *jobs])
    return read_exported_reports(warehouse, folder)


def read_exported_reports(warehouse: Warehouse, folder: str | None = None) -> DataFrame:
    """Read the records of the six exported report files as text."""
    spark, folder = warehouse.spark, folder or join(warehouse.root, REPORT_FOLDER)
    paths = {name: join(folder, f"{name}.csv") for name in LAYERS[-1].relations}
    records = {
        name: csv_export.read_report_records(spark, path)
        for name, path in paths.items()
    }
    return union_with_label("report_name", records)


def read_resolution_level_summary(warehouse: Warehouse) -> DataFrame:
    """Read the resolution-level rollup at full precision, sorted by level ascending."""
    levels = warehouse.layer("service_metrics")["service_time_by_resolution_level"]
    return service.sort_by_level(levels)


def account_summary(warehouse: Warehouse) -> DataFrame:
    """Read the account ranking columns from the stored rollup, sorted by account name ascending."""
    accounts = warehouse.layer("service_metrics")["service_time_by_account"]
    return reports.ACCOUNT_SUMMARY.table(accounts)


def read_agent_escalation_summary(warehouse: Warehouse) -> DataFrame:
    """Read the agent rollup, sorted by mean wait descending."""
    agents = warehouse.layer("escalation")["human_escalation_by_agent"]
    return reports.HUMAN_WAIT_BY_AGENT.table(agents)


@dataclass(frozen=True)
class Layer:
    """A derived layer's build function and the relations it produces."""

    name: str
    build: Callable[[Warehouse], DataFrame]
    relations: Sequence[str]


LAYERS = [
    Layer("staging", build_staging, [*STAGING_SOURCES, "data_quality_checks"]),
    Layer(
        "journey",
        build_journey,
        [
            "dim_agents_by_user",
            "conversation_event_timeline",
            "conversation_journey_intervals",
            "conversation_journey_event_summary",
            "conversation_journey_summary",
            "journey_quality_checks",
        ],
    ),
    Layer(
        "service_metrics",
        build_service_metrics,
        ["service_time_metrics", *SERVICE_ROLLUPS, "service_metrics_quality_checks"],
    ),
    Layer(
        "escalation",
        build_escalation,
        [
            "first_human_assignment",
            "human_escalation_metrics",
            *ESCALATION_ROLLUPS,
            "human_escalation_quality_checks",
        ],
    ),
    Layer(
        "report",
        publish_report,
        [
            "report_kpis",
            "report_resolution_level",
            "report_account_ranking",
            "report_human_wait_by_team",
            "report_human_wait_by_agent",
            "report_key_insights",
        ],
    ),
]


def full_refresh(
    warehouse: Warehouse,
    raw_loader: Callable[[Warehouse], None],
    resume_from: str = RAW_LAYER,
) -> None:
    """Run ``raw_loader``, then build the derived layers in order, stopping at the first failure.

    ``resume_from`` is the first layer to build, or :data:`UNFINISHED` to resume from the first
    incomplete layer.
    """
    builders = {RAW_LAYER: raw_loader} | {layer.name: layer.build for layer in LAYERS}
    if resume_from == UNFINISHED:
        pending = dropwhile(warehouse.is_complete, builders)
    elif resume_from in builders:
        pending = dropwhile(lambda name: name != resume_from, builders)
    else:
        raise ValueError(
            f"unknown layer '{resume_from}'; choose one of {', '.join(builders)}"
        )
    for name in pending:
        start_time = time.monotonic()
        try:
            builders[name](warehouse)
        except Exception as exc:
            raise LayerFailedError(name) from exc
        logger.info(
            "built %s in %s in %.1f s",
            name,
            warehouse.root,
            time.monotonic() - start_time,
        )


def count_relation_rows(warehouse: Warehouse) -> DataFrame:
    """Return the row count of every derived relation, read back from storage."""
    stored_layers = {layer.name: warehouse.layer(layer.name) for layer in LAYERS}
    relations = [(layer.name, name) for layer in LAYERS for name in layer.relations]
    # An empty schema skips schema inference and reads only the Parquet footers.
    reader = counting_session(warehouse.spark).read.schema(StructType())

    def read_counts(layer: str, name: str) -> DataFrame:
        # Each separate count adds a stage, so the small relations share one aggregation.
        df = reader.parquet(escape_glob(join(stored_layers[layer].path, name)))
        is_large = name in LARGE_RELATIONS
        return df.groupBy().count() if is_large else df.withColumn("count", F.lit(1))

    counts_df = union_with_label(
        "relation_name", {name: read_counts(layer, name) for layer, name in relations}
    )
    counts = dict(counts_df.groupBy("relation_name").sum("count").collect())
    rows = [(layer, name, counts.get(name) or 0) for layer, name in relations]
    schema = "layer string, relation_name string, row_count bigint"
    return local_table(warehouse.spark, rows, schema)


def _read_raw_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the raw tables, preferring the latest load if a table is stored under two aliases."""
    layer = warehouse.layer(RAW_LAYER)
    names_by_recency = layer.written, layer.table_names()

    def read_table(table: str) -> DataFrame:
        matches = (
            name
            for names in names_by_recency
            for name in get_candidate_names(table)
            if name in names
        )
        return layer[next(matches, table)]

    return {export.table: read_table(export.table) for export in staging.EXPORTS}


def _plan_conversation_buckets(
    warehouse: Warehouse, raw: Mapping[str, DataFrame] | InputFolder
) -> BucketSpec | None:
    """Return a bucket spec scaled to the input size, or None if the data is too skewed."""
    spark = warehouse.spark
    cores = warehouse.spark.sparkContext.defaultParallelism
    size_bytes = sum(
        estimate_size_bytes(raw[STAGING_SOURCES[name].table])
        for name in BUCKETED_TABLES
    )
    num_buckets = min(MAX_BUCKETS, max(size_bytes // BYTES_PER_BUCKET, cores))

    def is_skewed(
        export: staging.ExportSpec, num_partitions: int | None = None
    ) -> bool:
        return HotKeys.detect(
            export.clean(raw[export.table]), CONVERSATION_KEY, num_partitions
        ).found

    skew_checks = [
        partial(is_skewed, staging.CONVERSATIONS),
        partial(is_skewed, staging.EVENTS, max(num_buckets // MAX_BUCKET_SKEW, cores)),
    ]
    if any(run_together(spark, skew_checks)):
        return None
    return BucketSpec(order_keys_by_cardinality(CONVERSATION_KEY), num_buckets)


def _finalize_layer(
    layer: StoredLayer,
    checks_name: str,
    checks_df: DataFrame,
    tables: Mapping[str, DataFrame] | None = None,
    **buckets: BucketSpec | None,
) -> DataFrame:
    """Write a layer's checks and remaining tables, and register the checks as a temp view."""
    stored_checks, *_ = layer.write_all(
        {checks_name: checks_df, **(tables or {})}, **buckets
    )
    stored_checks.createOrReplaceTempView(checks_name)
    return checks.in_order(stored_checks)
