"""Retention for stored tables: purge expired conversations and preserve their aggregate totals.

All tables are partitioned by the month in which the conversation was closed. A purge therefore
drops whole partitions, rewrites only the cutoff month, and never reads later partitions.
"""

import json
import posixpath
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskclock.errors import UnsafeOutputError
from deskclock.operators.keys import union_all
from deskclock.plans.desk import Desk
from deskclock.schema import ACCOUNT_KEY, CONVERSATION_KEY, RESOLVED
from deskclock.session import local_table, run_together
from deskclock.storage.files import FileSystem, escape_glob, join
from deskclock.storage.scratch import materialize

CONVERSATIONS = "stg_conversations"
EVENTS = "stg_conversation_events"
METRICS = "service_time_metrics"
ESCALATIONS = "human_escalation_metrics"
TOTALS = "purged_totals"

RETAINED_COUNT_COLUMNS = {
    CONVERSATIONS: "kept_conversation_rows",
    EVENTS: "kept_event_rows",
    METRICS: "kept_metric_rows",
    ESCALATIONS: "kept_escalation_rows",
}
PURGED_MINUTES_COLUMNS = {
    "purged_queue_minutes": "queue_minutes",
    "purged_ai_service_minutes": "ai_service_minutes",
    "purged_human_service_minutes": "human_service_minutes",
}

# Sentinel partition for open conversations and the totals. Sorts after every real YYYYMM month.
NOT_CLOSED_MONTH = 999_999


def get_closing_times(timeline: DataFrame) -> DataFrame:
    """Return ``closed_at_utc`` per conversation whose last timestamped event is a resolution."""
    events = timeline.dropna(subset=["conversation_id", "event_at_utc"])
    last = F.max_by(F.struct("event_type", "event_at_utc"), "event_sequence").alias(
        "last"
    )
    closed = (
        events.groupBy(*CONVERSATION_KEY)
        .agg(last)
        .where(F.col("last.event_type") == RESOLVED)
    )
    return closed.select(
        *CONVERSATION_KEY, F.col("last.event_at_utc").alias("closed_at_utc")
    )


def with_closing_times(desk: Desk) -> dict[str, DataFrame]:
    """Return the tables under retention, joined to each conversation's ``closed_at_utc``."""
    closing_times = materialize(get_closing_times(desk.timeline))
    facts = desk.with_stored_facts()
    tables = {
        CONVERSATIONS: (desk.conversations, desk.hot_snapshots),
        EVENTS: (desk.events, desk.hot_events),
        METRICS: (facts.metrics, desk.hot_snapshots),
        ESCALATIONS: (facts.escalations, desk.hot_snapshots),
    }
    return {
        name: hot_keys.join(df, closing_times, CONVERSATION_KEY, "left")
        for name, (df, hot_keys) in tables.items()
    }


def compute_account_totals(
    events: DataFrame, metrics: DataFrame, *previous_totals: DataFrame
) -> DataFrame:
    """Sum conversations, metric rows and minutes per account, including any previous totals."""
    keys = events.select(*CONVERSATION_KEY).distinct()
    minutes = [
        F.col(source).alias(name) for name, source in PURGED_MINUTES_COLUMNS.items()
    ]
    dfs = [
        keys.select(*ACCOUNT_KEY, F.lit(1).alias("purged_conversations")),
        metrics.select(*ACCOUNT_KEY, F.lit(1).alias("purged_metric_rows"), *minutes),
    ]
    return _sum_by_account([*dfs, *previous_totals])


class RetainedTables:
    """Parquet tables at ``root/STEP/TABLE/closed_month=YYYYMM``, tracked by a versioned manifest.

    Each step writes new partitions, then commits the next manifest with a single rename. Row
    deletions and totals are therefore updated atomically, and an interrupted step is safe to retry.

    Only directories written by this instance are ever deleted. Those from earlier runs are no
    longer read after a purge, and :meth:`leftovers` lists them for the storage owner to clean up.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self._files = FileSystem(spark, self.root)
        self._lists = join(self.root, "_lists")
        manifests = [
            name for name in self._files.names(self._lists) if name.endswith(".json")
        ]
        self._version = len(manifests)
        latest = (
            self._files.read_text(join(self._lists, manifests[-1]))
            if manifests
            else "{}"
        )
        self._tables: dict[str, dict] = json.loads(latest)

    @property
    def is_stored(self) -> bool:
        """Whether :meth:`store` has completed for this root."""
        return bool(self._tables)

    def store(self, tables: Mapping[str, DataFrame]) -> None:
        """Write the tables from :func:`with_closing_times` in full, with empty purge totals."""
        empty_totals = compute_account_totals(
            tables[EVENTS].limit(0), tables[METRICS].limit(0)
        )
        self._publish({**tables, TOTALS: empty_totals}, untouched={})

    def read(self, table: str) -> DataFrame:
        """Read the current version of a table."""
        return self._read(table, self._tables[table]["folders"]).drop("closed_at_utc")

    def purge(self, cutoff: datetime) -> None:
        """Purge and total the conversations closed strictly before ``cutoff`` (UTC if naive)."""
        if cutoff.tzinfo:
            cutoff = cutoff.astimezone(UTC).replace(tzinfo=None)
        expired = F.col("closed_at_utc") < F.lit(cutoff.isoformat()).cast(
            "timestamp_ntz"
        )
        month = cutoff.year * 100 + cutoff.month
        affected, rewritten, untouched = {}, {}, {}
        for table in RETAINED_COUNT_COLUMNS:
            months = {
                path: int(path.rpartition("=")[2])
                for path in self._tables[table]["folders"]
            }
            affected[table] = self._read(
                table, [p for p in months if months[p] <= month]
            )
            rewritten[table] = self._read(
                table, [p for p in months if months[p] == month]
            )
            untouched[table] = [path for path in months if months[path] > month]
        totals = compute_account_totals(
            affected[EVENTS].where(expired),
            affected[METRICS].where(expired),
            self.read(TOTALS),
        )
        retained = {table: df.where(~expired) for table, df in rewritten.items()}
        self._publish({**retained, TOTALS: totals}, untouched)

    def summary(self) -> DataFrame:
        """Return each table's retained row count and the cumulative purge totals per account."""
        retained_counts = [
            self.read(table).select(*ACCOUNT_KEY, F.lit(1).alias(count_column))
            for table, count_column in RETAINED_COUNT_COLUMNS.items()
        ]
        return _sum_by_account([*retained_counts, self.read(TOTALS)])

    def leftovers(self) -> list[str]:
        """List orphaned directories under the root, which may still contain expired rows."""
        current = {path for table in self._tables.values() for path in table["folders"]}
        orphaned = []
        for step in (
            name for name in self._files.names(self.root) if name.startswith("step-")
        ):
            written = {
                path for table in self._tables for path in self._folders(step, table)
            }
            orphaned += sorted(written - current) if written & current else [step]
        return orphaned

    def _publish(
        self, tables: Mapping[str, DataFrame], untouched: Mapping[str, list[str]]
    ) -> None:
        step = posixpath.basename(self._files.make_folder(self.root, "step"))
        writes = [
            partial(_write, df, join(self.root, step, name))
            for name, df in tables.items()
        ]
        run_together(self.spark, writes)
        manifest = {
            table: {
                "schema": df.schema.jsonValue(),
                "folders": [*untouched.get(table, []), *self._folders(step, table)],
            }
            for table, df in tables.items()
        }
        tmp_path = join(self._lists, step)
        self._files.write_text(tmp_path, json.dumps(manifest))
        if not self._files.rename_if_absent(
            tmp_path, join(self._lists, f"{self._version:08}.json")
        ):
            raise UnsafeOutputError(
                f"another run has changed the tables in {self.root}"
            )
        self._tables, self._version = manifest, self._version + 1
        for path in self.leftovers():
            self._files.remove_if_own(join(self.root, path))

    def _folders(self, step: str, table: str) -> list[str]:
        names = self._files.names(join(self.root, step, table))
        return [
            join(step, table, name)
            for name in names
            if name.startswith("closed_month=")
        ]

    def _read(self, table: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[table]["schema"])
        if not folders:
            return local_table(self.spark, [], schema.toDDL())
        paths = (escape_glob(join(self.root, folder)) for folder in folders)
        return self.spark.read.schema(schema).parquet(*paths)


def _write(rows: DataFrame, path: str) -> None:
    month = F.lit(NOT_CLOSED_MONTH)
    if "closed_at_utc" in rows.columns:
        month = F.coalesce(
            F.year("closed_at_utc") * 100 + F.month("closed_at_utc"), month
        )
    rows.withColumn("closed_month", month).write.partitionBy("closed_month").parquet(
        path
    )


def _sum_by_account(dfs: list[DataFrame]) -> DataFrame:
    combined = union_all(dfs)
    sums = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in combined.drop(*ACCOUNT_KEY).columns
    ]
    return combined.groupBy(*ACCOUNT_KEY).agg(*sums)
