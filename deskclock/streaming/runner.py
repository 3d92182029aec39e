"""Exactly-once micro-batch ingestion from a file stream into a table store."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from deskclock.marts.staging import EVENTS
from deskclock.schema import EVENT_KEY, STAGED_EVENTS
from deskclock.storage.files import escape_glob, join
from deskclock.storage.scratch import batch_scratch
from deskclock.storage.store import (
    Table,
    TableStore,
    partition_by_date,
    partition_by_id_range,
)

# Process a backlog in micro-batches of this size, so a failure loses at most one batch of work.
DEFAULT_BATCH_LIMIT = {"maxBytesPerTrigger": str(256 << 30)}
# By default the file source skips files that are a week older than the newest, such as a backfill.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}

# Duplicate events share a date, so deduplication only reads the micro-batch's date partitions.
EVENTS_BY_DATE = Table(
    "staged_events", STAGED_EVENTS, partition_by_date("created_at_utc")
)
# For jobs that look up the full history of a conversation.
EVENTS_BY_CONVERSATION = Table(
    "staged_events", STAGED_EVENTS, partition_by_id_range("conversation_id")
)


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream with the given schema."""
    parent_dir, _, name = escape_glob(path.rstrip("/")).rpartition("/")
    options = dict(options or {})
    batch_limit = {} if "maxFilesPerTrigger" in options else DEFAULT_BATCH_LIMIT
    reader = spark.readStream.schema(schema).options(
        **NO_FILE_AGE_LIMIT | batch_limit | options
    )
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(join(parent_dir, f"{{{name}}}"))


def append_new_events(
    store: TableStore, event_log: Table, raw_events: DataFrame
) -> DataFrame:
    """Clean and deduplicate events, then append and return those not yet in ``event_log``."""
    cleaned = EVENTS.clean(raw_events)
    existing = store.lookup(event_log, cleaned, EVENT_KEY)
    return store.append(event_log, cleaned.distinct().subtract(existing))


@dataclass(frozen=True)
class StreamJob:
    """A source stream, its target store, and the function that applies each micro-batch."""

    arrivals: DataFrame
    store: TableStore
    apply: Callable[[TableStore, DataFrame], object]

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query with a trigger such as ``processingTime="1 minute"``."""
        return (
            self.arrivals.writeStream.foreachBatch(self._apply_once)
            .outputMode("update")
            .option("checkpointLocation", join(self.store.root, "stream-offsets"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> TableStore:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()
        return self.store

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch idempotently, as Spark replays any batch it did not see complete."""
        if batch_id <= self.store.progress.get("last_micro_batch", -1):
            # Consume the batch anyway so that upstream stateful operators update their state.
            batch.write.format("noop").mode("append").save()
            return
        with batch_scratch(self.store.spark), self.store.transaction():
            self.apply(self.store, batch)
            self.store.progress["last_micro_batch"] = batch_id
