"""An unmodified Parquet archive of the raw event log, partitioned by event date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskclock.functions.times import parse_time
from deskclock.schema import CONVERSATION_KEY, RAW_EVENTS
from deskclock.storage.files import escape_glob


def write_archive(raw_events: DataFrame, folder: str) -> None:
    """Overwrite the date partitions present in ``raw_events``, leaving all others untouched.

    Rows without a parseable timestamp go to the null partition. The rebalance hint keeps the file
    count per date low while still splitting a skewed date across many tasks.
    """
    dated_events = raw_events.withColumn(
        "event_date", parse_time("created_at").cast("date")
    )
    writer = dated_events.hint("rebalance", "event_date").write.partitionBy(
        "event_date"
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(folder, mode="overwrite")


def read_archive(
    spark: SparkSession, folder: str, schema: str = RAW_EVENTS
) -> DataFrame:
    """Read the archive. Filtering on ``event_date`` enables partition pruning."""
    return spark.read.schema(f"{schema}, event_date date").parquet(escape_glob(folder))


def summarise_archive(archived_events: DataFrame) -> DataFrame:
    """Return the row count, conversation count and event time range for each date."""
    per_conversation = (
        archived_events.withColumn("at", parse_time("created_at"))
        .groupBy("event_date", *CONVERSATION_KEY)
        .agg(
            F.count("*").alias("rows"),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
        )
    )
    return per_conversation.groupBy("event_date").agg(
        F.sum("rows").alias("row_count"),
        F.count("conversation_id").alias("conversations"),
        F.min("first").alias("first_event_at_utc"),
        F.max("last").alias("last_event_at_utc"),
    )
