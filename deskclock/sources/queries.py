"""Ingestion and export jobs for a data directory.

The landing jobs read a landing zone stored as the ``landing_files`` and ``landing_records``
tables. If those tables are absent, the directory is assumed to contain the landed files directly.
Each file's source table is then inferred from its file or directory name, unless ``files``
provides a regular expression for the paths to read.

If ``output`` is omitted, a job writes to scratch storage that lasts until the application exits.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskclock.marts.staging import EVENTS, EXPORTS
from deskclock.operators.keys import union_all
from deskclock.schema import SERVICE_TIME_METRICS
from deskclock.sources import archive, csv_export, ingest, loads, typed_json
from deskclock.sources.landing import infer_types
from deskclock.sources.profile import profile_columns, sample_rows
from deskclock.sources.tables import InputFolder
from deskclock.storage.files import join
from deskclock.storage.warehouse import Warehouse

EXPORT_LAYER = "export"


def ingest_raw_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each supported landed file into a raw table named after it and return a load report."""
    load_results = ingest.ingest(
        loads.open_landing(spark, data_dir), Warehouse.at(spark, output)
    )
    return ingest.build_load_report(spark, load_results)


def ingest_typed_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest JSON files, preserving nesting and types, and profile every field path."""
    landing = loads.open_landing(spark, data_dir)
    return typed_json.profile_field_paths(
        typed_json.ingest_json(landing, Warehouse.at(spark, output))
    )


def read_csv_conversations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load conversation exports with varying delimiters and columns into one raw string table."""
    landing = loads.open_landing(
        spark, data_dir, _build_file_filter("conversations", files)
    )
    return loads.load_csv_conversations(landing, Warehouse.at(spark, output))


def read_json_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load JSON Lines and JSON array event exports into one raw string table."""
    landing = loads.open_landing(
        spark, data_dir, _build_file_filter("conversation_events", files)
    )
    return loads.load_json_events(landing, Warehouse.at(spark, output))


def infer_landing_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each landed file from all values, without sampling."""
    landing = loads.open_landing(spark, data_dir)
    return infer_types(landing.catalog, landing.parsed)


def validate_landed_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strict: bool = False,
    files: str | None = None,
) -> DataFrame:
    """Write the landed events that pass staging validation and quarantine the rest."""
    landing = loads.open_landing(
        spark, data_dir, _build_file_filter("conversation_events", files)
    )
    return loads.load_valid_events(landing, Warehouse.at(spark, output), strict)


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and the row, null and distinct counts for each column of the four exports.

    Also registers a five-row sample of each export as a temporary view, e.g. ``sample_accounts``.
    """
    tables = InputFolder(spark, data_dir)
    for export in EXPORTS:
        sample_rows(tables[export.table]).createOrReplaceTempView(
            f"sample_{export.table}"
        )
    return union_all(
        [profile_columns(export.table, tables[export.table]) for export in EXPORTS]
    )


def _build_file_filter(table: str, path_pattern: str | None) -> Column:
    return (
        F.col("file_path").rlike(path_pattern)
        if path_pattern
        else F.col("source_table") == table
    )
