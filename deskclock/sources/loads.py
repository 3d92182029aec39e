"""Load exports with differing schemas into one table, quarantining invalid records."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, StructField, StructType

from deskclock.errors import MissingInputError, RejectedRecordsError
from deskclock.functions.numbers import parse_integer
from deskclock.functions.text import empty_to_null
from deskclock.marts import staging
from deskclock.operators.keys import union_all
from deskclock.schema import (
    RAW_ACCOUNTS,
    RAW_AGENTS,
    RAW_CONVERSATIONS,
    RAW_EVENTS,
    STAGED_EVENTS,
    column_names,
)
from deskclock.session import run_together
from deskclock.sources import framing
from deskclock.sources.ingest import QUARANTINE_LAYER, RAW_LAYER
from deskclock.sources.landing import (
    CSV,
    JSON,
    PARQUET,
    Landing,
    parse_text_table,
    validate_events,
)
from deskclock.sources.tables import InputFolder, get_candidate_names
from deskclock.storage.files import escape_glob, join
from deskclock.storage.scratch import materialize
from deskclock.storage.warehouse import Warehouse

VALIDATED_LAYER = "validated"

_RAW_SCHEMAS = {
    staging.ACCOUNTS.table: RAW_ACCOUNTS,
    staging.AGENTS.table: RAW_AGENTS,
    staging.CONVERSATIONS.table: RAW_CONVERSATIONS,
    staging.EVENTS.table: RAW_EVENTS,
}
# A table-backed landing zone holds only text. These dimensions are stored next to it, already typed.
_DIMENSION_TABLES = [staging.ACCOUNTS.table, staging.AGENTS.table]


def open_landing(
    spark: SparkSession, data_dir: str, where: Column | None = None
) -> Landing:
    """Open the folder's landing tables, falling back to its files. ``where`` filters the files."""
    tables = InputFolder(spark, data_dir)
    if "landing_files" not in tables:
        return framing.read_folder(spark, data_dir, where=where)
    landing = Landing(tables["landing_files"], tables["landing_records"])
    return landing if where is None else landing.where(where)


def load_csv_conversations(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Load CSV files as raw conversations; bad records go to ``quarantine/malformed_conversations``."""
    return _load_text(
        landing.of_format(CSV), RAW_CONVERSATIONS, warehouse, "conversations"
    )


def load_json_events(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Load JSON files as raw events; bad records go to ``quarantine/malformed_events``."""
    return _load_text(landing.of_format(JSON), RAW_EVENTS, warehouse, "events")


def load_valid_events(
    landing: Landing, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Write typed events to ``validated/events`` and return every record's validation result.

    Rejected records go to ``quarantine/rejected_events`` with their raw text and rejection reason.
    In strict mode, any rejection fails the load after writing only the quarantine table.
    """
    checked_df = materialize(validate_events(landing.parsed))
    is_accepted = F.col("verdict") == "accepted"
    with warehouse.building(QUARANTINE_LAYER) as quarantine:
        columns = ["record_id", "file_path", "body", "verdict", "bad_column"]
        rejected_df = quarantine.write(
            "rejected_events", checked_df.where(~is_accepted).select(*columns)
        )
    if strict and (count := rejected_df.count()):
        raise RejectedRecordsError(
            f"{count} event records were rejected; see {quarantine.path}"
        )
    with warehouse.building(VALIDATED_LAYER) as validated:
        validated.write(
            "events", checked_df.where(is_accepted).select(*column_names(STAGED_EVENTS))
        )
    return checked_df.drop("body")


def load_exports(warehouse: Warehouse, data_dir: str, strict: bool = False) -> None:
    """Union the landed files of each of the four exports by column name and write the raw layer.

    Records that would fail staging go to ``quarantine/rejected_records`` with their raw text and
    rejection reason. In strict mode, any rejection fails the load after writing only that table.
    """
    spark = warehouse.spark
    warehouse.require_outside(RAW_LAYER, data_dir)
    landing = open_landing(spark, data_dir, F.isnotnull("source_table"))
    load_export = partial(_load_export_files, landing, InputFolder(spark, data_dir))
    tables, rejected_dfs = zip(
        *run_together(spark, [partial(load_export, e) for e in staging.EXPORTS])
    )
    with warehouse.building(QUARANTINE_LAYER) as quarantine:
        rejected_df = quarantine.write("rejected_records", union_all(rejected_dfs))
    if strict and (count := rejected_df.count()):
        raise RejectedRecordsError(
            f"{count} records were rejected; see {quarantine.path}"
        )
    with warehouse.building(RAW_LAYER) as raw:
        raw.write_all({export.table: df for export, df in zip(staging.EXPORTS, tables)})


def _load_export_files(
    landing: Landing, beside: InputFolder, export: staging.ExportSpec
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted rows and the rejected records from all of an export's files."""
    schema = StructType.fromDDL(_RAW_SCHEMAS[export.table])
    source = landing.where(
        F.col("source_table").isin(get_candidate_names(export.table))
    )
    if landing.folder is None:
        typed_dfs = (
            [beside[export.table]]
            if export.table in _DIMENSION_TABLES and export.table in beside
            else []
        )
    else:
        paths = source.of_format(PARQUET).files.select("file_path").distinct().collect()
        typed_dfs = [
            beside.spark.read.parquet(escape_glob(join(source.folder, *path)))
            for path in paths
        ]
    if not typed_dfs and source.catalog.isEmpty():
        raise MissingInputError(
            f"no file in {beside.path} holds table '{export.table}'"
        )
    checked_df = materialize(_validate_records(source.parsed, export, schema))
    accepted_df = checked_df.where(F.isnull("reason")).select(*schema.names)
    rejected_df = checked_df.dropna(subset="reason").select(
        "record_id", "file_path", "body", "reason"
    )
    return (
        union_all(
            [accepted_df, *(_conform_to_schema(df, export, schema) for df in typed_dfs)]
        ),
        rejected_df,
    )


def _validate_records(
    parsed: DataFrame, export: staging.ExportSpec, schema: StructType
) -> DataFrame:
    """Cast each record's fields to the schema, populating ``reason`` and ``body`` if rejected."""

    def get_text(name: str) -> Column:
        return empty_to_null(F.col("fields")[name])

    def cast_field(field: StructField) -> Column:
        if isinstance(field.dataType, BooleanType):
            normalized = F.lower(F.trim(get_text(field.name)))
            return F.when(normalized.isin("true", "false"), normalized == "true")
        if isinstance(field.dataType, IntegralType):
            return parse_integer(get_text(field.name)).try_cast(field.dataType)
        return get_text(field.name)

    cast_errors = [
        F.when(get_text(name).isNotNull() & F.isnull(name), f"unreadable {name}")
        for name in export.strict_columns
    ]
    reason = F.coalesce(F.when(F.isnull("fields"), "malformed"), *cast_errors)
    df = parsed.select("*", *[cast_field(field).alias(field.name) for field in schema])
    rejected_body = F.when(F.isnotnull("reason"), F.col("body"))
    return (
        df.withColumn("reason", reason)
        .withColumn("body", rejected_body)
        .drop("fields", "nested")
    )


def _conform_to_schema(
    df: DataFrame, export: staging.ExportSpec, schema: StructType
) -> DataFrame:
    """Cast a typed file's columns to the target schema using the staging conversion rules."""
    source_fields = {field.name.lower(): field for field in df.schema}
    converters = dict(export.columns.values())

    def cast_column(target: StructField, source: StructField) -> Column:
        types_match = source.dataType == target.dataType
        value = F.col(source.name) if types_match else converters[target.name](source)
        return value.cast(target.dataType).alias(target.name)

    return df.select(
        [
            cast_column(f, source_fields[f.name])
            for f in schema
            if f.name in source_fields
        ]
    )


def _load_text(
    landing: Landing, schema: str, warehouse: Warehouse, entity: str
) -> DataFrame:
    valid_df, malformed_df = parse_text_table(landing, column_names(schema))
    with warehouse.building(QUARANTINE_LAYER) as quarantine:
        quarantine.write(f"malformed_{entity}", malformed_df)
    return valid_df
