"""Parsing, type inference and validation for a landing zone of CSV and JSON exports."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskclock.functions import ColumnOrName
from deskclock.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, parse_integer
from deskclock.functions.text import empty_to_null, keyword
from deskclock.functions.times import parse_time
from deskclock.operators.keys import union_all
from deskclock.operators.skew import join_dimension
from deskclock.schema import RAW_EVENTS, STAGED_EVENTS, column_names
from deskclock.sources import records
from deskclock.storage.scratch import materialize

CSV, JSON, PARQUET = "csv", "json", "parquet"
# Maps each supported file extension (case-insensitive) to its format.
FORMATS = {"csv": CSV, "json": JSON, "jsonl": JSON, "ndjson": JSON, "parquet": PARQUET}

# Event fields that staging casts strictly, in the order that cast failures are reported.
STRICT_EVENT_FIELDS = ["id", "account_id", "inbox_id", "conversation_id", "instance"]


def detect_file_format(path: ColumnOrName) -> Column:
    """Return the file format for a path's extension, or null if it is unsupported."""
    formats = F.create_map(*[F.lit(item) for pair in FORMATS.items() for item in pair])
    return F.try_element_at(
        formats, F.lower(F.regexp_extract(path, r"\.([^./]*)\z", 1))
    )


@dataclass(frozen=True)
class Landing:
    """Text files as two DataFrames, so a large file's records are distributed across tasks."""

    files: DataFrame
    """``file_id``, ``file_path`` and optional ``header_line``. Parts of a file share its path."""
    records: DataFrame
    """``record_id``, ``file_id`` and ``body``: one CSV record or JSON value."""
    folder: str | None = None
    """The source folder, if backed by physical files. Parquet files are read directly from it."""

    def where(self, condition: Column) -> "Landing":
        """Filter the files by a condition."""
        return replace(self, files=self.files.where(condition))

    def of_format(self, file_format: str) -> "Landing":
        """Filter the files to one of the :data:`FORMATS`."""
        return self.where(detect_file_format("file_path") == file_format)

    @cached_property
    def catalog(self) -> DataFrame:
        """The supported files with their ``format``, ``delimiter`` and ``header`` names."""
        header_line = F.when(F.col("format") == CSV, F.col("header_line"))
        return (
            self.files.withColumn("format", detect_file_format("file_path"))
            .where(F.isnotnull("format"))
            .withColumn("delimiter", records.detect_delimiter(header_line))
            .withColumn(
                "header", records.parse_csv_fields(header_line, F.col("delimiter"))
            )
            .select("file_id", "file_path", "format", "delimiter", "header")
        )

    @cached_property
    def parsed(self) -> DataFrame:
        """All records of supported files, with a name-to-text ``fields`` map (null if malformed).

        ``nested`` flags the fields that hold a JSON object or array. Empty CSV fields are null.
        """
        body, header = F.col("body"), F.col("header")
        values = F.col("values")
        members = F.col("members")
        is_csv = F.col("format") == CSV
        is_json = F.col("format") == JSON
        csv_fields = records.build_field_map(
            header, F.transform(values, lambda v: F.when(v != "", v))
        )
        keys = F.map_keys(members)
        json_fields = records.build_field_map(
            keys, records.extract_raw_json_values(body, members)
        )
        fields = F.when(F.array_size(values) == F.array_size(header), csv_fields).when(
            members.isNotNull(), json_fields
        )
        return (
            join_dimension(self.records, self.catalog, ["file_id"])
            .where(F.isnotnull("format"))
            .withColumn(
                "values",
                F.when(is_csv, records.parse_csv_fields(body, F.col("delimiter"))),
            )
            .withColumn("envelope", F.when(is_json, records.parse_json_envelope(body)))
            .withColumn("members", records.extract_json_object(F.col("envelope")))
            .withColumn("fields", records.evaluate_once(fields))
            .withColumn("nested", records.flag_nested_json_values(body, members))
            .withColumn("nested", records.build_field_map(keys, F.col("nested")))
            .select("record_id", "file_id", "file_path", "body", "fields", "nested")
        )

    def field_names(self) -> list[str]:
        """Return all CSV column names in header order, followed by any remaining JSON keys."""
        names = self.catalog.select(F.posexplode("header").alias("place", "name"))
        json_files = self.of_format(JSON)
        if not json_files.files.isEmpty():
            keys = json_files.parsed.select(
                F.explode(F.map_keys("fields")).alias("name")
            )
            names = union_all([names, keys])
        positions = names.groupBy("name").agg(F.min("place").alias("place"))
        return [
            row.name
            for row in positions.orderBy(F.asc_nulls_last("place"), "name").collect()
        ]


def parse_text_table(
    landing: Landing, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return well-formed records with ``columns`` as strings, and the :func:`malformed_records`.

    Missing fields are null. Records are parsed once and both outputs read the materialized result.
    """
    fields = F.col("fields")
    field_columns = [fields[name].alias(name) for name in columns]
    malformed = F.when(
        fields.isNull(), F.struct("record_id", "file_path", "body")
    ).alias("_misfit")
    df = materialize(landing.parsed.select("file_path", *field_columns, malformed))
    is_malformed = F.isnotnull("_misfit")
    return df.where(~is_malformed).drop("_misfit"), df.where(is_malformed).select(
        "_misfit.*"
    )


def malformed_records(parsed: DataFrame) -> DataFrame:
    """Return the records that could not be parsed, with their raw text."""
    return parsed.where(F.isnull("fields")).select("record_id", "file_path", "body")


def infer_types(catalog: DataFrame, parsed: DataFrame) -> DataFrame:
    """Infer each column's type per file as the first candidate type that matches all its values.

    Scans all values instead of sampling, because schema drift can show up in a single value.
    """
    fields = parsed.select(
        "file_path", "nested", F.explode("fields").alias("column_name", "value")
    )
    header_names = catalog.select("file_path", F.explode("header").alias("column_name"))
    value = F.col("value")
    # Each value takes the first matching type. The only numeric widening is bigint to double.
    type_checks = {
        "bigint": value.rlike(INTEGER_PATTERN) & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(DECIMAL_PATTERN),
        "timestamp": parse_time(value).isNotNull(),
        "boolean": value.rlike(r"(?i)^ *(?:true|false) *\z"),
        "nested": F.try_element_at("nested", "column_name"),
        "string": F.lit(True),
    }
    types = list(type_checks)
    type_index = F.coalesce(
        *[F.when(check, index) for index, check in enumerate(type_checks.values())]
    )
    min_index = F.min("type_index")
    max_index = F.max("type_index")
    is_compatible = (min_index == max_index) | (max_index == types.index("double"))
    common_type = F.when(is_compatible, F.get(F.lit(types), max_index)).otherwise(
        "string"
    )
    return (
        union_all(
            [
                fields.withColumn("type_index", F.when(value != "", type_index)),
                header_names,
            ]
        )
        .groupBy("file_path", "column_name")
        .agg(
            common_type.alias("inferred_type"),
            F.count("type_index").alias("value_count"),
        )
    )


def validate_events(parsed: DataFrame) -> DataFrame:
    """Add a ``verdict`` to every event record, with typed event columns for accepted records.

    Applies the staging casts per record, whereas staging would fail on the first invalid value.
    """
    text_columns = {name: f"{name}_text" for name in column_names(RAW_EVENTS)}
    text_df = parsed.withColumns(
        {
            alias: empty_to_null(F.col("fields")[name])
            for name, alias in text_columns.items()
        }
    )
    typed_df = text_df.withColumns(
        {
            **{
                name: parse_integer(text_columns[name])
                for name in [*STRICT_EVENT_FIELDS, "user_id"]
            },
            "event_type": keyword(text_columns["event_type"]),
            "created_at_utc": parse_time(text_columns["created_at"]),
            "updated_at_utc": parse_time(text_columns["updated_at"]),
        }
    )
    cast_errors = [
        F.when(F.isnotnull(text_columns[n]) & F.isnull(n), n)
        for n in STRICT_EVENT_FIELDS
    ]
    status = (
        F.when(F.isnull("fields"), "malformed")
        .when(F.isnotnull("bad_column"), "bad_integer")
        .otherwise("accepted")
    )
    checked_df = typed_df.withColumn("bad_column", F.coalesce(*cast_errors)).withColumn(
        "verdict", status
    )
    is_accepted = F.col("verdict") == "accepted"
    event_columns = [
        F.when(is_accepted, F.col(name)).alias(name)
        for name in column_names(STAGED_EVENTS)
    ]
    return checked_df.withColumnRenamed("id", "event_id").select(
        "record_id", "file_path", "body", "verdict", "bad_column", *event_columns
    )
