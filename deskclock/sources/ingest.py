"""Load every supported file in a landing zone as a typed raw table."""

import itertools
import logging
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskclock.functions.times import parse_time
from deskclock.session import local_table, run_together
from deskclock.sources import framing
from deskclock.sources.landing import PARQUET, Landing, infer_types, malformed_records
from deskclock.sources.profile import sample_rows
from deskclock.storage.files import escape_glob, join
from deskclock.storage.scratch import scratch_path
from deskclock.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

RAW_LAYER = "raw"
QUARANTINE_LAYER = "quarantine"

LOAD_REPORT_SCHEMA = """
    file_path string, table_name string, row_count bigint, malformed_count bigint,
    column_names array<string>
"""


@dataclass(frozen=True)
class LoadedTable:
    """The result of loading one file."""

    file_path: str
    table_name: str
    row_count: int
    malformed_count: int
    column_names: list[str]
    rows: DataFrame

    def sample(self) -> DataFrame:
        """Return a few arbitrary rows of the table."""
        return sample_rows(self.rows)


@dataclass(frozen=True)
class _FileInfo:
    path: str
    format: str
    types: dict[str, str]
    row_count: int
    malformed_count: int


class RecordsByFile:
    """Parsed records, written once and partitioned by file so reads can use partition pruning."""

    def __init__(self, parsed: DataFrame):
        spark = parsed.sparkSession
        malformed_body = F.when(F.isnull("fields"), F.col("body"))
        df = parsed.withColumns(
            {"body": malformed_body, "file_key": F.xxhash64("file_path")}
        )
        path = scratch_path(spark, "parsed-records")
        df.write.partitionBy("file_key").parquet(path)
        self.all = spark.read.schema(df.schema).parquet(escape_glob(path))

    def __getitem__(self, file_path: str) -> DataFrame:
        partition_filter = F.col("file_key") == F.xxhash64(F.lit(file_path))
        return self.all.where(partition_filter & (F.col("file_path") == file_path))


def ingest_folder(
    spark: SparkSession, folder: str, output: str, header: bool | None = None
) -> list[LoadedTable]:
    """Load the CSV, JSON and Parquet files in ``folder`` into the raw layer under ``output``.

    A missing or empty folder loads nothing and is not an error. ``header`` specifies whether CSV
    files have a header row; by default this is detected per file.
    """
    return ingest(
        framing.read_folder(spark, folder, header=header), Warehouse(spark, output)
    )


def ingest(landing: Landing, warehouse: Warehouse) -> list[LoadedTable]:
    """Write one raw table per file, and all malformed records to ``quarantine/malformed_records``.

    Records are parsed once and partitioned by file, so each table's job reads only its partition.
    The driver collects just one row per file and column, which it needs to build the table schemas.
    """
    if landing.folder is not None:
        warehouse.require_outside(RAW_LAYER, landing.folder)
    spark = warehouse.spark
    by_file = RecordsByFile(landing.parsed)
    parsed = by_file.all
    with warehouse.building(QUARANTINE_LAYER) as quarantine:
        files, _ = run_together(
            spark,
            [
                partial(_describe_files, landing.catalog, parsed),
                partial(
                    quarantine.write, "malformed_records", malformed_records(parsed)
                ),
            ],
        )
    with warehouse.building(RAW_LAYER) as raw:

        def load_file(file: _FileInfo, table: str) -> LoadedTable:
            if file.format == PARQUET and landing.folder is not None:
                source_df = spark.read.parquet(
                    escape_glob(join(landing.folder, file.path))
                )
                df = raw.write(table, source_df)
                names, count = df.columns, df.count()
            else:
                df = raw.write(
                    table, _cast_to_inferred_types(by_file[file.path], file.types)
                )
                names, count = file.types, file.row_count
            logger.info("%s -> %s: %d rows of %s", file.path, table, count, df.dtypes)
            return LoadedTable(
                file.path, table, count, file.malformed_count, sorted(names), df
            )

        tables = table_names(file.path for file in files)
        return run_together(
            spark, [partial(load_file, *pair) for pair in zip(files, tables)]
        )


def _describe_files(catalog: DataFrame, parsed: DataFrame) -> list[_FileInfo]:
    """Return file metadata sorted by path (code-point order), with columns in header order."""
    files_df = catalog.groupBy("file_path", "format").agg(F.min_by("header", "file_id"))
    counts_df = parsed.groupBy("file_path").agg(
        F.count("fields"), F.count_if(F.isnull("fields"))
    )
    file_rows, count_rows, columns = run_together(
        catalog.sparkSession,
        [files_df.collect, counts_df.collect, infer_types(catalog, parsed).collect],
    )
    counts = {path: (valid, malformed) for path, valid, malformed in count_rows}
    types = {path: dict.fromkeys(header or []) for path, _, header in file_rows}
    for column in sorted(columns):
        types[column.file_path][column.column_name] = column.inferred_type
    return [
        _FileInfo(path, file_format, types[path], *counts.get(path, (0, 0)))
        for path, file_format, _ in sorted(file_rows)
    ]


def build_load_report(spark: SparkSession, tables: Iterable[LoadedTable]) -> DataFrame:
    """Build a report with one row per loaded file."""
    rows = [
        (t.file_path, t.table_name, t.row_count, t.malformed_count, t.column_names)
        for t in tables
    ]
    return local_table(spark, rows, LOAD_REPORT_SCHEMA)


def table_names(paths: Iterable[str]) -> list[str]:
    """Derive a unique SQL identifier for each file from its name without the last extension."""

    def to_identifier(path: str) -> str:
        stem = path.rpartition("/")[2].rpartition(".")[0]
        sanitized = "_".join(re.findall("[a-z0-9_]+", stem.lower())).strip("_")
        return re.sub("^(?=[0-9])", "t_", sanitized or "dataset")

    return _deduplicate_names(map(to_identifier, paths))


def _deduplicate_names(names: Iterable[str]) -> list[str]:
    """Resolve case-insensitive name collisions with the first unused suffix (_2, _3, etc.)."""
    seen: dict[str, str] = {}
    for name in names:
        candidates = itertools.chain(
            [name], (f"{name}_{n}" for n in itertools.count(2))
        )
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in seen
        )
        seen[unique_name.lower()] = unique_name
    return list(seen.values())


def _cast_to_inferred_types(parsed: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the fields of well-formed records to their inferred types, using variant for nested ones.

    Parquet requires at least one column, so a file without any falls back to ``record_id``.
    """

    def cast_field(name: str, inferred_type: str) -> Column:
        text = F.col("fields")[name]
        if inferred_type == "timestamp":
            return parse_time(text)
        if inferred_type == "nested":
            # A variant cannot hold duplicate keys, so such values fall back to their raw text.
            return F.coalesce(F.try_parse_json(text), text.cast("variant"))
        return text.try_cast(inferred_type)

    aliases = _deduplicate_names(name or "unnamed" for name in types)
    columns = [
        cast_field(*column).alias(alias)
        for column, alias in zip(types.items(), aliases)
    ]
    return parsed.where(F.isnotnull("fields")).select(*columns or ["record_id"])
