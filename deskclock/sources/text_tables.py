"""Read a CSV or JSON export as a table of string columns.

Most exports are CSV with one record per line, which Spark's native reader splits and parses
fastest. It also handles multiline CSV, with one task per part file, once the quoting has been
validated. JSON, part files with mismatched headers and all other multiline files fall back to
``framing``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskclock.errors import RejectedRecordsError
from deskclock.sources import framing, landing, records
from deskclock.sources.folders import get_extension
from deskclock.storage.files import escape_glob, join
from deskclock.storage.scratch import materialize

# Multiline CSV is not splittable, so Spark's native reader is only used for files up to this size.
MAX_UNSPLIT_BYTES = 1 << 30

_CORRUPT_RECORD_COLUMN = "_misfit"
_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": True}


def read_text_table(spark: SparkSession, folder: str, entry: str) -> DataFrame:
    """Parse a file or subdirectory of ``folder`` once and return the materialized result.

    Raises an error on malformed records; use ``ingest_folder`` to quarantine them instead.
    """
    path = escape_glob(join(folder, entry))
    is_csv = get_extension(entry) == landing.CSV
    if is_csv and (
        delimiter := _detect_single_line_delimiter(
            spark.read.text(path, **_RECURSIVE_READ_OPTIONS)
        )
    ):
        valid_df, malformed_df = _read_csv(spark, path, delimiter)
    elif is_csv and (valid_df := _try_read_multiline_csv(spark, path)) is not None:
        return valid_df
    else:
        files = framing.read_folder(spark, folder, entry, header=True)
        valid_df, malformed_df = landing.parse_text_table(files, files.field_names())
    if malformed_count := malformed_df.count():
        raise RejectedRecordsError(f"{entry} holds {malformed_count} malformed records")
    return valid_df.drop("file_path")


def _detect_single_line_delimiter(lines_df: DataFrame) -> str | None:
    """Return the delimiter if all part files share a header and no line has an unclosed quote."""
    line = F.col("value")
    file_path = F.col("_metadata.file_path")
    first_row = lines_df.select(line, records.detect_delimiter(line)).first()
    if first_row is None:
        return None
    header, delimiter = first_row
    has_open_quote = records.ends_inside_quotes(line, F.lit(delimiter))
    is_simple_csv = F.bool_or(line == header) & ~F.bool_or(has_open_quote)
    file_checks_df = lines_df.groupBy(file_path).agg(is_simple_csv.alias("is_plain"))
    return delimiter if file_checks_df.where("not is_plain").isEmpty() else None


def _try_read_multiline_csv(spark: SparkSession, path: str) -> DataFrame | None:
    """Read multiline CSV with Spark's native reader, or return None if it cannot do so losslessly.

    That reader renames duplicate columns and can merge later records into a malformed one.
    """
    line = F.col("value")
    lines_df = spark.read.text(path, lineSep="\n", **_RECURSIVE_READ_OPTIONS)
    first_row = lines_df.select(line, records.detect_delimiter(line)).first()
    oversized_df = lines_df.where(F.col("_metadata.file_size") > MAX_UNSPLIT_BYTES)
    if first_row is None or not oversized_df.isEmpty():
        return None
    header, delimiter = first_row
    (header_columns,) = (
        spark.range(1)
        .select(records.parse_csv_fields(F.lit(header), F.lit(delimiter)))
        .first()
    )
    if (
        header_columns is None
        or not _find_incompatible_part_files(lines_df, header, delimiter).isEmpty()
    ):
        return None
    valid_df, malformed_df = _read_csv(
        spark, path, delimiter, multiLine=True, lineSep="\n"
    )
    return (
        valid_df
        if valid_df.columns == header_columns and malformed_df.isEmpty()
        else None
    )


def _find_incompatible_part_files(
    lines_df: DataFrame, header: str, delimiter: str
) -> DataFrame:
    """Find part files with a mismatched header, invalid quoting or text that Spark would alter.

    In a well-formed file, a line starts inside a quoted field if an odd number of quotes precedes
    it. Only a few flags per line are shuffled, not the text itself.
    """
    line = F.col("value")
    quote = F.lit('"')
    has_odd_quotes = F.col("is_odd")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, quote))
    has_no_quotes = ~line.contains(quote)
    is_only_spaces = line.startswith(" ") & (F.trim(line) == "")
    flags_df = lines_df.select(
        F.xxhash64("_metadata.file_path").alias("piece"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_order"),
        (line == header).alias("is_header"),
        (line.contains("\r") | line.contains("\0") | is_only_spaces).alias(
            "is_misread"
        ),
        (quote_count % 2 == 1).alias("is_odd"),
        (has_no_quotes | records.is_well_quoted(line, delimiter)).alias("can_start"),
        (
            has_no_quotes | records.is_well_quoted(F.concat(quote, line), delimiter)
        ).alias("can_resume"),
    )
    file_window = Window.partitionBy("piece").orderBy("split_start", "read_order")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    is_valid_line = (
        F.when(
            F.row_number().over(file_window) == 1,
            F.col("is_header") & F.col("can_start"),
        )
        .when(
            F.count_if(has_odd_quotes).over(preceding_window) % 2 == 1,
            F.col("can_resume"),
        )
        .otherwise(F.col("can_start"))
    )
    line_checks_df = flags_df.withColumn("fits", is_valid_line & ~F.col("is_misread"))
    is_valid_file = F.bool_and("fits") & (F.count_if(has_odd_quotes) % 2 == 0)
    return (
        line_checks_df.groupBy("piece")
        .agg(is_valid_file.alias("is_sound"))
        .where("not is_sound")
    )


def _read_csv(
    spark: SparkSession, path: str, delimiter: str, **options: str | bool
) -> tuple[DataFrame, DataFrame]:
    csv_options = {
        "sep": delimiter,
        "header": True,
        "escape": '"',
        **_RECURSIVE_READ_OPTIONS,
        **options,
    }
    schema = spark.read.csv(path, **csv_options).schema.add(
        _CORRUPT_RECORD_COLUMN, "string"
    )
    df = materialize(
        spark.read.csv(
            path,
            schema,
            columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
            **csv_options,
        )
    )
    return df.where(F.isnull(_CORRUPT_RECORD_COLUMN)).drop(
        _CORRUPT_RECORD_COLUMN
    ), df.where(F.isnotnull(_CORRUPT_RECORD_COLUMN))
