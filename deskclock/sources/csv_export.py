"""CSV export for external tools: UTF-8, comma-delimited, doubled quotes, nulls as empty fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from deskclock.functions.numbers import format_decimal
from deskclock.storage.files import FileSystem, escape_glob, join
from deskclock.storage.scratch import scratch_path

# Spark's defaults would escape with backslashes, trim values and truncate times to milliseconds.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Report files are opened in spreadsheets, so they use RFC 4180 (CRLF) line endings.
REPORT_LINE_END = "\r\n"
_REPORT_RECORD_PATTERN = r'((?:"[^"]*+"|[^"\r\n]++)*+)\r\n'


def write_table(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with a CSV export of a table of any size, one file per task."""
    df.write.options(**CSV_OPTIONS, emptyValue="").csv(folder, mode="overwrite")


def read_table(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a :func:`write_table` export, failing if a value or header does not match the schema."""
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False
    )
    return reader.csv(escape_glob(folder), mode="FAILFAST")


def write_report(df: DataFrame, path: str) -> None:
    """Write a report, already sorted in one partition, to a single file at ``path``.

    A report with no rows produces an empty file.
    """
    spark = df.sparkSession
    header = F.concat_ws(",", *[_quote_if_needed(F.lit(name)) for name in df.columns])
    record = F.concat_ws(",", *map(_format_report_field, df.schema))
    lines = F.when(F.col("place") == 0, F.array(header, "record")).otherwise(
        F.array("record")
    )
    indexed_df = df.select(
        record.alias("record"), F.monotonically_increasing_id().alias("place")
    )
    temp_dir = scratch_path(spark, "report")
    indexed_df.select(F.explode(lines)).write.text(
        temp_dir, compression="none", lineSep=REPORT_LINE_END
    )
    part_files = [
        name
        for name in FileSystem(spark, temp_dir).names(temp_dir)
        if name.startswith("part-")
    ]
    if len(part_files) != 1:
        raise ValueError(f"a report must come in one partition, not {len(part_files)}")
    FileSystem(spark, path).copy_in(join(temp_dir, part_files[0]), path)


def read_report_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of a report file as text, numbered from 0 (the header)."""
    records = F.regexp_extract_all("value", F.lit(_REPORT_RECORD_PATTERN))
    content_df = spark.read.text(escape_glob(path), wholetext=True)
    numbered_df = content_df.select(F.posexplode(records).alias("line_no", "line"))
    return numbered_df.withColumn("line_no", F.col("line_no").cast("bigint"))


def _quote_if_needed(text: Column) -> Column:
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def _format_report_field(field: StructField) -> Column:
    if isinstance(field.dataType, DoubleType):
        text = format_decimal(field.name)
    else:
        text = _quote_if_needed(F.col(field.name).cast("string"))
    return F.coalesce(text, F.lit(""))
