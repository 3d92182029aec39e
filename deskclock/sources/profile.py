"""Sampling and column profiling for loaded tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

SAMPLE_ROWS = 5


def sample_rows(df: DataFrame) -> DataFrame:
    """Return up to ``SAMPLE_ROWS`` arbitrary rows."""
    return df.limit(SAMPLE_ROWS)


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Return each column's data type and exact row, null and distinct counts.

    The table is scanned once. Grouping by (column, value) distributes a column's values across all
    tasks and lets partial aggregation combine frequent values before the shuffle.
    """
    null_number = F.lit(None).cast("bigint")
    null_text = F.lit(None).cast("string")
    cells = []
    for position, field in enumerate(df.schema, start=1):
        value = df[position - 1]
        is_integer = isinstance(field.dataType, IntegralType)
        cells.append(
            F.struct(
                F.lit(position).alias("column_position"),
                (value.cast("bigint") if is_integer else null_number).alias("number"),
                (null_text if is_integer else value.cast("string")).alias("text"),
            )
        )
    grouped = df.select(F.inline(F.array(*cells))).groupBy(
        "column_position", "number", "text"
    )
    # Add a zero-count row per column so the columns of an empty table still appear in the result.
    placeholders = df.sparkSession.range(1, len(cells) + 1, numPartitions=1).select(
        F.col("id").cast("int"), null_number, null_text, F.lit(0)
    )
    is_null = F.isnull("number") & F.isnull("text")
    counts = (
        grouped.count()
        .union(placeholders)
        .groupBy("column_position")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
        )
    )
    names, types = zip(*df.dtypes)
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.element_at(F.lit(list(names)), F.col("column_position")).alias("column_name"),
        "column_position",
        F.element_at(F.lit(list(types)), F.col("column_position")).alias("data_type"),
        "row_count",
        "null_count",
        "distinct_count",
    )
