"""Helpers for applying Python functions to size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskclock.workers import ship_package

ColumnBatch = Mapping[str, Sequence]

# Text processing uses many times the input size in memory, so tasks work on small slices.
SLICE_BYTES = 1 << 20


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition, in row-aligned slices of about ``slice_bytes`` of text."""
    arrow_schema = _to_arrow_schema(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            chunk for batch in batches for chunk in _slice_batch(batch, slice_bytes)
        )
        for columns in func(slices):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], ColumnBatch], schema: str
) -> DataFrame:
    """Apply a stateless ``func`` to each slice produced by :func:`map_partitions`."""
    return map_partitions(df, lambda slices: map(func, slices), schema)


def map_values(
    df: DataFrame, column: str, func: Callable[[str | bytes], Sequence], schema: str
) -> DataFrame:
    """Replace ``column`` with the columns in ``schema``, by applying ``func`` to each value."""
    passthrough = df.drop(column).schema
    new_columns = StructType.fromDDL(schema).names

    def process_batch(batch: pa.RecordBatch) -> ColumnBatch:
        results = zip(*map(func, batch[column].to_pylist()))
        return {name: batch[name] for name in passthrough.names} | dict(
            zip(new_columns, results)
        )

    return map_slices(df, process_batch, f"{passthrough.toDDL()}, {schema}")


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], ColumnBatch], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must bound the group size."""
    arrow_schema = _to_arrow_schema(df, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), arrow_schema)

    return df.groupBy(key).applyInArrow(process_group, schema)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _to_arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    ship_package(df.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


def _slice_batch(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    sizes = np.ones(batch.num_rows, np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    _, starts = np.unique((np.cumsum(sizes) - sizes) // slice_bytes, return_index=True)
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)
