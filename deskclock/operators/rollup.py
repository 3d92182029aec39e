"""Grouped aggregations, with exact percentiles that never collect a group's rows in one task.

Spark's ``median`` holds all values of a group in one task's memory. This module instead builds a
per-second histogram of durations and packs it into buckets of consecutive seconds. Only a group's
buckets are sent to one task, and their number depends on the longest duration, not the row count.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskclock.functions import ColumnOrName
from deskclock.functions.times import MINUTE, minutes_to_seconds

SECONDS_PER_BUCKET = 4096


@dataclass(frozen=True)
class Measure:
    """A metric computed from additive partial aggregates."""

    parts: Sequence[Column]
    finish: Callable[..., Column] = lambda total: total

    @property
    def column(self) -> Column:
        """The measure as a single-stage aggregate expression."""
        return self.finish(*self.parts)


@dataclass(frozen=True)
class Percentile:
    """An exact, linearly interpolated percentile of a column of minutes, ignoring nulls."""

    minutes: str
    percent: int


def row_count() -> Measure:
    """Count rows, including duplicates."""
    return Measure([F.count(F.lit(1))])


def count_where(condition: ColumnOrName) -> Measure:
    """Count rows where the condition is true, treating null as false."""
    return Measure([F.count_if(condition)])


def total_minutes(minutes: ColumnOrName) -> Measure:
    """Sum the non-null durations; the result is null if there are none."""
    return Measure(
        [F.sum(minutes_to_seconds(minutes))], lambda seconds: seconds / MINUTE
    )


def mean_minutes(minutes: ColumnOrName) -> Measure:
    """Average the non-null durations; the result is null if there are none."""
    return Measure(
        [F.sum(minutes_to_seconds(minutes)), F.count(minutes)],
        lambda seconds, count: F.try_divide(seconds, count * MINUTE),
    )


def median_minutes(minutes: str) -> Percentile:
    """Compute the exact median of the non-null durations."""
    return Percentile(minutes, 50)


def rollup(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure | Percentile]
) -> DataFrame:
    """Compute the named measures for each group in a single pass over ``df``.

    All percentiles in one rollup must use the same column.
    """
    pct_cols = {m.minutes for m in measures.values() if isinstance(m, Percentile)}
    if len(pct_cols) > 1:
        raise ValueError(
            f"one rollup takes percentiles of one column, not of {sorted(pct_cols)}"
        )
    if not pct_cols:
        return df.groupBy(*keys).agg(
            *[m.column.alias(name) for name, m in measures.items()]
        )

    partials, final_aggs = _split_aggregation_stages(measures)
    return (
        _build_histogram_buckets(df, keys, pct_cols.pop(), partials)
        .groupBy(*keys)
        .agg(*final_aggs)
    )


def cube(
    df: DataFrame, dimensions: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Compute the measures for every subset of the dimensions.

    ``rolled_up`` is the grouping ID: one bit per omitted dimension, with the last dimension in the
    lowest bit. Rows are pre-aggregated at the finest grain, so only those aggregates are replicated
    for each grouping set.
    """
    partials, final_aggs = _split_aggregation_stages(measures)
    pre_agg = df.groupBy(*dimensions).agg(
        *[agg.alias(name) for name, agg in partials.items()]
    )
    return pre_agg.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *final_aggs
    )


def _split_aggregation_stages(
    measures: Mapping[str, Measure | Percentile],
) -> tuple[dict[str, Column], list[Column]]:
    """Return the partial aggregates by column name, and the final aggregates over those columns."""
    partials, final_aggs = {}, []
    for name, measure in measures.items():
        if isinstance(measure, Percentile):
            final_aggs.append(_percentile_from_buckets(measure.percent).alias(name))
        else:
            named_aggs = {
                f"_{name}_{index}": agg for index, agg in enumerate(measure.parts)
            }
            partials.update(named_aggs)
            final_aggs.append(measure.finish(*map(F.sum, named_aggs)).alias(name))
    return partials, final_aggs


def _build_histogram_buckets(
    df: DataFrame, keys: Sequence[str], minutes: str, partials: Mapping[str, Column]
) -> DataFrame:
    """Return sorted (second, count) pairs and the count of lower values, per group and bucket."""
    per_second = df.groupBy(*keys, minutes_to_seconds(minutes).alias("_second")).agg(
        F.count(minutes).alias("_count"),
        *[agg.alias(name) for name, agg in partials.items()],
    )
    bucket = F.floor(F.col("_second") / SECONDS_PER_BUCKET).alias("_run")
    buckets = per_second.groupBy(*keys, bucket).agg(
        F.sort_array(F.collect_list(F.struct("_second", "_count"))).alias("_pairs"),
        *[F.sum(name).alias(name) for name in ["_count", *partials]],
    )
    window = Window.partitionBy(*keys).orderBy("_run")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count = F.sum("_count")
    return buckets.withColumns(
        {
            "_below": count.over(running_window) - F.col("_count"),
            "_total": count.over(full_window),
        }
    )


def _percentile_from_buckets(percent: int) -> Column:
    """Interpolate a percentile. Ranks are scaled by 100, so only the final division is inexact."""
    scaled_rank = (F.col("_total") - 1) * percent
    remainder = scaled_rank % 100
    lower_rank = ((scaled_rank - remainder) / 100).cast("bigint")
    upper_rank = lower_rank + (remainder > 0).cast("bigint")
    lower = F.sum(_seconds_at_rank(lower_rank) * (100 - remainder))
    upper = F.sum(_seconds_at_rank(upper_rank) * remainder)
    return (lower + upper) / (100 * MINUTE)


def _seconds_at_rank(rank: Column) -> Column:
    """Return the group's value at a zero-based rank, or null if the rank is in another bucket."""
    count_below = F.col("_below")

    def merge(acc: Column, pair: Column) -> Column:
        offset = acc["passed"]
        updated = F.struct(
            (offset + pair["_count"]).alias("passed"), pair["_second"].alias("second")
        )
        return F.when(offset <= rank, updated).otherwise(acc)

    initial = F.struct(count_below.alias("passed"), F.lit(0.0).alias("second"))
    contains_rank = (count_below <= rank) & (rank < count_below + F.col("_count"))
    return F.when(contains_rank, F.aggregate("_pairs", initial, merge)["second"])
