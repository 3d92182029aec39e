"""Skew-tolerant window functions over ordered groups of any size.

A standard window sends a whole group to one task, so it is used only for non-skewed groups. Rows
with hot keys are split off and range-partitioned into consecutive slices. The window runs on each
slice independently, and one summary row per slice carries state across slice boundaries. The
overhead is proportional to the number of hot-key rows, and zero when there are none.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from deskclock.functions import ColumnOrName
from deskclock.operators.keys import join_null_safe, window_by_keys
from deskclock.operators.skew import HotKeys
from deskclock.storage.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]

# Columns added to materialized hot-key rows: the slice ID and an ID that increases in sort order.
_SLICE, _PLACE = "_slice", "_place"


@dataclass(frozen=True)
class Scan:
    """A window function and the expressions needed to evaluate it across slices."""

    over: Callable[[WindowSpec], Column]
    """Evaluates the function over a window that covers the whole group."""
    summary: Column
    """Aggregate expression that summarises one slice."""
    carry: Callable[[str, WindowSpec], Column]
    """Computes a slice's carry-in value from the summaries of the group's other slices."""
    resume: Callable[[WindowSpec, Column], Column]
    """Evaluates the function over a single-slice window, given that slice's carry-in value."""


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _additive_scan(over: Callable[[WindowSpec], Column], total: Column) -> Scan:
    return Scan(
        over=over,
        summary=total,
        carry=lambda summary, window: F.sum(summary).over(_preceding_rows(window)),
        resume=lambda window, carry: over(window) + F.coalesce(carry, F.lit(0)),
    )


def position() -> Scan:
    """Return a scan for the 1-based row number within each group."""
    return _additive_scan(
        lambda window: F.row_number().over(window).cast("bigint"), F.count(F.lit(1))
    )


def running_sum(value: ColumnOrName) -> Scan:
    """Return a scan for the cumulative sum of a non-null value, including the current row."""
    total = F.sum(value)
    return _additive_scan(
        lambda window: total.over(window.rowsBetween(Window.unboundedPreceding, 0)),
        total,
    )


def _offset_scan(
    value: ColumnOrName, offset_fn: Callable, boundary_agg: Callable
) -> Scan:
    def resume(window: WindowSpec, carry: Column) -> Column:
        has_neighbour = offset_fn(F.lit(True)).over(window)
        return F.when(has_neighbour, offset_fn(value).over(window)).otherwise(carry)

    return Scan(
        over=lambda window: offset_fn(value).over(window),
        summary=boundary_agg(value, _PLACE),
        carry=lambda summary, window: offset_fn(summary).over(window),
        resume=resume,
    )


def lead_value(value: ColumnOrName) -> Scan:
    """Return a scan for the next row's value, which is null for the last row of a group."""
    return _offset_scan(value, F.lead, F.min_by)


def lag_value(value: ColumnOrName) -> Scan:
    """Return a scan for the previous row's value, which is null for the first row of a group."""
    return _offset_scan(value, F.lag, F.max_by)


def last_non_null_before(value: ColumnOrName) -> Scan:
    """Return a scan for the last non-null value before the current row."""
    last = F.last(value, ignorenulls=True)
    return Scan(
        over=lambda window: last.over(_preceding_rows(window)),
        summary=F.max_by(value, F.when(F.isnotnull(value), F.col(_PLACE))),
        carry=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        resume=lambda window, carry: F.coalesce(
            last.over(_preceding_rows(window)), carry
        ),
    )


def max_before(value: ColumnOrName) -> Scan:
    """Return a scan for the maximum value before the current row."""
    max_value = F.max(value)
    return Scan(
        over=lambda window: max_value.over(_preceding_rows(window)),
        summary=max_value,
        carry=lambda summary, window: F.max(summary).over(_preceding_rows(window)),
        resume=lambda window, carry: F.greatest(
            max_value.over(_preceding_rows(window)), carry
        ),
    )


def min_after(value: ColumnOrName, position_col: str) -> Scan:
    """Return a scan for the minimum value after the current row.

    ``position_col`` must hold the result of :func:`position`. The scan runs in descending order
    because Spark recomputes an unbounded following frame for every row.
    """
    min_value = F.min(value)

    def following_rows(window: WindowSpec, order_col: str) -> WindowSpec:
        return _preceding_rows(window.orderBy(F.desc(order_col)))

    return Scan(
        over=lambda window: min_value.over(following_rows(window, position_col)),
        summary=min_value,
        carry=lambda summary, window: F.min(summary).over(
            following_rows(window, _SLICE)
        ),
        resume=lambda window, carry: F.least(
            min_value.over(following_rows(window, position_col)), carry
        ),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, ascending with nulls last.

    Null is a valid grouping key. The order of tied rows is non-deterministic. All operations on
    the non-skewed (``ordinary``) groups share one shuffle and one sort.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None = None
    slices: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot_keys: HotKeys | None = None,
    ) -> "OrderedGroups":
        """Group ``df``, sampling it to detect hot keys unless ``hot_keys`` is provided."""
        hot_keys = hot_keys or HotKeys.detect(df, keys)
        return cls(keys, order, *hot_keys.split(df), slices=hot_keys.pieces)

    @property
    def rows(self) -> DataFrame:
        """The rows of all groups as a single DataFrame."""
        return self.per_group(lambda df: df)

    def per_group(self, func: Transform) -> DataFrame:
        """Apply a function that handles each group independently, such as an aggregation by key."""
        if self.hot is None:
            return func(self.ordinary)
        return func(self.ordinary).unionByName(func(self.hot.drop(_SLICE, _PLACE)))

    def transform(self, func: Transform) -> "OrderedGroups":
        """Apply a function that adds columns or filters rows. It must keep the existing columns."""
        return self._with(func(self.ordinary), func)

    def where(self, condition: ColumnOrName) -> "OrderedGroups":
        """Filter rows by a condition; later scans see only the remaining rows."""
        return self.transform(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> "OrderedGroups":
        """Add columns computed from the current row only."""
        return self.transform(lambda df: df.withColumns(columns))

    def distinct(self) -> "OrderedGroups":
        """Deduplicate rows. Call before any scan; ``keys`` and ``order`` must cover all columns.

        Duplicates are adjacent in a non-skewed group. In a hot group, partial aggregation merges
        them before any shuffle.
        """
        is_first = F.rank().over(self._window) == F.row_number().over(self._window)
        flagged = self.ordinary.withColumn("_is_first", is_first)
        return self._with(
            flagged.where("_is_first").drop("_is_first"), lambda df: df.distinct()
        )

    def with_group_size(self, name: str) -> "OrderedGroups":
        """Add a column with the row count of each row's group."""
        size = F.count("*")

        def join_group_sizes(hot_df: DataFrame) -> DataFrame:
            hot_df = materialize(hot_df)
            sizes = hot_df.groupBy(*self.keys).agg(size.alias(name))
            return join_null_safe(hot_df, F.broadcast(sizes), self.keys, "inner")

        with_size = self.ordinary.withColumn(name, size.over(window_by_keys(self.keys)))
        return self._with(with_size, join_group_sizes)

    def scan(self, **scans: Scan) -> "OrderedGroups":
        """Add one column per window function."""
        window = self._window
        scanned = self.ordinary.withColumns(
            {name: s.over(window) for name, s in scans.items()}
        )
        return self._with(
            scanned, lambda df: self._scan_slices(self._stored_slices(df), scans)
        )

    @property
    def _window(self) -> WindowSpec:
        return window_by_keys(self.keys).orderBy(*map(F.asc_nulls_last, self.order))

    def _with(
        self, ordinary_df: DataFrame, hot_transform: Transform
    ) -> "OrderedGroups":
        hot_df = None if self.hot is None else hot_transform(self.hot)
        return replace(self, ordinary=ordinary_df, hot=hot_df)

    def _stored_slices(self, hot_df: DataFrame) -> DataFrame:
        """Materialize the rows with their slice IDs so that task retries see the same slices."""
        if _SLICE not in hot_df.columns:
            sort_cols = [
                F.asc_nulls_last(column) for column in [*self.keys, *self.order]
            ]
            hot_df = (
                hot_df.repartitionByRange(self.slices, *sort_cols)
                .sortWithinPartitions(*sort_cols)
                .withColumn(_SLICE, F.spark_partition_id())
                .withColumn(_PLACE, F.monotonically_increasing_id())
            )
        return materialize(hot_df)

    def _scan_slices(self, hot_df: DataFrame, scans: Mapping[str, Scan]) -> DataFrame:
        """Evaluate the scans on each slice, using carry-in values from the other slices.

        The broadcast carry table has one row per slice and hot key, and both counts are bounded.
        """
        slice_key = [*self.keys, _SLICE]
        carry_scans = {f"_carry_{name}": scan for name, scan in scans.items()}
        group_window = window_by_keys(self.keys).orderBy(_SLICE)
        slice_window = window_by_keys(slice_key).orderBy(_PLACE)
        carries = (
            hot_df.groupBy(*slice_key)
            .agg(*[scan.summary.alias(name) for name, scan in carry_scans.items()])
            .withColumns(
                {
                    name: scan.carry(name, group_window)
                    for name, scan in carry_scans.items()
                }
            )
        )
        results = {
            name: s.resume(slice_window, F.col(f"_carry_{name}"))
            for name, s in scans.items()
        }
        with_carries = join_null_safe(hot_df, F.broadcast(carries), slice_key, "inner")
        return with_carries.withColumns(results).drop(*carry_scans)


def sort_key(order: Sequence[str]) -> Column:
    """Build a struct that sorts by the given columns, ascending with nulls last."""
    fields = []
    for column in order:
        fields += [F.isnull(column).alias(f"{column}_is_null"), column]
    return F.struct(*fields)
