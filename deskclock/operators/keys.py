"""Window, union, join and deduplication helpers for DataFrames with composite keys."""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def order_keys_by_cardinality(keys: Sequence[str]) -> list[str]:
    """Reverse the key columns to speed up sorting, assuming the last has the highest cardinality.

    Spark resolves most comparisons on the first sort column alone if it has many distinct values.
    """
    return list(reversed(keys))


def window_by_keys(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys``."""
    return Window.partitionBy(*order_keys_by_cardinality(keys))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        [df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()]
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Right and full joins are not supported."""
    return _join_on_conditions(left, right, dict.fromkeys(keys, F.equal_null), how)


def join_copartitioned(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    extra_keys: Sequence[str],
    how: str,
) -> DataFrame:
    """Join on ``keys`` and ``extra_keys``, partitioning by ``keys`` only.

    Inputs already partitioned by ``keys`` need no shuffle. Spark would shuffle on every equi-join
    column, so ``extra_keys`` are compared with range predicates instead. Right and full joins are
    not supported.
    """
    predicates = {
        **dict.fromkeys(
            keys, lambda left_col, right_col: F.col(left_col) == F.col(right_col)
        ),
        **dict.fromkeys(
            extra_keys,
            lambda left_col, right_col: F.col(left_col).between(
                F.col(right_col), F.col(right_col)
            ),
        ),
    }
    return _join_on_conditions(left, right, predicates, how)


def _join_on_conditions(
    left: DataFrame,
    right: DataFrame,
    predicates: Mapping[str, Callable[[str, str], Column]],
    how: str,
) -> DataFrame:
    right_aliases = {column: f"_right_{column}" for column in predicates}
    conditions = [
        predicate(column, right_aliases[column])
        for column, predicate in predicates.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*right_aliases.values())


def deduplicate_by_precedence(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, ordered by the ``precedence`` columns descending, nulls last.

    Spark reduces each key to one row per task before the shuffle, so hot keys do not cause skew.
    """
    window = window_by_keys(keys).orderBy(*map(F.desc_nulls_last, precedence))
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .where("_rank = 1")
        .drop("_rank")
    )
