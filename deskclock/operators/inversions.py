"""Per-row inversion counts between two sort orders.

Row pairs are never materialized. Each order is split into blocks of bounded size. Two rows either
share a block in the first order, share a block in the second, or can be compared by their blocks
alone. Each of the three cases is counted by sorting; the last uses one row per non-empty pair of
blocks.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskclock.operators.keys import join_null_safe
from deskclock.operators.ordered import OrderedGroups, running_sum
from deskclock.storage.scratch import materialize
from deskclock.workers import ship_package

ROWS_PER_BLOCK = 1 << 20


def count_inversions(
    points: DataFrame,
    keys: Sequence[str],
    first_col: str,
    second_col: str,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add each point's weighted inversion counts within its group.

    ``passed`` is the total weight of the points that are lower in ``first_col`` and higher in
    ``second_col``; ``passed_by`` is the reverse. Points must be distinct within their ``keys`` and
    have a ``weight`` of at least 1.
    """
    x, y = F.col("_x"), F.col("_y")
    # Break ties in each order with the other column, so that a tie is never an inversion.
    for rank_col, order_cols in {
        "_x": [first_col, second_col],
        "_y": [second_col, first_col],
    }.items():
        ranked = OrderedGroups.of(points, keys, order_cols).scan(
            **{rank_col: running_sum("weight")}
        )
        points = materialize(ranked.rows)
    block_cols = {
        "_column": F.floor(x / rows_per_block),
        "_row": F.floor(y / rows_per_block),
    }
    with_blocks = points.withColumns(block_cols)
    cells = with_blocks.groupBy(*keys, *block_cols).agg(F.sum("weight").alias("weight"))
    cross_block_counts = _add_inversion_counts(
        cells, keys, "_column", "_row", "_far"
    ).drop("weight")
    with_blocks = _add_inversion_counts(
        with_blocks, [*keys, "_column"], "_x", "_y", "_in_column"
    )
    with_blocks = _add_inversion_counts(
        with_blocks, [*keys, "_row"], "_column", "_y", "_in_row"
    )
    passed = F.col("_in_column") + F.col("_in_row") + F.col("_far")
    return join_null_safe(
        with_blocks, cross_block_counts, [*keys, *block_cols], "inner"
    ).select(
        *points.drop(x, y).columns,
        passed.alias("passed"),
        (passed + y - x).alias("passed_by"),
    )


def _add_inversion_counts(
    df: DataFrame, keys: Sequence[str], x_col: str, y_col: str, output_col: str
) -> DataFrame:
    def append_counts(table: pa.Table) -> pa.Table:
        counts = _count_weighted_inversions(
            *(table[column].to_numpy() for column in (x_col, y_col, "weight"))
        )
        return table.append_column(output_col, pa.array(counts))

    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(
        append_counts, f"{df.schema.toDDL()}, {output_col} long"
    )


def _count_weighted_inversions(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Return, for each point, the total weight of points with lower ``x`` and higher ``y``.

    Each pair is counted at the most significant bit in which its ``x`` ranks differ.
    """
    rank = np.unique(x, return_inverse=True)[1]
    counts = np.zeros(len(x), np.int64)
    for bit in range(int(rank.max()).bit_length()):
        block, is_upper = rank >> bit + 1, rank >> bit & 1
        order = np.lexsort((-is_upper, -y, block))
        lower_weights = (weight * (1 - is_upper))[order]
        prefix_sum = np.cumsum(lower_weights) - lower_weights
        block_start = np.searchsorted(block[order], block[order])
        counts[order] += is_upper[order] * (prefix_sum - prefix_sum[block_start])
    return counts
