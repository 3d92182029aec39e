"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskclock.operators.keys import (
    order_keys_by_cardinality,
    join_null_safe,
    join_copartitioned,
)
from deskclock.storage.scratch import materialize

# A key with fewer rows than this is never split, regardless of table size.
MIN_SPLIT_ROWS_SETTING = "spark.deskclock.skew.minPieceRows"
DEFAULT_MIN_SPLIT_ROWS = 5_000

# A table is broadcast if Spark's size estimate does not exceed this threshold.
MAX_BROADCAST_BYTES_SETTING = "spark.deskclock.broadcast.maxBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 << 20

# The target split size is at least 1 / MAX_SPLITS of the rows. This bounds the number of hot keys
# and splits, and therefore every broadcast table derived from them, regardless of data volume.
MAX_SPLITS = 1 << 16
SPLITS_PER_PARTITION = 4
SAMPLED_ROWS_PER_SPLIT = 50
SAMPLE_SEED = 17


@dataclass(frozen=True)
class HotKeys:
    """The values of ``keys`` whose row count, estimated by sampling, exceeds the target split size.

    Sampling affects only how work is distributed, never the results.
    """

    keys: Sequence[str]
    table: DataFrame | None = None
    """One row per hot key, with its split count in ``_pieces``; None if there are no hot keys."""
    pieces: int = 0
    """Total number of splits across all hot keys."""

    @classmethod
    def detect(
        cls, df: DataFrame, keys: Sequence[str], num_splits: int | None = None
    ) -> "HotKeys":
        """Detect hot keys by sampling the key columns of ``df``, which should be cheap to scan.

        The target split size is the row count divided by ``num_splits``, which defaults to a few
        per shuffle partition.
        """
        spark = df.sparkSession
        min_split_rows = int(
            spark.conf.get(MIN_SPLIT_ROWS_SETTING, str(DEFAULT_MIN_SPLIT_ROWS))
        )
        fraction = min(1.0, SAMPLED_ROWS_PER_SPLIT / min_split_rows)
        sample = df.select(*keys).sample(fraction, SAMPLE_SEED)
        sizes = sample.groupBy(*keys).agg((F.count("*") / fraction).alias("_rows"))
        total_rows, max_key_rows = sizes.agg(F.sum("_rows"), F.max("_rows")).collect()[
            0
        ]
        split_rows = max(
            min_split_rows, (total_rows or 0) / (num_splits or _get_split_budget(spark))
        )
        if (max_key_rows or 0) <= split_rows:
            return cls(keys)
        split_count = F.ceil(F.col("_rows") / split_rows).alias("_pieces")
        hot_keys_df = materialize(sizes.select(*keys, split_count).where("_pieces > 1"))
        return cls(
            keys, hot_keys_df, hot_keys_df.agg(F.sum("_pieces")).collect()[0][0] or 1
        )

    @property
    def found(self) -> bool:
        return self.table is not None

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into non-skewed and hot-key rows (None if no hot keys) without a shuffle."""
        if not self.found:
            return df, None
        hot = F.broadcast(self.table)
        return tuple(
            join_null_safe(df, hot, self.keys, how)
            for how in ("left_anti", "left_semi")
        )

    def join(
        self, facts: DataFrame, other: DataFrame, on: Sequence[str], how: str
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join. The ``on`` columns must include ``keys``.

        Fact rows with a hot key are salted, and the matching rows of ``other`` are replicated once
        per salt value.
        """
        extra_keys = [column for column in on if column not in self.keys]
        return join_copartitioned(*self._salted(facts, other), extra_keys, how).drop(
            "_salt"
        )

    def left_join_many(
        self, facts: DataFrame, other: DataFrame, other_hot: "HotKeys"
    ) -> DataFrame:
        """Left-join on ``keys`` to a table with many rows per key and hot keys ``other_hot``.

        Fact rows with one of those keys are replicated to every split of that key. The key is known
        to match in at least one split, so unmatched replicas are dropped.
        """
        if not other_hot.found:
            return self.join(facts, other, self.keys, "left")
        other = other_hot._spread(other, "_piece").withColumn("_matched", F.lit(True))
        facts, other, keys = self._salted(other_hot._repeat(facts, "_piece"), other)
        joined = facts.join(other, [*keys, "_piece"], "left")
        return joined.where("_matched or _piece = 0").drop(
            "_salt", "_piece", "_matched"
        )

    def _salted(
        self, facts: DataFrame, other: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return both join sides and the join keys, adding ``_salt`` if there are hot keys."""
        keys = order_keys_by_cardinality(self.keys)
        if not self.found:
            return facts, other, keys
        return (
            self._spread(facts, "_salt"),
            self._repeat(other, "_salt"),
            [*keys, "_salt"],
        )

    def _spread(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Add a salt column: a 1-based split number for hot-key rows and 0 for all other rows.

        The salt is derived from a row hash, so it is deterministic across task retries. Exact
        duplicates get the same salt, and AQE splits the resulting partition.
        """
        salt = F.zeroifnull(F.pmod(_row_hash(df), "_pieces") + 1)
        with_splits = join_null_safe(df, F.broadcast(self.table), self.keys, "left")
        return with_splits.withColumn(salt_col, salt).drop("_pieces")

    def _repeat(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once per salt value that :meth:`_spread` can assign to its key."""
        max_salt = F.zeroifnull("_pieces")
        salts = F.explode(F.sequence(F.least(max_salt, F.lit(1)), max_salt))
        with_splits = df.join(F.broadcast(self.table), list(self.keys), "left")
        return with_splits.withColumn(salt_col, salts).drop("_pieces")


def join_skewed(
    facts: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Run :meth:`HotKeys.join` with hot keys detected in ``facts`` or a cheaper proxy, ``like``."""
    return HotKeys.detect(facts if like is None else like, on).join(
        facts, other, on, how
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Left-join a dimension table, using a broadcast join if it fits or a salted join otherwise."""
    if can_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(on), "left")
    return join_skewed(facts, dimension, on, "left", like)


def split_by_group_size(
    df: DataFrame, sizes: DataFrame, keys: Sequence[str], max_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups whose ``count`` in ``sizes`` is at most ``max_size``, and the rest.

    The second DataFrame includes the ``count`` column, and is None if no group is oversized.
    """
    oversized = materialize(sizes.where(F.col("count") > max_size))
    if oversized.isEmpty():
        return df, None
    joined = join_dimension(df, oversized, keys)
    return joined.where(F.isnull("count")).select(*df.columns), joined.where(
        F.isnotnull("count")
    )


def can_broadcast(df: DataFrame, share: float = 1) -> bool:
    """Return whether the estimated size is at most ``share`` times the broadcast threshold."""
    conf = df.sparkSession.conf
    max_bytes = int(
        conf.get(MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES))
    )
    return estimate_size_bytes(df) <= max_bytes * share


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes without reading the data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns. Spark cannot hash maps or variants, so columns with any are cast to string."""
    columns = [
        (
            F.col(name).cast("string")
            if "map<" in dtype or "variant" in dtype
            else F.col(name)
        )
        for name, dtype in df.dtypes
    ]
    return F.xxhash64(*columns)


def _get_split_budget(spark: SparkSession) -> int:
    partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    partitions = int(partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(partitions, spark.sparkContext.defaultParallelism)
    return min(MAX_SPLITS, SPLITS_PER_PARTITION * num_tasks)
