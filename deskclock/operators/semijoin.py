"""Semi joins that filter a large table by key without shuffling the whole table."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskclock.operators.keys import join_null_safe
from deskclock.operators.skew import can_broadcast

# Key-only tables compress far better than others, so they get this fraction of the broadcast limit.
BROADCAST_LIMIT_FRACTION = 1 / 32
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys. The false positive
# rate is about 1% with ten million keys and rises gradually beyond that.
BLOOM_FILTER_WORDS = 1 << 21
BITS_PER_KEY = 3


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match ``keys_df`` on all its columns, using null-safe equality.

    A small key set is broadcast. A large one is turned into a Bloom filter, so only matching rows
    and a few false positives are shuffled for the exact join, where AQE splits any hot key.
    """
    distinct_keys = keys_df.distinct()
    if can_broadcast(keys_df, BROADCAST_LIMIT_FRACTION):
        return join_null_safe(
            df, F.broadcast(distinct_keys), keys_df.columns, "left_semi"
        )
    return join_null_safe(
        filter_by_bloom(df, keys_df), distinct_keys, keys_df.columns, "left_semi"
    )


def filter_by_bloom(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows that :func:`semi_join` would, plus any Bloom filter false positives."""
    key_hash = F.xxhash64(
        *[F.col(name).cast(df.schema[name].dataType) for name in keys_df.columns]
    )

    def bit_mask(hash_index: int) -> Column:
        bit_index = F.pmod(F.shiftright(key_hash, 64 - 6 * hash_index), 64).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)

    word_index = F.pmod(key_hash, BLOOM_FILTER_WORDS)
    mask = reduce(
        lambda a, b: a.bitwiseOR(b), map(bit_mask, range(1, BITS_PER_KEY + 1))
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    has_all_bits = F.col("_bits").bitwiseAND(mask) == mask
    return df.join(
        F.broadcast(bloom_df),
        (word_index == F.col("_word")) & has_all_bits,
        "left_semi",
    )
