"""Near-duplicate detection using SimHash fingerprints and Gray-order indexes.

If fingerprints are split into ``k + 1`` disjoint bit blocks, any two within Hamming distance ``k``
match on at least one block. Each distinct fingerprint is therefore sent to one shard per block, and
each shard is searched with its own :class:`GrayIndex`, so there are no false negatives. Shards emit
a spanning forest instead of all matching pairs.
"""

import math
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from deskclock.llm.batches import (
    ColumnBatch,
    map_groups,
    map_slices,
    map_values,
    get_shuffle_partitions,
)
from deskclock.llm.documents import to_utf8_bytes, document_key, deduplicate_documents
from deskclock.llm.gray_index import GrayIndex
from deskclock.llm.linking import EDGES_SCHEMA, UnionFind, find_connected_components
from deskclock.operators.keys import union_all
from deskclock.operators.skew import join_skewed, split_by_group_size
from deskclock.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

SHINGLE_BATCH_SIZE = 1 << 15
FINGERPRINTS_PER_SHARD = 1 << 13

# Buckets with more distinct fingerprints than this are split on additional bit blocks.
MAX_BUCKET_SIZE = 1 << 18


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash fingerprint of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. The text is
    lowercased (ASCII only) and split on ASCII whitespace. Text with fewer than ``shingle_words``
    words forms a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, SHINGLE_BATCH_SIZE):
        batch_words = words[start : start + SHINGLE_BATCH_SIZE + shingle_size - 1]
        shingles = map(
            b" ".join, zip(*(batch_words[offset:] for offset in range(shingle_size)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, component_size`` for each row of ``docs``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest ID in the connected component, and is null only if all its IDs
    are null. Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows
    are each returned and counted.
    """
    fingerprints, groups = _compute_fingerprints_and_groups(
        docs, shingle_words, max_distance
    )
    return join_skewed(fingerprints, groups, ["fingerprint"], "left").select(
        "key.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.coalesce("keeper", "key")["doc_id"].alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ID in each :func:`find_near_duplicates` component, unchanged."""
    fingerprints, groups = _compute_fingerprints_and_groups(
        docs, shingle_words, max_distance
    )
    return deduplicate_documents(
        docs, join_skewed(fingerprints, groups, ["fingerprint"], "inner")
    )


def find_fingerprint_roots(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Map each distinct non-root ``fingerprint`` to its ``root``, the smallest in its component."""
    if not 0 <= max_distance < max_bucket_size.bit_length():
        raise ValueError(
            "max_distance must lie between 0 and the binary logarithm of max_bucket"
        )
    buckets = _assign_bounded_buckets(fingerprints, max_distance + 1, max_bucket_size)
    num_shards = max(
        get_shuffle_partitions(buckets),
        math.ceil(buckets.count() / FINGERPRINTS_PER_SHARD),
    )
    shard = F.pmod(F.xxhash64("mask", "value"), F.lit(num_shards)).alias("shard")
    build_forest = partial(_build_spanning_forest, max_distance=max_distance)
    edges = map_groups(
        buckets.select(shard, "fingerprint"), "shard", build_forest, EDGES_SCHEMA
    )
    return find_connected_components(edges).toDF("fingerprint", "root")


def _compute_fingerprints_and_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints and a fingerprint-to-component lookup for multi-row components."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    texts = docs.select(document_key(), to_utf8_bytes())
    fingerprints = materialize(
        map_values(
            texts,
            "text",
            lambda text: [simhash(text, shingle_words)],
            "fingerprint long",
        )
    )
    nulls_last = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    grouped = fingerprints.groupBy("fingerprint")
    fingerprint_stats = materialize(
        grouped.agg(F.min(nulls_last).alias("first"), F.count("*").alias("rows"))
    )
    roots = find_fingerprint_roots(
        fingerprint_stats.select("fingerprint"), max_distance
    )
    with_roots = fingerprint_stats.join(roots, "fingerprint", "left")
    components = (
        with_roots.groupBy(F.coalesce("root", "fingerprint").alias("root"))
        .agg(
            F.min("first")["key"].alias("keeper"), F.sum("rows").alias("component_size")
        )
        .where("component_size > 1")
    )
    components = materialize(components)
    non_roots = join_skewed(roots, components, ["root"], "inner").drop("root")
    return fingerprints, non_roots.unionByName(
        components.withColumnRenamed("root", "fingerprint")
    )


def _assign_bounded_buckets(
    fingerprints: DataFrame, blocks: int, max_bucket_size: int
) -> DataFrame:
    """Assign fingerprints to (``mask``, ``value``) buckets so every near-duplicate pair shares one.

    Near duplicates in an oversized bucket also match on one block of the unmasked bits, so the
    bucket is split on those blocks. The loop terminates because a bucket with ``n`` unmasked bits
    holds at most ``2 ** n`` fingerprints.
    """
    bounded = []
    oversized = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    while oversized is not None:
        refine = partial(_refine_masks, blocks=blocks)
        refined = materialize(
            map_slices(oversized, refine, "fingerprint long, mask long")
        )
        refined = refined.withColumn(
            "value", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        bucket_sizes = refined.groupBy("mask", "value").count()
        within_limit, oversized = split_by_group_size(
            refined, bucket_sizes, ["mask", "value"], max_bucket_size
        )
        bounded.append(within_limit)
    return union_all(bounded)


def _refine_masks(part: pa.RecordBatch, blocks: int) -> ColumnBatch:
    masks, mask_indices = np.unique(part["mask"].to_numpy(), return_inverse=True)
    bits = np.int64(1) << np.arange(64)
    refined_masks = [
        [mask | block.sum() for block in np.array_split(bits[bits & mask == 0], blocks)]
        for mask in masks
    ]
    fingerprints = np.repeat(part["fingerprint"].to_numpy(), blocks)
    return {
        "fingerprint": fingerprints,
        "mask": np.array(refined_masks)[mask_indices].ravel(),
    }


def _build_spanning_forest(shard: pa.Table, max_distance: int) -> ColumnBatch:
    forest = UnionFind(np.unique(shard["fingerprint"].to_numpy()))
    index = GrayIndex(forest.nodes.view(np.uint64))
    node_indices = np.searchsorted(forest.nodes, index.codes.view(np.int64))
    for pair in index.close_pairs(max_distance):
        forest.link(node_indices[np.stack(pair)])
    return forest.stars()
