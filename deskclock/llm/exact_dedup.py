"""Exact deduplication with counting quotient filters.

Each partition counts its fingerprints in one filter per shard of the fingerprint space, and the
filters are then merged by shard. Only documents whose fingerprint occurs more than once are
compared byte for byte. All other texts are guaranteed to be unique.

Texts are duplicates if they are identical after ASCII lowercasing.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskclock.llm.batches import (
    ColumnBatch,
    map_groups,
    map_partitions,
    map_values,
    get_shuffle_partitions,
)
from deskclock.llm.documents import to_utf8_bytes, document_key, deduplicate_documents
from deskclock.llm.quotient_filter import CountingQuotientFilter
from deskclock.operators.skew import join_dimension, join_skewed
from deskclock.storage.scratch import materialize

FINGERPRINT_BITS = 56

# Approximate number of fingerprints a task holds in memory while building or merging filters.
FINGERPRINT_BATCH_SIZE = 1 << 21


def find_exact_duplicates(
    docs: DataFrame, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each row of ``docs``.

    The largest ID in each duplicate group is kept, with null IDs ranked lowest. Null and empty
    texts are equal. Identical rows are each reported and counted, and get the same decision.
    Lowering ``fingerprint_bits`` yields more candidates to compare but never changes the result.
    """
    digests, groups = _compute_digests_and_groups(docs, fingerprint_bits)
    canonical_key = F.coalesce("keeper", "key")
    return join_skewed(digests, groups, ["digest"], "left").select(
        "key.doc_id",
        canonical_key["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (canonical_key == F.col("key")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Return one unchanged copy of each row that :func:`find_exact_duplicates` marks as kept."""
    digests, groups = _compute_digests_and_groups(docs, fingerprint_bits)
    return deduplicate_documents(
        docs, join_skewed(digests, groups, ["digest"], "inner")
    )


def find_duplicate_fingerprints(df: DataFrame, bits: int) -> DataFrame:
    """Return each ``fingerprint`` (at most 63 ``bits``) seen more than once, with its ``count``.

    Fingerprints are pre-aggregated within each partition, so hot keys cannot skew a shard.
    """
    num_shards = max(get_shuffle_partitions(df), df.count() // FINGERPRINT_BATCH_SIZE)
    filter_bits = max(1, bits - num_shards.bit_length())

    def build_filters(slices: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for fingerprints in _buffer_fingerprints(slices):
            shard_ids, low_bits = np.divmod(np.sort(fingerprints), 1 << filter_bits)
            unique_shards, starts = np.unique(shard_ids, return_index=True)
            chunks = np.split(low_bits.astype(np.uint64), starts[1:])
            filters = [
                CountingQuotientFilter.of(chunk, filter_bits).to_bytes()
                for chunk in chunks
            ]
            yield {"shard": unique_shards, "filter": filters}

    def merge_filters(shard: pa.Table) -> ColumnBatch:
        filters = map(CountingQuotientFilter.from_bytes, shard["filter"].to_pylist())
        low_bits, counts = CountingQuotientFilter.merged(filters).entries()
        fingerprints = (
            low_bits.astype(np.int64) | shard["shard"][0].as_py() << filter_bits
        )
        return {"fingerprint": fingerprints[counts > 1], "count": counts[counts > 1]}

    filters = map_partitions(
        df.select("fingerprint"), build_filters, "shard long, filter binary"
    )
    return map_groups(filters, "shard", merge_filters, "fingerprint long, count long")


def _compute_digests_and_groups(
    docs: DataFrame, bits: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's digest, and the groups of two or more equal texts keyed by digest."""
    if not 1 <= bits <= 63:
        raise ValueError("a fingerprint has 1 to 63 bits")
    texts = docs.select(document_key(), to_utf8_bytes())
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    fingerprint = F.shiftrightunsigned(F.xxhash64("digest"), 64 - bits)
    digests = materialize(_lowercase_texts(texts).select("key", digest))
    fingerprints = digests.select("key", fingerprint.alias("fingerprint"))

    duplicate_fingerprints = find_duplicate_fingerprints(fingerprints, bits)
    matches = join_skewed(
        fingerprints, duplicate_fingerprints, ["fingerprint"], "inner"
    )
    lookup = materialize(matches.select("key", "count").distinct())
    candidates = join_dimension(texts, lookup, ["key"], like=digests).where(
        F.isnotnull("count")
    )

    # Grouping by text compares the actual bytes and combines duplicates before the shuffle.
    by_text = _lowercase_texts(candidates.select("key", "text")).groupBy(digest, "text")
    groups = by_text.agg(F.max("key").alias("keeper"), F.count("*").alias("group_size"))
    return digests, materialize(groups.where("group_size > 1").drop("text"))


def _lowercase_texts(texts: DataFrame) -> DataFrame:
    return map_values(texts, "text", lambda text: [text.lower()], "text binary")


def _buffer_fingerprints(slices: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for batch in slices:
        buffer.append(batch["fingerprint"].to_numpy())
        size += batch.num_rows
        if size >= FINGERPRINT_BATCH_SIZE:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.concatenate(buffer)
