"""Pack documents into training sequences using first-fit decreasing bin packing.

A document is split only if it is longer than a sequence. Chunks are hash-partitioned into groups
of bounded size and each group is packed independently, so the token ids are shuffled only once.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from deskclock.llm.batches import ColumnBatch, map_groups, map_partitions
from deskclock.llm.documents import to_utf8_bytes, to_valid_text
from deskclock.llm.vocabulary import ID_TYPE, TextEncoder, WordEncoder, load_tokenizer

SEQUENCE_TOKENS = 2048

# Target text size per group. A few hundred sequences are enough to make padding negligible.
GROUP_BYTES = 4 << 20
ENCODE_BATCH_BYTES = 4 << 20

_CHUNKS_SCHEMA = "doc_id long, start long, doc_tokens long, copy long, ids binary"
_SEQUENCES_SCHEMA = """sequence_id long, n_tokens long, input_ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""


class TournamentTree:
    """Track the remaining capacity of bins. Each internal node holds the max of its children."""

    def __init__(self, num_bins: int, capacity: int):
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> int:
        """Allocate ``size`` in the first bin that fits and return its index, in O(log n) time."""
        remaining, node = self._room, 1
        if remaining[node] < size:
            raise ValueError(f"no bin has room for {size}")
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < size)
        remaining[node] -= size
        bin_index = node - self._leaves
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return bin_index


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the item indices in each bin. Items of equal size are placed in input order."""
    tree = TournamentTree(len(sizes), capacity)
    bins = defaultdict(list)
    for index in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        bins[tree.place(sizes[index])].append(index)
    return list(bins.values())


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    *,
    pad_id: int = 0,
    sequence_tokens: int = SEQUENCE_TOKENS,
    drops_white_space: bool = False,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack documents into rows of ``sequence_id, n_tokens, input_ids, pieces``.

    ``eos_id`` is appended to each document, so a null or empty text yields only that token.
    ``input_ids`` holds little-endian uint32 ids, padded to ``sequence_tokens`` unless ``n_tokens``
    is a power of two. Each entry in ``pieces`` records a chunk's ``doc_id``, its ``start`` within
    that document's ``doc_tokens``, its ``length`` and its ``offset`` in the sequence.

    Every row is packed, including duplicates and rows with a null id. Set ``drops_white_space``
    if the tokenizer discards whitespace, so that each distinct word is encoded only once.
    """
    if sequence_tokens < 1:
        raise ValueError("a sequence holds at least one token")
    encoder = (WordEncoder if drops_white_space else TextEncoder)(
        load_tokenizer(tokenizer_path)
    )
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        return _split_into_chunks(
            batches, broadcast_encoder.value, eos_id, sequence_tokens
        )

    texts_df = docs.select(F.col("doc_id").cast("long"), to_valid_text())
    total_bytes = docs.agg(F.sum(F.length(to_utf8_bytes()) + ID_TYPE.itemsize)).first()[
        0
    ]
    num_groups = math.ceil((total_bytes or 1) / group_bytes)
    chunk_hash = F.xxhash64(F.lit(seed), "doc_id", "start", "doc_tokens", "copy", "ids")
    chunks_df = map_partitions(
        texts_df, chunk_partition, _CHUNKS_SCHEMA, ENCODE_BATCH_BYTES
    ).withColumn("lot", chunk_hash)
    pack_fn = partial(_pack_group, sequence_tokens=sequence_tokens, pad_id=pad_id)
    grouped_df = chunks_df.withColumn("group", F.pmod("lot", F.lit(num_groups)))
    return map_groups(grouped_df, "group", pack_fn, _SEQUENCES_SCHEMA)


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    eos_id: int,
    sequence_tokens: int,
) -> Iterator[ColumnBatch]:
    """Tokenize and chunk documents. ``copy`` salts duplicates within a task to avoid group skew."""
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()
    occurrences = Counter()
    for batch in batches:
        chunks = []
        for doc_id, encoded in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            doc_key = doc_id, xxh64_intdigest(encoded)
            occurrences[doc_key] += 1
            token_ids = np.frombuffer(encoded + eos_bytes, ID_TYPE)
            for start in range(0, len(token_ids), sequence_tokens):
                chunk = token_ids[start : start + sequence_tokens].tobytes()
                chunks.append(
                    (doc_id, start, len(token_ids), occurrences[doc_key], chunk)
                )
        yield dict(zip(["doc_id", "start", "doc_tokens", "copy", "ids"], zip(*chunks)))


def _pack_group(group: pa.Table, sequence_tokens: int, pad_id: int) -> ColumnBatch:
    group = group.sort_by("lot")
    chunks = group["ids"].to_pylist()
    lengths = [len(chunk) // ID_TYPE.itemsize for chunk in chunks]
    metadata = group.select(["doc_id", "start", "doc_tokens"]).to_pylist()
    base_id = group["group"][0].as_py() << 32
    pad_bytes = np.array(pad_id, ID_TYPE).tobytes()
    sequences = []
    for bin_index, chunk_indices in enumerate(
        first_fit_decreasing(lengths, sequence_tokens)
    ):
        pieces, n_tokens = [], 0
        for index in chunk_indices:
            pieces.append(
                {**metadata[index], "length": lengths[index], "offset": n_tokens}
            )
            n_tokens += lengths[index]
        padding = (
            b""
            if n_tokens.bit_count() == 1
            else pad_bytes * (sequence_tokens - n_tokens)
        )
        input_ids = b"".join(chunks[index] for index in chunk_indices) + padding
        sequences.append((base_id + bin_index, n_tokens, input_ids, pieces))
    return dict(
        zip(["sequence_id", "n_tokens", "input_ids", "pieces"], zip(*sequences))
    )
