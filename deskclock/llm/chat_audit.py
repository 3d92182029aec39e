"""Round-trip audit of formatted conversations: decode token IDs to detect lost or leaked text."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskclock.llm.batches import ColumnBatch, map_partitions, map_slices
from deskclock.llm.chat import ChatTemplate
from deskclock.llm.offset_codecs import load_codec
from deskclock.storage.scratch import materialize

_DECODED_SCHEMA = """conv_id long, part long, is_whole boolean,
    n_turns long, turns string, learned string, formatted_chars long"""
_DIGESTS_SCHEMA = """conv_id long, n_turns long, turns_sha256 string,
    loss_chars long, loss_sha256 string, formatted_chars long"""


def audit_conversations(
    records: DataFrame, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode ``input_ids`` and ``loss_mask``, and return counts and checksums per conversation.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text selected by the loss mask, and
    ``formatted_chars`` is the length of the full rendered text. The tokenizer must be lossless.
    """
    codec = records.sparkSession.sparkContext.broadcast(
        load_codec(tokenizer_path, template.marks)
    )

    def decode_record(ids: pa.ListScalar, mask: pa.ListScalar) -> tuple:
        rendered = codec.value.decode(ids.values.to_numpy().tolist())
        loss_text = codec.value.decode(
            ids.values.filter(mask.values).to_numpy().tolist()
        )
        turns = [f"{role}\n{text}\n" for role, text in template.parse(rendered)]
        return len(turns), "".join(turns), template.unescape(loss_text), len(rendered)

    def decode_batch(batch: pa.RecordBatch) -> ColumnBatch:
        results = zip(*map(decode_record, batch["input_ids"], batch["loss_mask"]))
        key_columns = {name: batch[name] for name in ("conv_id", "part", "is_whole")}
        return key_columns | dict(
            zip(["n_turns", "turns", "learned", "formatted_chars"], results)
        )

    encoded = records.select("conv_id", "part", "is_whole", "input_ids", "loss_mask")
    digest = F.struct(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    # Hash single-record conversations in place. Only multi-part conversations are shuffled.
    is_whole = F.col("is_whole")
    columns = F.when(is_whole, digest).alias("whole"), F.when(
        ~is_whole, F.struct("*")
    ).alias("cut")
    decoded = materialize(
        map_slices(encoded, decode_batch, _DECODED_SCHEMA).select(*columns)
    )
    whole, parts = (
        decoded.where(F.isnotnull(col)).select(f"{col}.*") for col in decoded.columns
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return whole.unionByName(map_partitions(sorted_parts, _hash_parts, _DIGESTS_SCHEMA))


def _hash_parts(slices: Iterable[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Hash each conversation's parts one at a time in a single task, as SHA-256 is sequential."""
    rows = (row for batch in slices for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, key=lambda row: row["conv_id"]):
        turns_hash, loss_hash = sha256(), sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            turns_hash.update(part["turns"].encode())
            loss_hash.update(part["learned"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["learned"])
            formatted_chars += part["formatted_chars"]
        yield {
            "conv_id": [conv_id],
            "n_turns": [n_turns],
            "turns_sha256": [turns_hash.hexdigest()],
            "loss_chars": [loss_chars],
            "loss_sha256": [loss_hash.hexdigest()],
            "formatted_chars": [formatted_chars],
        }
