"""Format conversations for fine-tuning, with a loss mask aligned by character offsets.

Each conversation is rendered to a single string and tokenized once. The mask is built by binary
searching the token offsets for the assistant's character spans, which avoids the misalignment with
token IDs that occurs when turns are tokenized separately.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskclock.llm.batches import SLICE_BYTES, ColumnBatch, map_partitions
from deskclock.llm.documents import to_valid_text
from deskclock.llm.offset_codecs import load_codec
from deskclock.operators.ordered import OrderedGroups, running_sum
from deskclock.operators.skew import split_by_group_size

Turn = tuple[str, str]
Span = tuple[int, int]

# Longer conversations are split into multiple records. The limit far exceeds any context window.
MAX_RECORD_CHARS = 1 << 20

# Per-turn overhead counted toward that limit, in addition to the role and text.
TURN_OVERHEAD_CHARS = 32

_TURN_SORT_COLUMNS = ["turn", "role", "text"]
_RECORDS_SCHEMA = """conv_id long, part long, is_whole boolean,
    text string, input_ids array<int>, loss_mask array<boolean>"""


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format: ``begin``, then ``role_mark``, role, ``text_mark``, text, ``end_mark`` per turn.

    Roles and texts are escaped to prevent control token injection: backslashes are doubled, and a
    backslash is inserted after the first character of every marker and ``reserved`` string.
    """

    begin: str = "<s>"
    role_mark: str = "<|role|>"
    text_mark: str = "<|text|>"
    end_mark: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    learned_role: str = "assistant"
    learn_to_stop: bool = True
    """Whether the loss mask includes the ``end_mark`` of each ``learned_role`` turn."""

    def __post_init__(self):
        if any(
            len(token) < 2 or "\\" in token for token in (*self.marks, *self.reserved)
        ):
            raise ValueError("a control string needs two characters, and no backslash")

    @property
    def marks(self) -> tuple[str, ...]:
        return self.begin, self.role_mark, self.text_mark, self.end_mark

    def escape(self, text: str) -> str:
        return self._control_start.sub(r"\g<0>\\", text.replace("\\", "\\\\"))

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[Span]]:
        """Return the rendered conversation and the sorted character spans included in the loss."""
        segments = [self.begin]
        spans = []
        length = len(self.begin)
        for role, text in turns:
            header = self.role_mark + self.escape(role) + self.text_mark
            body = self.escape(text)
            start = length + len(header)
            length = start + len(body) + len(self.end_mark)
            segments += header, body, self.end_mark
            if role == self.learned_role:
                spans.append(
                    (start, length if self.learn_to_stop else start + len(body))
                )
        return "".join(segments), spans

    def parse(self, rendered: str) -> list[Turn]:
        """Parse a rendered conversation back into turns."""
        turns = (
            turn.removesuffix(self.end_mark)
            for turn in rendered.split(self.role_mark)[1:]
        )
        return [tuple(map(self.unescape, turn.split(self.text_mark))) for turn in turns]

    @cached_property
    def _control_start(self) -> re.Pattern:
        controls = (*self.marks, *self.reserved)
        return re.compile(
            "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in controls)
        )


def loss_mask(token_spans: Sequence[Span], loss_spans: Sequence[Span]) -> np.ndarray:
    """Return a mask of the tokens that overlap a loss span. Both inputs must be sorted."""
    token_starts, token_ends = np.array(token_spans, np.int64).reshape(-1, 2).T.copy()
    mask = np.zeros(len(token_spans), bool)
    for start, end in loss_spans:
        if start < end:
            first = token_ends.searchsorted(start, side="right")
            mask[first : token_starts.searchsorted(end, side="left")] = True
    return mask


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    max_record_chars: int = MAX_RECORD_CHARS,
) -> DataFrame:
    """Build training records with columns ``conv_id, part, is_whole, text, input_ids, loss_mask``.

    ``turns`` has columns ``conv_id, turn, role, text``. Rows are ordered by turn (nulls last), with
    ties broken by role and text; duplicates are kept. A null role or text is treated as empty, and
    rows with a null ``conv_id`` form one conversation. :func:`load_codec` loads the vocabulary.

    Each conversation produces one record. Those over ``max_record_chars`` are split into multiple
    records, tokenized in separate tasks and ordered by ``part``. Each record holds the turns that
    start within its character range, so no turn is ever truncated or dropped.
    """
    codec = load_codec(tokenizer_path, template.marks)
    template = replace(template, reserved=(*template.reserved, *codec.special_ids))
    codec_bc = turns.sparkSession.sparkContext.broadcast(codec)

    def encode_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        buffer, buffered_chars = [], 0
        for record_key, record_turns in _group_turns_by_record(slices):
            text, loss_spans = template.render(record_turns)
            ids, token_spans = codec_bc.value.encode(text)
            buffer.append((*record_key, text, ids, loss_mask(token_spans, loss_spans)))
            if (buffered_chars := buffered_chars + len(text)) >= SLICE_BYTES:
                yield _to_columns(buffer)
                buffer, buffered_chars = [], 0
        if buffer:
            yield _to_columns(buffer)

    parts = _assign_parts(turns, max_record_chars).repartition("conv_id", "part")
    sort_keys = "conv_id", "part", *map(F.asc_nulls_last, _TURN_SORT_COLUMNS)
    return map_partitions(
        parts.sortWithinPartitions(*sort_keys), encode_partition, _RECORDS_SCHEMA
    )


def _assign_parts(turns: DataFrame, max_chars: int) -> DataFrame:
    """Assign each turn to the ``part`` it starts in. Only oversized conversations need offsets."""
    conversation = F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias(
        "conversation"
    )
    df = turns.select(
        conversation, "turn", to_valid_text("role"), to_valid_text("text")
    )
    turn_chars = F.length("role") + F.length("text") + TURN_OVERHEAD_CHARS
    sizes = df.groupBy("conversation").agg(F.sum(turn_chars).alias("count"))
    within_limit, oversized = split_by_group_size(
        df, sizes, ["conversation"], max_chars
    )
    parts = within_limit.withColumns({"part": F.lit(0), "is_whole": F.lit(True)})
    if oversized is not None:
        ordered_groups = OrderedGroups.of(
            oversized, ["conversation"], _TURN_SORT_COLUMNS
        )
        part = F.floor((F.col("end") - turn_chars) / max_chars).alias("part")
        with_offsets = ordered_groups.scan(end=running_sum(turn_chars)).rows
        parts = parts.union(with_offsets.select(*df.columns, part, F.lit(False)))
    return parts.select("conversation.conv_id", "part", "is_whole", *_TURN_SORT_COLUMNS)


def _group_turns_by_record(
    slices: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, list[Turn]]]:
    names = "conv_id", "part", "is_whole", "role", "text"
    rows = (
        row
        for batch in slices
        for row in zip(*(batch[name].to_pylist() for name in names))
    )
    for record_key, group in groupby(rows, key=lambda row: row[:3]):
        yield record_key, [row[3:] for row in group]


def _to_columns(records: list[tuple]) -> ColumnBatch:
    names = "conv_id", "part", "is_whole", "text", "input_ids", "loss_mask"
    return dict(zip(names, zip(*records)))
