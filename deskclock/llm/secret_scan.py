"""Secret detection using three regex patterns and a conditional random field (CRF) tagger.

The patterns match well-known credential formats. The tagger covers cases they cannot express, such
as bearer tokens, passwords in connection strings, and unlabelled keys.
"""

import re
from collections.abc import Iterable, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deskclock.llm.batches import ColumnBatch, map_slices
from deskclock.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf
from deskclock.llm.documents import to_valid_text
from deskclock.llm.secret_examples import Example, generate_labelled_examples
from deskclock.llm.secret_features import FEATURE_COUNT, Tokens

# Patterns for credential assignments (case-insensitive), cloud access key IDs and long hex strings.
ASSIGNMENT_PATTERN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
)
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY_PATTERN = re.compile(rb"AKIA[A-Z0-9]{16,}")
HEX_PATTERN = re.compile(rb"[0-9a-f]{24,}")

# Low enough that a line break is never tagged as part of a secret.
_FORBIDDEN_SCORE = -1e4


class Finding(NamedTuple):
    """A detected secret. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def scan_secrets(docs: DataFrame, tagger: Crf | None = None) -> DataFrame:
    """Return ``doc_id`` and ``findings``, an array of :class:`Finding`, for each row of ``docs``.

    ``kind`` is ``assign``, ``access`` or ``hex`` for full regex matches, and ``crf`` for spans
    predicted by ``tagger`` (default: :func:`default_tagger`). Findings of different kinds may
    overlap. They are sorted by start offset, then by kind in the order listed above.

    Null or empty text yields no findings. Each row is scanned in full and independently, including
    duplicate rows.
    """
    tagger = tagger or default_tagger()

    def scan_batch(batch: pa.RecordBatch) -> ColumnBatch:
        texts = batch["text"].to_pylist()
        results = zip(map(pattern_findings, texts), predict_findings(texts, tagger))
        findings = [
            sorted(matched + predicted, key=lambda f: f.start)
            for matched, predicted in results
        ]
        return {"doc_id": batch["doc_id"], "findings": findings}

    schema = "doc_id long, findings array<struct<kind: string, start: long, end: long>>"
    return map_slices(docs.select("doc_id", to_valid_text()), scan_batch, schema)


def pattern_findings(text: str) -> list[Finding]:
    """Return the leftmost non-overlapping matches of each regex, grouped by pattern."""
    ascii_text = text.encode("ascii", "replace")
    assignments = (
        m
        for m in ASSIGNMENT_PATTERN.finditer(ascii_text.lower())
        if len(m[2]) >= MIN_ASSIGNED_CHARS
    )
    matches_by_kind = {
        "assign": assignments,
        "access": ACCESS_KEY_PATTERN.finditer(ascii_text),
        "hex": HEX_PATTERN.finditer(ascii_text),
    }
    return [
        Finding(kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]


def predict_findings(texts: Sequence[str], tagger: Crf) -> list[list[Finding]]:
    """Return the spans that the tagger labels as secrets in each text."""
    tokens = Tokens(texts)
    scores = tagger.scores(tokens.features())
    scores[tokens.breaks] = _FORBIDDEN_SCORE
    tags = tagger.decode(scores)
    is_continuation = (tags == INSIDE) & (np.roll(tags, 1) != OUTSIDE)
    starts = tokens.starts[(tags != OUTSIDE) & ~is_continuation]
    ends = tokens.ends[(tags != OUTSIDE) & ~np.roll(is_continuation, -1)]
    text_indices = np.searchsorted(tokens.text_starts, starts, side="right") - 1
    spans = np.c_[starts, ends] - tokens.text_starts[text_indices, None]
    findings = [[] for _ in texts]
    for text_index, span in zip(text_indices.tolist(), spans.tolist()):
        findings[text_index].append(Finding("crf", *span))
    return findings


def train_tagger(examples: Iterable[Example]) -> Crf:
    """Train a CRF tagger on short texts labelled with secret spans. Examples must fit in memory."""
    texts, spans = zip(*examples)
    tokens = Tokens(texts)
    tags = np.full(len(tokens.starts), OUTSIDE)
    for text_start, secret_spans in zip(tokens.text_starts, spans):
        for span in secret_spans:
            start_token, end_token = np.searchsorted(
                tokens.starts, text_start + np.array(span)
            )
            tags[start_token:end_token] = INSIDE
            tags[start_token] = BEGIN
    features = np.transpose(tokens.features())
    bounds = np.c_[
        tokens.text_starts, tokens.text_starts + [len(text) for text in texts]
    ]
    sequences = [
        (features[a:b], tags[a:b]) for a, b in np.searchsorted(tokens.starts, bounds)
    ]
    return Crf.fit(sequences, FEATURE_COUNT)


@cache
def default_tagger() -> Crf:
    """Train and cache a tagger on :func:`generate_labelled_examples` (takes about two seconds)."""
    return train_tagger(generate_labelled_examples())
