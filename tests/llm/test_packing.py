"""Test first-fit decreasing against a linear search, and sequence packing by exact round trip."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer

from deskclock.llm.packing import first_fit_decreasing
from deskclock.llm.vocabulary import TextEncoder, WordEncoder, resolve_tokenizer_path
from tests.llm.corpora import prose

END_ID, PAD_ID = 1, 7


@pytest.fixture(scope="module")
def word_vocabulary() -> str:
    return resolve_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoders(word_vocabulary):
    tokenizer = Tokenizer.from_file(word_vocabulary)
    return WordEncoder(tokenizer), TextEncoder(tokenizer)


@examples(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_decreasing_matches_linear_search(sizes):
    bins = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        candidate_bins = [
            bin_items
            for bin_items in bins
            if sum(sizes[i] for i in [*bin_items, item]) <= 20
        ]
        candidate_bins[0].append(item) if candidate_bins else bins.append([item])
    assert first_fit_decreasing(sizes, 20) == bins


EDGE_CASE_FRAGMENTS = [
    *" \n\t\v\u00a0\u0085\u2003\x1c\u0301ΣİéÉß×.,#'s1^😀",
    "word",
    "Word",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>"]


@examples(deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=2,
    )
)
def test_word_encoder_matches_text_encoder(encoders, texts):
    word_encoder_ids, text_encoder_ids = (
        encoder.encode(pa.array(texts)[1:]) for encoder in encoders
    )
    assert word_encoder_ids == text_encoder_ids
