"""Exact round-trip tests for chat formatting. All conversations are synthetic."""

from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from deskclock.llm.chat import ChatTemplate, loss_mask
from deskclock.llm.offset_codecs import load_codec
from deskclock.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpora import prose

TOKENIZER_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"]
TEXT_ONLY_TEMPLATE = ChatTemplate(learn_to_stop=False)
ADVERSARIAL_FRAGMENTS = [
    *TEXT_ONLY_TEMPLATE.marks,
    "[INST]",
    "[/INST]",
    "<|endoftext|>",
    *"\\<[/s>\n 😀",
]
adversarial_texts = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return resolve_tokenizer_path(TOKENIZER_FILES[0])


@pytest.fixture(scope="module")
def codecs() -> list:
    return [
        load_codec(resolve_tokenizer_path(name), TEXT_ONLY_TEMPLATE.marks)
        for name in TOKENIZER_FILES
    ]


def reference_digests(rows: list[tuple]) -> dict:
    turns_by_conversation = defaultdict(list)
    filled_rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    for conv_id, _, role, text in sorted(
        filled_rows, key=lambda r: (r[1] is None, r[1] or 0, *r[2:])
    ):
        turns_by_conversation[conv_id].append((role, text))
    digests = {}
    for conv_id, turns in turns_by_conversation.items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [
            sha256(text.encode()).hexdigest() for text in (full_text, assistant_text)
        ]
        digests[conv_id] = len(turns), hashes[0], len(assistant_text), hashes[1]
    return digests


@examples(deadline=None, database=None)
@given(st.lists(st.tuples(adversarial_texts, adversarial_texts)))
def test_role_and_text_cannot_inject_special_tokens(turns):
    rendered, _ = TEXT_ONLY_TEMPLATE.render(turns)
    assert TEXT_ONLY_TEMPLATE.parse(rendered) == turns
    assert [rendered.count(token) for token in TEXT_ONLY_TEMPLATE.marks] == [
        1,
        *[len(turns)] * 3,
    ]
    assert "[INST]" not in rendered and "[/INST]" not in rendered


@examples(deadline=None, database=None)
@given(st.sets(st.integers(0, 40), min_size=2), st.lists(st.integers(0, 40)))
def test_loss_mask_covers_tokens_overlapping_spans(token_bounds, span_bounds):
    token_offsets = list(zip(sorted(token_bounds), sorted(token_bounds)[1:]))
    spans = list(zip(sorted(span_bounds)[::2], sorted(span_bounds)[1::2]))
    expected = [
        any(max(a, start) < min(b, end) for start, end in spans)
        for a, b in token_offsets
    ]
    assert loss_mask(token_offsets, spans).tolist() == expected


@examples(deadline=None, database=None)
@given(adversarial_texts | st.text("aé会😀 1.'s\n"))
def test_tiktoken_and_json_tokenizer_offsets_match(codecs, text):
    rendered, _ = TEXT_ONLY_TEMPLATE.render([("user", text)])
    tiktoken_offsets, json_offsets = (
        codec.encode(rendered)[1].tolist() for codec in codecs
    )
    assert tiktoken_offsets == json_offsets
