"""Tokenizer wrappers that return token offsets, for tokenizer JSON and tiktoken rank files."""

import base64
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import tiktoken

from deskclock.llm.vocabulary import load_tokenizer

# GPT-2's pre-tokenization regex, defined here because rank files do not store their split pattern.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class JsonTokenizerCodec:
    """Codec for any Hugging Face ``tokenizers`` tokenizer, extended with ``special_tokens``."""

    def __init__(self, path: str, special_tokens: Sequence[str]):
        self._tokenizer = load_tokenizer(path)
        self._tokenizer.add_special_tokens(list(special_tokens))
        added_tokens = self._tokenizer.get_added_tokens_decoder().items()
        self.special_ids = {
            token.content: token_id for token_id, token in added_tokens if token.special
        }

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and their ``(start, end)`` offsets in code points."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return np.array(encoding.ids, np.int32), np.array(encoding.offsets)

    def decode(self, ids: list[int]) -> str:
        return self._tokenizer.decode(ids, skip_special_tokens=False)


class TiktokenCodec:
    """Codec for a byte-level ``tiktoken`` rank file, several times faster than the JSON codec."""

    def __init__(self, path: str, special_tokens: Sequence[str]):
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        first_special_id = max(ranks.values()) + 1
        self.special_ids = {
            token: first_special_id + index
            for index, token in enumerate(special_tokens)
        }
        self._encoding = tiktoken.Encoding(
            path,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.special_ids,
        )
        # Per token: how many characters start in it, and whether it begins with a UTF-8 continuation byte.
        self._characters, self._continues = np.zeros(
            (2, first_special_id + len(special_tokens)), np.int32
        )
        for token_id in [*ranks.values(), *self.special_ids.values()]:
            is_continuation = [
                byte >> 6 == 2
                for byte in self._encoding.decode_single_token_bytes(token_id)
            ]
            self._characters[token_id], self._continues[token_id] = (
                is_continuation.count(False),
                any(is_continuation[:1]),
            )

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and their ``(start, end)`` offsets in code points."""
        ids = self._encoding.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )
        end_offsets = np.cumsum(self._characters[ids])
        return ids, np.stack(
            [end_offsets - self._characters[ids] - self._continues[ids], end_offsets],
            axis=1,
        )

    def decode(self, ids: list[int]) -> str:
        return self._encoding.decode(ids)


def load_codec(
    path: str, special_tokens: Sequence[str]
) -> JsonTokenizerCodec | TiktokenCodec:
    """Load a codec from a ``.tiktoken`` rank file, treating any other path as tokenizer JSON."""
    return (TiktokenCodec if path.endswith(".tiktoken") else JsonTokenizerCodec)(
        path, special_tokens
    )
