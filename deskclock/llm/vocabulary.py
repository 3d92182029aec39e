"""Tokenizers and encoders. They are broadcast, so that executors need no vocabulary file."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from deskclock.errors import MissingInputError

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# With a slice's new words this stays below 2 ** 20, where Arrow's hash table would grow fourfold.
MAX_CACHED_WORDS = 850_000
WORD_BATCH_SIZE = 256

_SENTINEL_WORD = "^"
_PUNCTUATION = ".,;:!?#$%&*"
_WORD_PUNCTUATION_PATTERN = f"^([A-Za-zÀ-ÖØ-öø-ÿ]+)([{_PUNCTUATION}]*)$"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, or else in the folder ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(f"name the folder of {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer in a file, set to take texts whole whatever the file says."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TextEncoder:
    """Turns texts into their ids, as bytes of :data:`ID_TYPE`."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> list[bytes]:
        return self._encode_each(texts.to_pylist())

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]


class WordEncoder(TextEncoder):
    """A faster :class:`TextEncoder` for tokenizers that drop white space.

    A text's ids are then those of its words in a row, and a word met before is only looked up.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        written, parted = self._encode_each(
            [f"Word{_PUNCTUATION}", f"word {_PUNCTUATION}"]
        )
        self._parts_words_from_marks = written == parted

    def encode(self, texts: pa.Array) -> list[bytes]:
        pa.default_memory_pool().release_unused()
        return _encode_by_word(texts, self._encode_spellings).to_pylist()

    def _encode_spellings(self, words: pa.Array) -> pa.Array:
        """Where the tokenizer sees no difference, "Word," is looked up as "word" and ","."""
        spellings = words.dictionary_encode()
        plain = spellings.dictionary
        if self._parts_words_from_marks:
            parted = pc.replace_substring_regex(
                plain, _WORD_PUNCTUATION_PATTERN, r"\1 \2"
            )
            plain = pc.if_else(pc.equal(parted, plain), plain, pc.ascii_lower(parted))
        return _encode_by_word(plain, self._look_up).take(spellings.indices)

    def _look_up(self, words: pa.Array) -> pa.Array:
        # Of too many words those that came first stay, as most frequent ones are among them.
        is_full = len(self._words) > MAX_CACHED_WORDS
        known = MAX_CACHED_WORDS * 3 // 4 if is_full else len(self._words)
        met = pa.concat_arrays(
            [self._words[:known], words.cast(pa.string())]
        ).dictionary_encode()
        ids = [self._ids[:known]]
        for first in range(known, len(met.dictionary), WORD_BATCH_SIZE):
            new = met.dictionary[first : first + WORD_BATCH_SIZE].to_numpy(
                zero_copy_only=False
            )
            ids.append(pa.array(self._encode_together(new.tolist()), pa.binary()))
        self._words, self._ids = met.dictionary, pa.concat_arrays(ids)
        return self._ids.take(met.indices[known:])

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """One call for all words costs half as much as one each. A marker word parts their ids."""
        marker, joined = self._encode_each(
            [_SENTINEL_WORD, f" {_SENTINEL_WORD} ".join(words)]
        )
        parts = joined.split(marker) if marker else []
        is_clear = len(parts) == len(words) and not any(
            len(p) % ID_TYPE.itemsize for p in parts
        )
        return parts if is_clear else self._encode_each(words)


def _encode_by_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    words = pc.ascii_split_whitespace(texts)
    ids_per_text = pa.ListArray.from_arrays(
        words.offsets, encode_words(words.flatten())
    )
    return pc.binary_join(ids_per_text, b"")
