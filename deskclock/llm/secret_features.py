"""Vectorized tokenization and feature extraction for the secret tagger.

A token is a run of letters and digits, a newline, or any other single non-whitespace character.
Its features are its word shape, the surrounding words and punctuation, and the file type.
"""

import string
from collections.abc import Sequence

import numpy as np

# Keywords that indicate a secret, and keywords that indicate a harmless look-alike.
SECRET_KEYWORDS = (
    """password passwd pwd pass passphrase passcode secret token key apikey credential
    auth authorization bearer basic private access session pin""".split()
)
NON_SECRET_KEYWORDS = (
    """commit checksum sha sha1 sha256 md5 digest hash uuid id version build order
    example your null none true false env""".split()
)
LINKING_WORDS = "is http https".split()

WORD_LENGTH_BOUNDARIES = (3, 6, 8, 12, 16, 20, 32)
NEIGHBOUR_OFFSETS = (-3, -2, -1, 1, 2)
KEYWORD_WINDOW = 5

_LOWER, _UPPER, _DIGIT, _BEYOND_HEX, _ACCENTED, _MARK = (1 << bit for bit in range(6))
_CASE, _WORD = _LOWER | _UPPER | _DIGIT, _MARK - 1
_NUM_LENGTH_BUCKETS = len(WORD_LENGTH_BOUNDARIES) + 1
_LENGTH_TO_BUCKET = np.searchsorted(
    WORD_LENGTH_BOUNDARIES, range(WORD_LENGTH_BOUNDARIES[-1] + 1), side="right"
)

# Separator between concatenated texts, long enough that no feature window spans two texts.
_BOUNDARY = b"\0" * 8


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    if character in string.digits:
        return _DIGIT
    if character in string.ascii_letters:
        case = _LOWER if character.islower() else _UPPER
        return case if character in string.hexdigits else case | _BEYOND_HEX
    if character.isalpha():
        return _LOWER | _BEYOND_HEX | _ACCENTED
    return 0 if character.isspace() and character != "\n" else _MARK


def _pack_word_prefix(word: str) -> int:
    return int.from_bytes(word.encode()[:8], "little")


_BYTE_TO_CLASS = bytes(map(_classify_byte, range(256)))
_VOCABULARY = sorted(
    [*SECRET_KEYWORDS, *NON_SECRET_KEYWORDS, *LINKING_WORDS], key=_pack_word_prefix
)
_PACKED_PREFIXES = np.array(
    [_pack_word_prefix(word) for word in _VOCABULARY], np.uint64
)
_PREFIX_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)

# A token id encodes a punctuation byte, a vocabulary word, or, for out-of-vocabulary words, the
# character classes and a long-word flag.
_KNOWN_WORDS = 256
_OTHER_WORDS = 256 + len(_VOCABULARY)
_NUM_TOKEN_IDS = _OTHER_WORDS + 16
_TOKEN_ID_TO_KEYWORD_CLASS = np.zeros(_NUM_TOKEN_IDS, np.uint8)
_TOKEN_ID_TO_KEYWORD_CLASS[_KNOWN_WORDS:_OTHER_WORDS] = [
    (word in SECRET_KEYWORDS) + 2 * (word in NON_SECRET_KEYWORDS)
    for word in _VOCABULARY
]

_NUM_COARSE_SHAPES = 8 * _NUM_LENGTH_BUCKETS
_TEMPLATE_SIZES = [
    64 * _NUM_LENGTH_BUCKETS,
    4 * _NUM_COARSE_SHAPES,
    4 * _NUM_COARSE_SHAPES,
    4 * _NUM_COARSE_SHAPES,
    4 * _NUM_TOKEN_IDS,
]
_TEMPLATE_SIZES += [2 * _NUM_TOKEN_IDS] * len(NEIGHBOUR_OFFSETS)
FEATURE_COUNT = sum(_TEMPLATE_SIZES)


class Tokens:
    """A batch of texts as one token sequence. Offsets are code points in the concatenated text."""

    def __init__(self, texts: Sequence[str]):
        sizes = np.array([len(text) for text in texts]) + len(_BOUNDARY)
        self.text_starts = np.cumsum(sizes) - sizes + len(_BOUNDARY)
        self._texts = [text.encode("latin-1", "replace") for text in texts]
        self._joined = _BOUNDARY.join([b"", *self._texts, b""])
        self._classes = np.frombuffer(self._joined.translate(_BYTE_TO_CLASS), np.uint8)
        in_word = (self._classes & _WORD) != 0
        is_punct = self._classes == _MARK
        self.starts = np.flatnonzero(is_punct | in_word & ~np.roll(in_word, 1))
        self.ends = np.flatnonzero(is_punct | in_word & ~np.roll(in_word, -1)) + 1
        self._first = np.frombuffer(self._joined, np.uint8)[self.starts]
        self.breaks = (self._first == _BOUNDARY[0]) | (self._first == ord("\n"))

    def features(self) -> list[np.ndarray]:
        """Return one array of per-token feature ids for each feature template."""
        lengths = self.ends - self.starts
        length_buckets = _LENGTH_TO_BUCKET.take(lengths, mode="clip").astype(np.int16)
        classes = np.bitwise_or.reduceat(self._classes, self.starts).astype(np.int16)
        coarse_shapes = (classes & _CASE) * _NUM_LENGTH_BUCKETS + length_buckets
        token_ids = self._names(classes, lengths)
        adjacent_to_prev = self.starts == np.roll(self.ends, 1)
        context_ids = 2 * token_ids + adjacent_to_prev
        keyword_classes = _TOKEN_ID_TO_KEYWORD_CLASS[token_ids]
        preceding_keywords = np.bitwise_or.reduce(
            [np.roll(keyword_classes, n + 1) for n in range(KEYWORD_WINDOW)]
        )
        templates = [
            classes * _NUM_LENGTH_BUCKETS + length_buckets,
            4 * coarse_shapes + self._jumpiness(lengths),
            4 * coarse_shapes + preceding_keywords,
            4 * coarse_shapes + self._file_kinds(),
            2 * context_ids + np.roll(adjacent_to_prev, -1),
            *(np.roll(context_ids, -offset) for offset in NEIGHBOUR_OFFSETS),
        ]
        offsets = np.cumsum([0, *_TEMPLATE_SIZES]).tolist()
        return [ids + offset for ids, offset in zip(templates, offsets)]

    def _names(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        lowered = self._joined.lower() + bytes(8)
        uint64_windows = np.ndarray(len(self._joined), "<u8", lowered, strides=1)
        prefixes = uint64_windows[self.starts] & _PREFIX_MASKS.take(
            lengths, mode="clip"
        )
        vocab_indices = np.searchsorted(_PACKED_PREFIXES[:-1], prefixes).astype(
            np.int16
        )
        oov_ids = _OTHER_WORDS + 2 * (classes & _CASE) + (lengths >= 16)
        word_ids = np.where(
            _PACKED_PREFIXES[vocab_indices] == prefixes,
            _KNOWN_WORDS + vocab_indices,
            oov_ids,
        )
        return np.where(classes == _MARK, self._first, word_ids)

    def _jumpiness(self, lengths: np.ndarray) -> np.ndarray:
        """Score each token from 0 to 3 by its lowercase/uppercase/digit transitions."""
        case = self._classes & _CASE
        prev_case = np.roll(case, 1)
        positions = np.flatnonzero((case != prev_case) & (case != 0) & (prev_case != 0))
        token_indices = np.searchsorted(self.starts, positions, side="right") - 1
        transitions = np.bincount(token_indices, minlength=len(self.starts))
        has_high_rate = (transitions > 3) & (5 * transitions > 2 * lengths)
        return (transitions > 1).astype(np.int16) + (transitions > 3) + has_high_rate

    def _file_kinds(self) -> np.ndarray:
        """Return per-token bit flags for whether the text is assignment-heavy or bracket-heavy."""

        def is_frequent(text: bytes, chars: bytes) -> bool:
            return 100 * (len(text) - len(text.translate(None, chars))) > len(text)

        file_types = np.array(
            [is_frequent(t, b"=:") + 2 * is_frequent(t, b"(){};") for t in self._texts],
            np.int16,
        )
        first_token_indices = np.searchsorted(self.starts, self.text_starts[1:])
        return np.repeat(
            file_types, np.diff(np.r_[0, first_token_indices, len(self.starts)])
        )
