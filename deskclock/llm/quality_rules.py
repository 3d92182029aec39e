"""Clean documents with line-level heuristics and reject those that lose too much content.

Words are delimited by ASCII whitespace and lines by line feeds.
"""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskclock.llm.batches import map_values
from deskclock.llm.documents import to_valid_text

SYMBOLS = "#*$%&|<>"
SENTENCE_TERMINATORS = ".!?…。！？؟।"
MENU_SEPARATORS = "|»›•·"

# Link and button labels, matched against the whole line.
MENU_LINES = frozenset(
    "home, menu, search, login, log in, sign in, sign up, register, next, previous, back to top, "
    "read more, share, print, contact us, about us, skip to content".split(", ")
)

# Phrases that mark a short line as site boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

LINE_REMOVAL_REASONS = ("navigation", "boilerplate", "punctuation")
REPEAT_WINDOW_WORDS = 8

_WHITESPACE = " \t\n\v\f\r"
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_COUNT_COLUMNS += [f"n_{reason}_lines" for reason in LINE_REMOVAL_REASONS]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line-level and document-level quality filtering."""

    min_words: int = 20
    max_repeat_percent: int = 30
    """Maximum percentage of a document's words covered by repeated n-grams."""
    max_lost_share: float = 0.5
    """Maximum fraction of a document's characters in removed lines, measured on trimmed lines."""
    min_finished_share: float = 0.5
    """Minimum fraction of a line's characters up to its last sentence terminator."""
    max_marks_per_word: float = 0.5
    """Maximum symbols and exclamation marks per word in a line, excluding the first two."""
    max_words_per_menu_item: int = 4
    max_boilerplate_words: int = 30

    def line_fault(self, line: str) -> str | None:
        """Return the first of :data:`LINE_REMOVAL_REASONS` matching a trimmed, non-empty line."""
        n_words = len(line.split())
        n_menu_items = 1 + sum(map(line.count, MENU_SEPARATORS)) + line.count(" > ")
        if (
            n_menu_items > 2
            and n_words - (n_menu_items - 1)
            <= self.max_words_per_menu_item * n_menu_items
        ):
            return "navigation"
        if n_words <= self.max_boilerplate_words:
            lowered = line.lower()
            if lowered.strip(" .…«»<>") in MENU_LINES:
                return "navigation"
            if lowered.startswith("©") or any(
                phrase in lowered for phrase in BOILERPLATE_PHRASES
            ):
                return "boilerplate"
        last_sentence_end = 1 + max(map(line.rfind, SENTENCE_TERMINATORS))
        is_unterminated = last_sentence_end < self.min_finished_share * len(line)
        is_noisy = (
            sum(map(line.count, SYMBOLS + "!")) - 2 > self.max_marks_per_word * n_words
        )
        return "punctuation" if is_unterminated or is_noisy else None

    def clean(self, text: str) -> tuple[str, Counter, float]:
        """Return the cleaned text, removed line counts by reason, and the fraction removed."""
        kept_lines = []
        removal_counts = Counter()
        total_chars = 0
        removed_chars = 0
        for line in text.split("\n"):
            trimmed = line.strip()
            total_chars += len(trimmed)
            if trimmed and (reason := self.line_fault(trimmed)):
                removal_counts[reason] += 1
                removed_chars += len(trimmed)
            else:
                kept_lines.append(line)
        return (
            "\n".join(kept_lines),
            removal_counts,
            removed_chars / max(total_chars, 1),
        )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the ``doc_id``, cleaned ``text``, quality metrics and ``kept`` flag for each row.

    These metrics describe the original text: ``n_words``; ``word_chars``, the code points in words;
    ``n_symbols``; ``n_dup_lines``, the non-blank lines that duplicate an earlier one; and
    ``n_repeat_words``, the words covered by repeated 8-grams. ``base_failed`` flags documents with
    too few words or too much repetition. ``n_navigation_lines``, ``n_boilerplate_lines``,
    ``n_punctuation_lines`` and ``lost_share`` describe what was removed. A document is ``kept``
    unless ``base_failed`` is true or ``lost_share`` exceeds its threshold.

    A null or empty text has no words and fails. Rows are evaluated independently, even duplicates.
    """

    def evaluate_text(text: str) -> tuple:
        cleaned, removal_counts, lost_share = rules.clean(text)
        return (
            *_compute_text_stats(text),
            *(removal_counts[reason] for reason in LINE_REMOVAL_REASONS),
            lost_share,
            cleaned,
        )

    schema = ", ".join(
        [*(f"{name} long" for name in _COUNT_COLUMNS), "lost_share double, text string"]
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    is_kept = ~base_failed & (F.col("lost_share") <= rules.max_lost_share)
    metrics_df = map_values(
        docs.select("doc_id", to_valid_text()), "text", evaluate_text, schema
    )
    return metrics_df.withColumns({"base_failed": base_failed, "kept": is_kept})


def _compute_text_stats(text: str) -> tuple[int, ...]:
    encoded = text.encode()
    words = encoded.split()
    n_whitespace = len(encoded) - len(encoded.translate(None, _WHITESPACE.encode()))
    n_symbols = len(encoded) - len(encoded.translate(None, SYMBOLS.encode()))
    lines = [line for line in encoded.split(b"\n") if line.strip()]
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len(text) - n_whitespace,
        n_symbols,
        n_dup_lines,
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    def iter_ngrams():
        return zip(*(words[offset:] for offset in range(REPEAT_WINDOW_WORDS)))

    counts = Counter(iter_ngrams())
    if len(counts) >= len(words) - REPEAT_WINDOW_WORDS + 1:
        return 0
    covered = end = 0
    for start, ngram in enumerate(iter_ngrams()):
        if counts[ngram] > 1:
            covered += start + REPEAT_WINDOW_WORDS - max(start, end)
            end = start + REPEAT_WINDOW_WORDS
    return covered
