"""Test line rules on examples, and quality metrics against brute force. All texts are synthetic."""

import random
import re

import pytest

from deskclock.llm.quality_rules import QualityRules
from tests.llm.corpora import prose

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = r"[^\x20\x09-\x0d]+"


def reference_metrics(text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = text.split("\n")
    ngrams = [words[start : start + 8] for start in range(len(words) - 7)]
    duplicate_starts = [
        start for start, ngram in enumerate(ngrams) if ngrams.count(ngram) > 1
    ]
    n_repeat_words = len(
        {start + offset for start in duplicate_starts for offset in range(8)}
    )
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(
            line in lines[:i] and bool(re.search(WORD_PATTERN, line))
            for i, line in enumerate(lines)
        ),
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


@pytest.mark.parametrize(
    ("line", "fault"),
    [
        ("It rained.", None),
        ("She said: “It rained all day!”", None),
        ("雨が降った。", None),
        ("A whole sentence stands here. And a stub", None),
        (
            "Prices rose by 5% & then by $3 | says the bank in its report for the year.",
            None,
        ),
        ("A heading without a stop", "punctuation"),
        ("BUY!! NOW!! CHEAP!! PILLS!!", "punctuation"),
        ("Some### words$$$ with*** noise.%%%", "punctuation"),
        ("Home | News | Sport | Contact us.", "navigation"),
        ("Start > Products > Shoes", "navigation"),
        ("Read more…", "navigation"),
        ("This site uses cookies to work.", "boilerplate"),
        ("© 2020 Example Ltd.", "boilerplate"),
        ("The court read the privacy policy" + " and thought about it" * 8 + ".", None),
    ],
)
def test_line_rules_classify_single_line(line, fault):
    assert QualityRules().line_fault(line) == fault
