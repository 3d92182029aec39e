"""Small test corpora for the text operators. All texts are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskclock.operators.skew import MAX_BROADCAST_BYTES_SETTING
from tests.support.running import SMALL_CHUNK_CONF

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Force shuffle joins and treat even small groups as hot keys.
LARGE_CORPUS_CONF = {**SMALL_CHUNK_CONF, MAX_BROADCAST_BYTES_SETTING: 0}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """key kept keeper document digest fingerprint count tokens epoch position weight
    draw group start offset host site evidence lines license stretch part _salt""".split()


def prose(seed: int, num_words: int = 60) -> str:
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    rng = random.Random(seed)
    syllables = "an be co di er fu go hi in jo ka lü mo né or pa".split()
    text = ""
    for _ in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        text += word.title() if text[-2:-1] in ("", ".") else word
        text += rng.choices([" ", ", ", ". ", ".\n"], [24, 2, 3, 1])[0]
    return text.rstrip(" ,.\n") + "."


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, blank and very long texts, duplicate IDs and rows."""
    return [
        (1, None, None, None),
        (2, "", "en", "web"),
        (3, " \n\t", "en", None),
        (None, prose(1), None, "web"),
        (None, prose(2), "en", "web"),
        (4, prose(3), "en", "web"),
        (4, prose(4), "en", "web"),
        (5, prose(5), "en", "books"),
        (5, prose(5), "en", "books"),
        (6, prose(6, 200_000), "en", "books"),
        (-(2**63), "\0 😀 𝔘𝔫𝔦 İ K ſ \u00a0\u2028", "", ""),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal names, plus an unhashable map column."""
    extra_columns = {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns(
        extra_columns | {"odd.name": F.create_map(F.lit("a"), F.lit(1))}
    )
