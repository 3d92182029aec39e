"""Detect licences by hashing canonicalized text, using only DataFrame operations.

Canonicalization follows the SPDX matching guidelines: case, whitespace, punctuation, copyright
lines and equivalent spellings are ignored. Everything else must match exactly, so a licence with
one changed word, or a sentence that merely mentions a licence, does not match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskclock.llm.documents import document_key, to_valid_text
from deskclock.llm.known_licenses import generate_license_texts
from deskclock.operators.skew import join_dimension
from deskclock.session import local_table
from deskclock.storage.scratch import materialize

# Spelling variant -> canonical spelling, applied after spaces and punctuation are stripped.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Matches a copyright notice, but not a line of licence text that happens to start with "copyright".
COPYRIGHT_LINE_PATTERN = (
    r"\n[^\p{L}\p{N}\n©(]*+"
    r"(?:copyright[ \t:]*+(?:\(c\)|[©\d<\[{])|©|\(c\)[ \t]*+(?:\d|copyright))[^\n]*+"
)


def canonicalize_lines(text: Column) -> Column:
    """Reduce text to newlines, lowercase letters and digits, and normalize spelling variants."""
    text = F.regexp_replace(
        F.concat(F.lit("\n"), F.lower(text)), COPYRIGHT_LINE_PATTERN, "\n"
    )
    text = F.replace(text, F.lit("&"), F.lit("and"))
    text = F.regexp_replace(text, r"[^a-z\n\p{L}\p{N}]++", "")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return text


def build_license_digests(licenses_df: DataFrame) -> DataFrame:
    """Build a ``digest`` to ``license`` lookup table from ``license`` and ``text`` columns.

    If several licences share a digest, the one whose name sorts first is kept.
    """
    canonical_df = licenses_df.select(
        "license", canonicalize_lines(to_valid_text()).alias("lines")
    )
    valid_df = canonical_df.where(
        F.isnotnull("license") & F.col("lines").rlike(r"[^\n]")
    )
    by_digest = valid_df.groupBy(_hash_lines(F.col("lines")).alias("digest"))
    return by_digest.agg(F.min("license").alias("license"))


def scan_licenses(
    docs_df: DataFrame, licenses_df: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id, license, licenses, is_license_text, canonical_sha256`` for each document.

    ``is_license_text`` is true if the full text matches a known licence. Each complete paragraph
    and line is also looked up, to find notices inside longer documents. ``licenses`` is the sorted
    list of all matches, and ``license`` is the one with the longest match, or null if none.

    ``licenses_df``, with columns ``license`` and ``text``, overrides the built-in reference texts.
    Null or empty text has no licence. Rows with the same id and text produce a single result.
    """
    if licenses_df is None:
        licenses_df = local_table(
            docs_df.sparkSession,
            generate_license_texts(),
            "license string, text string",
        )
    lines = F.col("lines")
    paragraphs = F.filter(F.split(lines, "\n\n"), lambda paragraph: paragraph != lines)
    segments = F.concat(
        F.array(lines), paragraphs, F.array_remove(F.split(lines, "\n"), "")
    )
    canonical_df = docs_df.select(
        document_key(), canonicalize_lines(to_valid_text()).alias("lines")
    )
    candidates_df = canonical_df.select(
        "key", F.posexplode(segments).alias("place", "unit")
    ).select(
        "key",
        (F.col("place") == 0).alias("is_whole"),
        F.octet_length("unit").alias("size"),
        _hash_lines(F.col("unit")).alias("digest"),
    )
    joined_df = join_dimension(
        candidates_df, materialize(build_license_digests(licenses_df)), ["digest"]
    )
    is_full_text = F.col("is_whole")
    is_match = F.isnotnull("license")
    by_document = joined_df.where(is_full_text | is_match).groupBy("key")
    results_df = by_document.agg(
        F.max(F.when(is_match, F.struct("size", "license")))["license"].alias(
            "license"
        ),
        F.array_sort(F.collect_set("license")).alias("licenses"),
        F.bool_or(is_full_text & is_match).alias("is_license_text"),
        F.max(F.when(is_full_text, F.col("digest"))).alias("canonical_sha256"),
    )
    return results_df.select("key.doc_id", *results_df.drop("key").columns)


def _hash_lines(lines: Column) -> Column:
    return F.sha2(F.replace(lines, F.lit("\n")), 256)
