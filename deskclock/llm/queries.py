"""Jobs that run the text operators on the ``documents``, ``labels`` and ``pages`` input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskclock.llm import stages
from deskclock.llm.exact_dedup import find_exact_duplicates
from deskclock.llm.html_extraction import extract_main_text
from deskclock.llm.license_scan import scan_licenses
from deskclock.llm.mixing import mix_sources
from deskclock.llm.quality_classifier import classify_quality
from deskclock.llm.quality_rules import apply_quality_rules
from deskclock.llm.secret_scan import scan_secrets
from deskclock.llm.simhash import find_near_duplicates
from deskclock.sources.tables import InputFolder


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document chunk in packed 2048-token sequences."""
    chunks_df = stages.pack(spark, _read_documents(spark, data_dir), data_dir)
    return chunks_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's probability of being good from its text, source and language."""
    tables = InputFolder(spark, data_dir)
    return classify_quality(
        tables["documents"], tables["labels"], **stages.document_site_columns()
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern match counts and digest, and the spans of all findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    pattern_kinds = "assign", "access", "hex"
    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_findings, pattern_kinds),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        count_findings("crf"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, ``kept`` flag and line removal statistics."""
    results_df = apply_quality_rules(_read_documents(spark, data_dir))
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    leading_cols = "doc_id", *metric_cols, "base_failed", "kept"
    clean_chars = F.length("text").cast("long").alias("clean_chars")
    return results_df.select(
        *leading_cols, *results_df.drop(*leading_cols, "text").columns, clean_chars
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    texts_df = extract_main_text(InputFolder(spark, data_dir)["pages"])
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training mixture 1.5 times the size of the corpus, with its sources rebalanced."""
    samples_df = mix_sources(_read_documents(spark, data_dir), budget_share=1.5)
    return samples_df.select(
        "document.doc_id", "document.source", *samples_df.drop("document").columns
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and canonical document of each document's exact-duplicate group."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document matches or references, as a comma-separated list."""
    licenses_df = scan_licenses(_read_documents(spark, data_dir))
    return licenses_df.withColumn("licenses", F.array_join("licenses", ","))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputFolder(spark, data_dir)["documents"]
