"""Document keys, and helpers that apply key-level keep/drop decisions to full documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskclock.operators.keys import deduplicate_by_precedence
from deskclock.operators.skew import join_dimension
from deskclock.storage.scratch import materialize


def to_valid_text(column: str = "text") -> Column:
    """Sanitize text so Python can decode it: null becomes empty, invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def to_utf8_bytes(column: str = "text") -> Column:
    """Convert a text column to UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary").alias(column)
    )


def document_key() -> Column:
    """Build a non-null key that distinguishes texts even when ``doc_id`` is null or duplicated."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(to_utf8_bytes()).alias("text_hash")).alias("key")


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose :func:`document_key` is not in ``rejected``."""
    decisions = materialize(
        rejected.select("key", F.lit(False).alias("kept")).distinct()
    )
    return (
        _join_decisions(docs, decisions, rejected)
        .where(F.isnull("kept"))
        .select("document.*")
    )


def deduplicate_documents(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, keeping one row per duplicate group.

    ``members`` has one row for each row in a duplicate group, with its ``key`` and the group's
    canonical key, ``keeper``. Texts are shuffled only if that list is too large to broadcast.
    """
    rows_per_key = members.groupBy(
        "key", (F.col("key") == F.col("keeper")).alias("kept")
    ).count()
    decisions = materialize(rows_per_key.where("not kept or count > 1").drop("count"))
    joined = _join_decisions(docs, decisions, members)
    result = joined.where(F.isnull("kept"))
    if not decisions.where("kept").isEmpty():
        dupes = joined.where("kept").withColumn(
            "tie", F.xxhash64(F.to_json("document"))
        )
        result = result.unionByName(
            deduplicate_by_precedence(dupes, ["key"], ["tie"]).drop("tie")
        )
    return result.select("document.*")


def _join_decisions(
    docs: DataFrame, decisions: DataFrame, keys: DataFrame
) -> DataFrame:
    keyed_docs = docs.select(document_key(), F.struct("*").alias("document"))
    return join_dimension(keyed_docs, decisions, ["key"], like=keys)
