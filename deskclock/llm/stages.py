"""Pipeline stages from raw documents to packed sequences, configured for production.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last return a subset of the input rows with every column preserved.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskclock.llm.exact_dedup import drop_exact_duplicates
from deskclock.llm.mixing import mix_sources
from deskclock.llm.packing import pack_sequences
from deskclock.llm.quality_classifier import drop_low_quality
from deskclock.llm.simhash import drop_near_duplicates
from deskclock.llm.vocabulary import ID_TYPE, resolve_tokenizer_path
from deskclock.sources.tables import InputFolder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

# Fraction of tokens retained by source mixing. The largest sources are downsampled first.
BUDGET_SHARE = 0.8


def document_site_columns() -> dict[str, Column]:
    """Use ``source`` as the host and ``lang`` as the path, since documents have no URL."""
    return {"host": F.col("source"), "path": F.col("lang")}


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop blank documents and those rejected by a classifier trained on the ``labels`` table."""
    return drop_low_quality(
        docs, InputFolder(spark, data_dir)["labels"], **document_site_columns()
    )


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, treating null and empty text as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster (SimHash, 3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Rebalance sources without reintroducing duplicates. Null counts as its own source."""
    return mix_sources(docs, budget_share=BUDGET_SHARE, max_epochs=1).select(
        "document.*"
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into sequences and return each piece's position and token ``ids``."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE)
    sequences = pack_sequences(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, drops_white_space=True
    )
    bytes_per_id = ID_TYPE.itemsize
    ids = F.substring(
        "input_ids", F.col("offset") * bytes_per_id + 1, F.col("length") * bytes_per_id
    )
    pieces = sequences.select("sequence_id", "input_ids", F.inline("pieces"))
    position_cols = "doc_tokens", "sequence_id", "offset"
    return pieces.select("doc_id", "start", "length", ids.alias("ids"), *position_cols)
