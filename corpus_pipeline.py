"""Process a folder's raw documents into packed training sequences.

Each stage's output is written as Parquet to the cluster's shared checkpoint folder and read back as
the next stage's input, so losing an executor only requires rerunning its in-flight tasks.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from deskclock.llm import stages
from deskclock.session import build_session
from deskclock.sources.tables import InputFolder
from deskclock.storage.files import escape_glob
from deskclock.storage.scratch import batch_scratch, scratch_path

STAGES = [
    ("quality_classifier", stages.filter_quality),
    ("exact_dedup", stages.remove_copies),
    ("simhash_near_dedup", stages.remove_near_copies),
    ("source_mixing", stages.balance_sources),
    ("packing", stages.pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply :data:`STAGES` to the folder's documents and return one row per packed chunk."""
    docs = InputFolder(spark, data_dir)["documents"]
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with batch_scratch(spark):
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(escape_glob(path))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with the tables documents and labels"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
