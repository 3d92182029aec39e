"""Job entry points that build the warehouse layers from a data folder.

Given a ``warehouse``, a single-layer job rebuilds its layer there from the stored upstream layers
and does not read the data folder. Otherwise it first writes the few upstream tables it needs to a
new warehouse in scratch space.
"""

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deskclock.plans import layers
from deskclock.sources.ingest import RAW_LAYER
from deskclock.sources.loads import load_exports
from deskclock.sources.tables import InputFolder
from deskclock.storage.warehouse import Warehouse


def build_staging_layer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast, clean and write the four exports, and return the staging checks."""
    return layers.build_staging(
        Warehouse.at(spark, output), InputFolder(spark, data_dir)
    )


def run_full_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    resume_from: str = RAW_LAYER,
) -> DataFrame:
    """Run the pipeline from exports to report files and return each derived relation's row count."""
    warehouse = Warehouse.at(spark, output)
    raw_loader = partial(layers.load_raw, inputs=InputFolder(spark, data_dir))
    layers.full_refresh(warehouse, raw_loader, resume_from)
    return layers.count_relation_rows(warehouse)


def run_from_landing_folder(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strict: bool = False,
    resume_from: str = RAW_LAYER,
) -> DataFrame:
    """Run the pipeline on a nested folder of mixed exports and return the report files' records.

    Records that would fail staging are quarantined, or fail the run if ``strict`` is set.
    """
    warehouse = Warehouse.at(spark, output)
    raw_loader = partial(load_exports, data_dir=data_dir, strict=strict)
    layers.full_refresh(warehouse, raw_loader, resume_from)
    return layers.read_exported_reports(warehouse)
