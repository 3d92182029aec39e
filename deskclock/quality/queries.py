"""Data quality jobs that run directly on a folder of exports.

A job without an ``output`` writes to scratch space that lasts for the lifetime of the application.
"""

from pyspark.sql import DataFrame, SparkSession
from deskclock.quality import alerts, audits, publishing
from deskclock.sources.tables import InputFolder
from deskclock.storage.store import TableStore
from deskclock.storage.warehouse import Warehouse

MONITORING_LAYER = "monitoring"


def conflicting_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that still have conflicting rows after staging, and the differing columns."""
    return audits.find_conflicting_keys(InputFolder(spark, data_dir))
