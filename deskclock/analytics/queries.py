"""Analytics jobs that run directly on a folder of exports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deskclock.analytics import (
    business_hours,
    contacts,
    dashboards,
    fairness,
    flow,
    network,
    sketches,
    staffing,
    trends,
    workload,
)
from deskclock.storage.warehouse import Warehouse

# Timestamp of the full export; open conversations are measured up to this time by default.
EXPORT_TIME = datetime(2025, 5, 1)
BACKLOG_MOMENT = datetime(2025, 4, 1)
SKETCH_LAYER = "sketches"
