"""Training and scoring jobs over a directory of exports.

Each job trains on data before a cutoff and scores data after it. It writes its model and a
``quality`` table under ``output`` (scratch space by default) and logs the quality metrics.
"""

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskclock.functions.times import time_literal
from deskclock.models import features, forecast, predictors, profiles
from deskclock.schema import CONVERSATION_KEY
from deskclock.storage.files import join
from deskclock.storage.warehouse import StoredLayer, Warehouse

logger = logging.getLogger(__name__)

SCORING_START = datetime(2025, 4, 1)
FORECAST_START = date(2025, 4, 17)
MODEL_FOLDER = "model"


def _write_quality_metrics(layer: StoredLayer, quality_df: DataFrame) -> None:
    logger.info(
        "%s: %s", layer.path, layer.write("quality", quality_df).first().asDict()
    )
