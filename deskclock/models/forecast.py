"""Daily forecast of new conversations per account: level x weekly seasonality x trend.

Most accounts are too small to estimate their own seasonality or trend, so both are pooled across
all accounts. An account's own seasonality gains weight as its volume grows.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from deskclock.schema import ACCOUNT_KEY, CONVERSATION_KEY
from deskclock.storage.scratch import materialize

DAYS_PER_WEEK = 7
# Half-life of the exponential decay weights used to estimate level, seasonality and trend.
HALF_LIFE_DAYS = 60
# A day is an outage if it is far below its weekday's median, by both ratio and standard deviations.
OUTAGE_VOLUME_RATIO = 0.5
OUTAGE_STDDEV_THRESHOLD = 3
# Conversations per weekday at which account and global seasonality are weighted equally.
SEASONALITY_PRIOR = 50


def compute_daily_volume(conversations: DataFrame) -> DataFrame:
    """Count new conversations per account and UTC ``day``, each once on its earliest date."""
    first_day = F.min("created_at_utc").cast("date").alias("day")
    creation_dates = (
        conversations.groupBy(*CONVERSATION_KEY)
        .agg(first_day)
        .where(F.isnotnull("day"))
    )
    return creation_dates.groupBy(*ACCOUNT_KEY, "day").agg(F.count("*").alias("volume"))


def forecast_volume(volumes: DataFrame, start: date, horizon_days: int) -> DataFrame:
    """Forecast ``horizon_days`` days from ``start``, fitting only on earlier days.

    Each row includes the actual count and a seasonal naive baseline: the same weekday in the last
    week before ``start``. ``volumes`` is read twice, so it should be materialized.
    """
    day, volume = F.col("day"), F.col("volume")
    date_spine = (
        volumes.where(day < F.lit(start))
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.explode(
                F.sequence(F.min(day), F.lit(start + timedelta(horizon_days - 1)))
            ).alias("day")
        )
    )
    series = materialize(
        date_spine.join(volumes, [*ACCOUNT_KEY, "day"], "left")
        .fillna(0, "volume")
        .withColumns(
            {"offset": F.datediff(day, F.lit(start)), "weekday": F.weekday(day)}
        )
    )

    account_window = Window.partitionBy(*ACCOUNT_KEY)
    weekday_window = Window.partitionBy(*ACCOUNT_KEY, "weekday")
    observed = F.sum(F.col("weight") * volume)
    expected = F.sum(F.col("weight") * F.col("common"))
    level = F.zeroifnull(
        F.try_divide(observed.over(account_window), expected.over(account_window))
    )
    account_seasonality = (observed.over(weekday_window) + SEASONALITY_PRIOR) / (
        level * expected.over(weekday_window) + SEASONALITY_PRIOR
    )
    last_week_volume = F.when(
        F.col("offset").between(-DAYS_PER_WEEK, -1), volume
    ).otherwise(0)
    return (
        series.join(_compute_global_pattern(series), "offset")
        .select(
            *ACCOUNT_KEY,
            day.alias("forecast_date"),
            volume.alias("actual_conversations"),
            F.sum(last_week_volume)
            .over(weekday_window)
            .alias("baseline_conversations"),
            (level * account_seasonality * F.col("common")).alias(
                "forecast_conversations"
            ),
        )
        .where(F.col("forecast_date") >= F.lit(start))
    )


def evaluate_forecast(forecasts: DataFrame) -> DataFrame:
    """Return one row with the sum of squared errors for the forecast and the baseline."""

    def sum_squared_error(prediction_col: str) -> Column:
        return F.sum(F.pow(F.col(prediction_col) - F.col("actual_conversations"), 2))

    return forecasts.agg(
        F.count("*").alias("scored_cases"),
        sum_squared_error("forecast_conversations").alias("error"),
        sum_squared_error("baseline_conversations").alias("baseline_error"),
    )


def _compute_global_pattern(series: DataFrame) -> DataFrame:
    """Return each day's expected volume across all accounts and its training ``weight``.

    The windows process one row per calendar day, regardless of account and conversation counts.
    """
    offset = F.col("offset")
    total = F.col("total")
    weight = F.col("weight")
    weekday_window = Window.partitionBy("weekday")
    global_window = Window.partitionBy()

    def weighted_mean(value: Column, window: WindowSpec) -> Column:
        total_weight = F.sum(F.when(value.isNotNull(), weight))
        return F.try_divide(
            F.sum(weight * value).over(window), total_weight.over(window)
        )

    # Weighted median: the smallest volume whose cumulative weight reaches half the total weight.
    is_upper_half = 2 * F.sum(weight).over(weekday_window.orderBy(total)) >= F.sum(
        weight
    ).over(weekday_window)
    median = F.min(F.when(F.col("is_upper_half"), total)).over(weekday_window)
    is_outage = total < F.least(
        OUTAGE_VOLUME_RATIO * median, median - OUTAGE_STDDEV_THRESHOLD * F.sqrt(median)
    )
    relative_residual = F.try_divide(total, "rhythm") - 1
    centered_offset = F.col("lapse")
    slope = F.try_divide(
        weighted_mean(relative_residual * centered_offset, global_window),
        weighted_mean(centered_offset * centered_offset, global_window),
    )
    expected_volume = F.greatest(
        F.col("rhythm") * (1 + F.zeroifnull(slope * centered_offset)), F.lit(0.0)
    )
    return (
        series.groupBy("offset", "weekday")
        .agg(F.sum(F.when(offset < 0, F.col("volume"))).alias("total"))
        .withColumn(
            "weight", F.when(offset < 0, F.pow(2, offset / HALF_LIFE_DAYS)).otherwise(0)
        )
        .withColumn("is_upper_half", is_upper_half)
        .withColumn("weight", F.when(is_outage, 0).otherwise(weight))
        .withColumn(
            "rhythm",
            F.coalesce(
                weighted_mean(total, weekday_window),
                weighted_mean(total, global_window),
            ),
        )
        .withColumn("lapse", offset - weighted_mean(offset, weekday_window))
        .select(offset, weight, expected_volume.alias("common"))
    )
