"""Period-over-period analysis of the headline metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskclock.analytics.dashboards import DEFAULT_TARGETS, TEAM_KEY, SlaTarget
from deskclock.functions.times import MINUTE, start_of_month, minutes_to_seconds
from deskclock.schema import ACCOUNT_KEY

# Alert when a day's breach rate is ALERT_SIGMA_THRESHOLD standard errors above the trailing baseline.
BASELINE_DAYS = 28
MIN_BASELINE_CONVERSATIONS = 30
ALERT_SIGMA_THRESHOLD = 3


def resolution_time_changes(metrics: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in each account's mean resolution time by team.

    ``speed_effect_minutes`` comes from changes in the team's own mean, and ``mix_effect_minutes``
    from volume shifting to or from a team whose mean differs from the account's. Across an
    account's teams, the two sum to ``account_change_minutes``. A month is included only if the
    account has conversations in both that month and the previous one.
    """

    def avg_minutes(scope: str, period: str) -> Column:
        return F.try_divide(
            f"{scope}_seconds_{period}", F.col(f"{scope}_count_{period}") * MINUTE
        )

    def team_share(period: str) -> Column:
        return F.try_divide(f"team_count_{period}", f"account_count_{period}")

    team_current = avg_minutes("team", "now")
    team_previous = avg_minutes("team", "before")
    account_current = avg_minutes("account", "now")
    account_previous = avg_minutes("account", "before")
    team_midpoint = F.coalesce(
        (team_current + team_previous) / 2, team_current, team_previous
    )
    account_midpoint = (account_current + account_previous) / 2
    speed_effect = (
        F.zeroifnull(team_current - team_previous)
        * (team_share("now") + team_share("before"))
        / 2
    )
    mix_effect = (team_share("now") - team_share("before")) * (
        team_midpoint - account_midpoint
    )
    monthly_totals = _with_previous_month(metrics)
    return monthly_totals.where(
        "account_count_now > 0 and account_count_before > 0"
    ).select(
        *ACCOUNT_KEY,
        "month",
        "team_name",
        F.col("team_count_before").alias("conversations_before"),
        F.col("team_count_now").alias("conversations"),
        team_previous.alias("avg_minutes_before"),
        team_current.alias("avg_minutes"),
        speed_effect.alias("speed_effect_minutes"),
        mix_effect.alias("mix_effect_minutes"),
        (account_current - account_previous).alias("account_change_minutes"),
    )


def _with_previous_month(metrics: DataFrame) -> DataFrame:
    """Aggregate current- and previous-month counts and seconds for each team and its account."""
    created_month = start_of_month("created_at_utc").alias("own_month")
    total_seconds = F.sum(minutes_to_seconds("resolution_time_minutes"))
    totals = {
        f"{measure}_{period}": F.sum(
            F.when(F.col("age") == month_offset, F.col(measure)).otherwise(0)
        )
        for measure in ("count", "seconds")
        for month_offset, period in enumerate(["now", "before"])
    }
    account_window = Window.partitionBy(*ACCOUNT_KEY, "month")
    return (
        metrics.dropna(subset=["created_at_utc", "resolution_time_minutes"])
        .groupBy(*TEAM_KEY, created_month)
        .agg(F.count("*").alias("count"), total_seconds.alias("seconds"))
        .withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy(*TEAM_KEY, F.add_months("own_month", "age").alias("month"))
        .agg(*[total.alias(f"team_{name}") for name, total in totals.items()])
        .withColumns(
            {
                f"account_{name}": F.sum(f"team_{name}").over(account_window)
                for name in totals
            }
        )
    )


def daily_sla_alerts(
    metrics: DataFrame, target: SlaTarget = DEFAULT_TARGETS["first_reply"]
) -> DataFrame:
    """Build a control chart of each account's daily breach rate against its trailing four weeks.

    The upper limit widens on low-volume days and allows one extra breach, so a single breach never
    triggers an alert.
    """
    created_date = F.col("created_at_utc").cast("date").alias("created_date")
    daily_counts = (
        metrics.dropna(subset=["created_at_utc", target.duration])
        .groupBy(*ACCOUNT_KEY, created_date)
        .agg(
            F.count("*").alias("measured"),
            F.count_if(F.col(target.duration) > target.allowed_minutes).alias(
                "breached"
            ),
        )
    )
    baseline_window = (
        Window.partitionBy(*ACCOUNT_KEY)
        .orderBy(F.unix_date("created_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    baseline_count = F.sum("measured").over(baseline_window)
    baseline = F.when(
        baseline_count >= MIN_BASELINE_CONVERSATIONS,
        F.sum("breached").over(baseline_window) / baseline_count,
    )
    usual_rate = F.col("usual_rate")
    measured = F.col("measured")
    upper_limit = (
        usual_rate
        + ALERT_SIGMA_THRESHOLD * F.sqrt(usual_rate * (1 - usual_rate) / measured)
        + 1 / measured
    )
    return (
        daily_counts.withColumn("breach_rate", F.col("breached") / measured)
        .withColumn("usual_rate", baseline)
        .withColumn("upper_limit", upper_limit)
        .withColumn("is_alert", (F.col("breach_rate") > upper_limit).eqNullSafe(True))
    )
