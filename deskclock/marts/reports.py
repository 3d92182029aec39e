"""Stakeholder reports: ranked tables rounded to two decimals, key insights and chart data.

Rankings sort on the rounded value and break ties by name and ID, so row order is deterministic.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from deskclock.functions.numbers import format_decimal, round_two_decimals
from deskclock.marts.escalation import MEAN_WAIT_COLUMN, MEDIAN_WAIT_COLUMN
from deskclock.marts.service import all_measures_except
from deskclock.operators.keys import union_all

FULL_BAR_WIDTH = 100
MIN_BAR_WIDTH = 2


@dataclass(frozen=True)
class Report:
    """Defines the output columns and sort order of a report over a rollup."""

    name: str
    labels: Sequence[str]
    measures: Sequence[str]
    ranked_by: str | None = None
    then_by: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        return [*self.labels, *self.measures]

    def table(self, rollup_df: DataFrame, limit: int | None = None) -> DataFrame:
        """Return the sorted report rows, optionally only the first ``limit``."""
        return self._first_rows(rollup_df, limit).select(*self.columns)

    def numbered(self, rollup_df: DataFrame, limit: int | None = None) -> DataFrame:
        """Return :meth:`table` with a ``row_no`` column. Intended for page-sized results only."""
        row_number = F.row_number().over(Window.orderBy(*self._order()))
        return self._first_rows(rollup_df, limit).select(
            row_number.alias("row_no"), *self.columns
        )

    def _order(self) -> list[Column]:
        ranking = [F.desc_nulls_last(self.ranked_by)] if self.ranked_by else []
        return [*ranking, *map(F.asc_nulls_last, self.then_by)]

    def _first_rows(self, rollup_df: DataFrame, limit: int | None) -> DataFrame:
        double_cols = [
            name for name in self.measures if _is_double_column(rollup_df, name)
        ]
        df = rollup_df.withColumns(
            {name: round_two_decimals(name) for name in double_cols}
        )
        if sort_cols := self._order():
            df = df.orderBy(*sort_cols)
        return df.limit(limit) if limit else df


KPIS = Report(
    "report_kpis",
    labels=[],
    measures=all_measures_except(
        "median_resolution_time_minutes", "avg_first_human_reply_time_minutes"
    ),
)
RESOLUTION_LEVEL = Report(
    "report_resolution_level",
    labels=["resolution_level"],
    measures=all_measures_except(
        "avg_service_minutes", "conversations_with_quality_issue"
    ),
    then_by=["resolution_level"],
)
ACCOUNT_RANKING = Report(
    "report_account_ranking",
    labels=["account_name"],
    measures=[
        "conversations",
        "resolved_conversations",
        "avg_resolution_time_minutes",
        "avg_queue_minutes",
        "avg_ai_service_minutes",
        "avg_human_service_minutes",
        "conversations_with_quality_issue",
    ],
    ranked_by="avg_resolution_time_minutes",
    then_by=["account_name", "account_id"],
)
ACCOUNT_SUMMARY = replace(ACCOUNT_RANKING, name="account_summary", ranked_by=None)
HUMAN_WAIT_BY_TEAM = Report(
    "report_human_wait_by_team",
    labels=["account_name", "team_name"],
    measures=[
        "escalated_conversations",
        MEAN_WAIT_COLUMN,
        MEDIAN_WAIT_COLUMN,
        "avg_minutes_until_human_assignment",
        "avg_resolution_time_minutes",
    ],
    ranked_by=MEAN_WAIT_COLUMN,
    then_by=["account_name", "team_name", "account_id"],
)
HUMAN_WAIT_BY_AGENT = Report(
    "report_human_wait_by_agent",
    labels=["instance", "agent_user_id", "agent_name"],
    measures=[
        "escalated_conversations",
        "escalated_conversations_with_human_reply",
        MEAN_WAIT_COLUMN,
        MEDIAN_WAIT_COLUMN,
        "avg_minutes_until_human_assignment",
        "conversations_with_quality_issue",
    ],
    ranked_by=MEAN_WAIT_COLUMN,
    then_by=["instance", "agent_user_id"],
)
SLOWEST_TEAMS = replace(
    HUMAN_WAIT_BY_TEAM,
    name="team_escalation_top",
    measures=[
        name for name in HUMAN_WAIT_BY_TEAM.measures if name != MEDIAN_WAIT_COLUMN
    ],
)


@dataclass(frozen=True)
class Insight:
    """A fixed title and a text template whose ``{column}`` placeholders are filled from the data."""

    title: str
    text: str


@dataclass(frozen=True)
class InsightTemplates:
    """Templates for the three key insights.

    ``level_gap`` can reference ``{n1}`` and ``{n2}``, the average human service minutes per level.
    ``slowest_account`` and ``longest_wait`` can reference the columns of :data:`ACCOUNT_RANKING`
    and :data:`SLOWEST_TEAMS`, respectively.
    """

    level_gap: Insight = Insight(
        "N2 needs much more human service than N1",
        "N2 averages {n2} min of human service vs {n1} min in N1.",
    )
    slowest_account: Insight = Insight(
        "Account with the longest mean resolution time",
        "{account_name} averages {avg_resolution_time_minutes} min.",
    )
    longest_wait: Insight = Insight(
        "Longest wait after human escalation",
        "{account_name} / {team_name} averages {avg_human_wait_until_first_reply_minutes} min"
        " to the first human reply.",
    )


DEFAULT_INSIGHT_TEMPLATES = InsightTemplates()


def build_key_insights(
    by_level: DataFrame,
    by_account: DataFrame,
    escalation_by_team: DataFrame,
    templates: InsightTemplates = DEFAULT_INSIGHT_TEMPLATES,
) -> DataFrame:
    """Render key insights. A null placeholder gives null text; an empty ranking gives no row."""
    human_minutes = round_two_decimals("avg_human_service_minutes")
    level = F.col("resolution_level")
    minutes_by_level = by_level.agg(
        *[
            F.max(F.when(level == name, human_minutes)).alias(name)
            for name in ("n1", "n2")
        ]
    )
    insight_inputs = [
        (templates.level_gap, minutes_by_level),
        (templates.slowest_account, ACCOUNT_RANKING.table(by_account, limit=1)),
        (templates.longest_wait, SLOWEST_TEAMS.table(escalation_by_team, limit=1)),
    ]
    rendered = [
        df.select(
            F.lit(order).alias("insight_order"),
            F.lit(insight.title).alias("insight_title"),
            _render_template(insight.text, df).alias("insight_text"),
        )
        for order, (insight, df) in enumerate(insight_inputs, start=1)
    ]
    return union_all(rendered).orderBy("insight_order").limit(len(rendered))


def build_ranked_bars(
    report: Report, rollup_df: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Build bar chart data from the report's top non-null values, scaling widths to the maximum."""
    top_df = report.numbered(rollup_df.where(F.isnotnull(report.ranked_by)), limit)
    value = F.col(report.ranked_by)
    max_value = F.max(value).over(Window.partitionBy())
    scale = F.when(max_value == 0, 1.0).otherwise(max_value)
    width = F.greatest(
        (value / scale * FULL_BAR_WIDTH).cast("bigint"), F.lit(MIN_BAR_WIDTH)
    )
    return top_df.select(
        F.col("row_no").alias("bar_no"),
        F.col(label_col).alias("label"),
        value.alias("bar_value"),
        width.alias("bar_width"),
    )


def format_display_cells(
    report: Report, rollup_df: DataFrame, limit: int | None = None
) -> DataFrame:
    """Unpivot the top report rows into formatted cells: ``1,234.50``, ``1234``, or ``-`` for null."""
    report_df = report.numbered(rollup_df, limit)

    def format_cell(name: str) -> Column:
        text = (
            F.format_number(name, 2)
            if _is_double_column(report_df, name)
            else F.col(name).cast("string")
        )
        return F.coalesce(text, F.lit("-")).alias(name)

    cells = report_df.select(
        F.lit(report.name).alias("report_name"),
        "row_no",
        *map(format_cell, report.columns),
    )
    return cells.unpivot(
        ["report_name", "row_no"], report.columns, "column_name", "cell"
    )


def _is_double_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, DoubleType)


def _render_template(template: str, df: DataFrame) -> Column:
    def format_value(name: str) -> Column:
        return (
            format_decimal(name)
            if _is_double_column(df, name)
            else F.col(name).cast("string")
        )

    parts = re.split(r"\{(\w+)\}", template)
    return F.concat(
        *[format_value(part) if i % 2 else F.lit(part) for i, part in enumerate(parts)]
    )
