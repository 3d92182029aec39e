"""Queries that build each core table directly from an export directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskclock.marts import catalog, escalation, journey, reports, service, staging
from deskclock.marts.measures import aggregate_measures
from deskclock.operators.keys import union_all, union_with_label
from deskclock.schema import CONVERSATION_KEY

# Fact columns needed for insights and charts: labels, and inputs to the averages used for ranking.
_RANKING_INPUT_COLUMNS = (
    """account_id account_name team_name resolution_level resolution_time_minutes
    human_service_minutes first_human_assignee_id first_human_assigned_at_utc
    first_human_reply_created_at_utc""".split()
)
