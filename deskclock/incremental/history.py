"""SCD Type 2 history of each conversation's status, team, assignee and resolution level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskclock.marts import staging
from deskclock.operators.keys import deduplicate_by_precedence
from deskclock.operators.ordered import OrderedGroups, lead_value, position, lag_value
from deskclock.operators.skew import HotKeys
from deskclock.schema import CONVERSATION_KEY, STAGED_CONVERSATIONS, column_names
from deskclock.storage.scratch import materialize
from deskclock.storage.store import Table, TableStore, partition_by_id_range

TRACKED_COLUMNS = ["status", "team_name", "current_assignee_id", "resolution_level"]

# Store snapshots as well as versions: a late-arriving snapshot can split a version, and the
# rebuild needs the snapshots that had been collapsed into that version.
SNAPSHOTS = Table(
    "conversation_snapshots",
    f"{STAGED_CONVERSATIONS}, batch_no int",
    partition_by_id_range("conversation_id"),
)
HISTORY = Table(
    "conversation_status_history",
    """
    instance bigint, account_id bigint, conversation_id bigint, version_no bigint, status string,
    team_name string, current_assignee_id bigint, resolution_level string,
    valid_from_utc timestamp_ntz, valid_to_utc timestamp_ntz, is_current boolean
    """,
    partition_by_id_range("conversation_id"),
    key=CONVERSATION_KEY,
)


def versions(snapshots: DataFrame) -> DataFrame:
    """Collapse consecutive timestamped snapshots with equal tracked columns into one version row."""
    snapshot_key = [*CONVERSATION_KEY, "updated_at_utc"]
    precedence = staging.get_version_precedence(
        staging.CONVERSATIONS, snapshots, snapshot_key
    )
    deduplicated = deduplicate_by_precedence(
        snapshots, snapshot_key, precedence
    ).select(*snapshot_key, *TRACKED_COLUMNS)
    tracked_values = F.struct(*TRACKED_COLUMNS)
    hot_keys = HotKeys.detect(snapshots, CONVERSATION_KEY)
    return (
        OrderedGroups.of(deduplicated, CONVERSATION_KEY, ["updated_at_utc"], hot_keys)
        .scan(before=lag_value(tracked_values))
        .where(~F.equal_null("before", tracked_values))
        .scan(version_no=position(), valid_to_utc=lead_value("updated_at_utc"))
        .with_columns(
            valid_from_utc=F.col("updated_at_utc"), is_current=F.isnull("valid_to_utc")
        )
        .rows.select(*column_names(HISTORY.layout))
    )


def merge_history(store: TableStore, new_snapshots: DataFrame) -> None:
    """Append the new snapshots, then rebuild and upsert the affected conversations' history."""
    is_initial_load = store.is_empty(SNAPSHOTS)
    snapshots = store.append(
        SNAPSHOTS, new_snapshots.where(F.isnotnull("updated_at_utc"))
    )
    if not is_initial_load:
        snapshots = materialize(store.lookup(SNAPSHOTS, snapshots, CONVERSATION_KEY))
    store.upsert(HISTORY, versions(snapshots))
