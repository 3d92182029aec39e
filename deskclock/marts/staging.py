"""Type casting and cleaning for the four raw exports.

Export columns may be strings or already typed. Integer identifiers and flags are parsed strictly:
an invalid value fails the job. Invalid timestamps and optional ids become null.
Deduplication runs after cleaning, so rows that differ only in padding or case are duplicates.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from deskclock.errors import MissingInputError
from deskclock.functions.numbers import parse_integer
from deskclock.functions.text import empty_to_null, keyword, trim_spaces
from deskclock.functions.times import from_epoch, parse_time
from deskclock.operators.keys import deduplicate_by_precedence
from deskclock.schema import CONVERSATION_KEY, EVENT_KEY

CleaningRule = Callable[[StructField], Column]


def _cast_to_string(field: StructField) -> Column | str:
    is_string = isinstance(field.dataType, StringType)
    return field.name if is_string else F.col(field.name).cast("string")


def _raise_if_unparsed(parsed: Column, field: StructField, expected: str) -> Column:
    raw_text = _cast_to_string(field)
    message = F.concat(
        F.lit(f"column '{field.name}' needs {expected}, not: "), raw_text
    )
    return F.coalesce(parsed, F.when(F.length(raw_text) > 0, F.raise_error(message)))


def optional_id(field: StructField) -> Column:
    """Parse a numeric or string column as a 64-bit id; invalid values become null."""
    column = F.col(field.name)
    if isinstance(field.dataType, LongType):
        return column
    if isinstance(field.dataType, IntegralType):
        return column.cast("bigint")
    if isinstance(field.dataType, FloatType | DoubleType):
        return F.rint(column).try_cast("bigint")
    return parse_integer(_cast_to_string(field))


def strict_id(field: StructField) -> Column:
    """Parse an id, allowing null or empty values but raising on invalid ones."""
    parsed = optional_id(field)
    is_integral = isinstance(field.dataType, IntegralType)
    return parsed if is_integral else _raise_if_unparsed(parsed, field, "an integer")


def strict_hour(field: StructField) -> Column:
    """Parse an hour of the day, allowing null or empty values but raising on unparseable ones."""
    if isinstance(field.dataType, IntegerType):
        return F.col(field.name)
    return _raise_if_unparsed(optional_id(field).try_cast("int"), field, "an integer")


def strict_flag(field: StructField) -> Column:
    """Parse a boolean, allowing null or empty values but raising on invalid ones."""
    if isinstance(field.dataType, BooleanType):
        return F.col(field.name)
    return _raise_if_unparsed(
        F.col(field.name).try_cast("boolean"), field, "true or false"
    )


def name_text(field: StructField) -> Column:
    """Trim text; blank values become empty strings."""
    return trim_spaces(_cast_to_string(field))


def keyword_text(field: StructField) -> Column:
    """Trim and lowercase text; blank values become empty strings."""
    return keyword(_cast_to_string(field))


def optional_text(field: StructField) -> Column:
    """Trim text; blank values become null."""
    return empty_to_null(name_text(field))


def optional_keyword(field: StructField) -> Column:
    """Trim and lowercase text; blank values become null."""
    return empty_to_null(keyword_text(field))


def utc_time(field: StructField) -> Column:
    """Parse a column as a UTC timestamp; invalid values become null."""
    if isinstance(field.dataType, TimestampNTZType):
        return F.col(field.name)
    if isinstance(field.dataType, TimestampType):
        return from_epoch(F.unix_micros(field.name), "MICROSECOND")
    return parse_time(_cast_to_string(field))


@dataclass(frozen=True)
class ExportSpec:
    """A raw table and the mapping from each staged column to its source column and rule."""

    table: str
    columns: Mapping[str, tuple[str, CleaningRule]]

    @property
    def strict_columns(self) -> list[str]:
        """The source columns in which an unparseable value fails the job."""
        strict_rules = strict_id, strict_hour, strict_flag
        return [
            source for source, rule in self.columns.values() if rule in strict_rules
        ]

    def require_columns(self, raw_df: DataFrame) -> None:
        """Raise ``MissingInputError`` listing any missing source columns (case-insensitive)."""
        present = {name.lower() for name in raw_df.columns}
        missing = [
            source for source, _ in self.columns.values() if source not in present
        ]
        if missing:
            raise MissingInputError(
                f"table '{self.table}' lacks the columns {', '.join(missing)}"
            )

    def clean(self, raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return the staged columns followed by ``passthrough_cols``.

        Supports streaming DataFrames and does not deduplicate.
        """
        self.require_columns(raw_df)
        fields = {field.name.lower(): field for field in raw_df.schema}
        staged = [
            rule(fields[source]).alias(name)
            for name, (source, rule) in self.columns.items()
        ]
        return raw_df.select(*staged, *passthrough_cols)


def _map_same_name_columns(
    rule: CleaningRule, *names: str
) -> dict[str, tuple[str, CleaningRule]]:
    return {name: (name, rule) for name in names}


def _map_timestamp_columns(*names: str) -> dict[str, tuple[str, CleaningRule]]:
    return {f"{name}_utc": (name, utc_time) for name in names}


ACCOUNTS = ExportSpec(
    "accounts",
    {
        **_map_same_name_columns(strict_id, "instance", "account_id"),
        **_map_same_name_columns(name_text, "account_name", "timezone"),
        **_map_same_name_columns(
            strict_hour, "business_open_hour", "business_close_hour"
        ),
    },
)
AGENTS = ExportSpec(
    "agents",
    {
        "agent_record_id": ("id", strict_id),
        **_map_same_name_columns(optional_id, "account_id"),
        **_map_same_name_columns(strict_id, "instance", "user_id"),
        **_map_same_name_columns(name_text, "agent_name"),
        **_map_same_name_columns(keyword_text, "agent_role"),
        **_map_timestamp_columns("created_at", "updated_at", "active_at"),
        **_map_same_name_columns(strict_flag, "auto_offline", "is_ai_agent"),
    },
)
CONVERSATIONS = ExportSpec(
    "support_conversations",
    {
        "conversation_id": ("id", strict_id),
        **_map_same_name_columns(strict_id, "instance", "account_id", "inbox_id"),
        **_map_same_name_columns(name_text, "inbox_name", "team_name"),
        "current_assignee_id": ("assignee_id", optional_id),
        **_map_same_name_columns(
            strict_id, "display_id", "contact_id", "contact_inbox_id"
        ),
        **_map_same_name_columns(keyword_text, "status"),
        **_map_same_name_columns(optional_text, "cached_label_list"),
        **_map_same_name_columns(optional_keyword, "resolution_level"),
        "conversation_uuid": ("uuid", name_text),
        **_map_timestamp_columns("created_at", "updated_at"),
        **_map_timestamp_columns(
            "contact_last_seen_at", "agent_last_seen_at", "assignee_last_seen_at"
        ),
        **_map_timestamp_columns(
            "first_reply_created_at", "first_human_reply_created_at"
        ),
    },
)
EVENTS = ExportSpec(
    "conversation_events",
    {
        "event_id": ("id", strict_id),
        **_map_same_name_columns(keyword_text, "event_type"),
        **_map_same_name_columns(strict_id, "account_id", "inbox_id"),
        **_map_same_name_columns(optional_id, "user_id"),
        **_map_same_name_columns(strict_id, "conversation_id"),
        **_map_timestamp_columns("created_at", "updated_at"),
        **_map_same_name_columns(strict_id, "instance"),
    },
)
EXPORTS = [ACCOUNTS, AGENTS, CONVERSATIONS, EVENTS]


def get_version_precedence(
    export: ExportSpec, df: DataFrame, key_cols: list[str]
) -> list[str]:
    """Return the columns that rank a key's versions: update time, batch number, then the rest.

    The remaining columns are only tie-breakers that make the result independent of row order.
    """
    recency_cols = [
        "updated_at_utc",
        *(["batch_no"] if "batch_no" in df.columns else []),
    ]
    return [
        name
        for name in dict.fromkeys([*recency_cols, *export.columns])
        if name not in key_cols
    ]


def get_latest_snapshots(conversations: DataFrame, *partition_cols: str) -> DataFrame:
    """Deduplicate cleaned snapshots, keeping the latest version of each conversation.

    If the input is already partitioned by columns derived from the key, pass them as
    ``partition_cols`` to avoid another shuffle.
    """
    precedence = get_version_precedence(CONVERSATIONS, conversations, CONVERSATION_KEY)
    return deduplicate_by_precedence(
        conversations, [*partition_cols, *CONVERSATION_KEY], precedence
    )


def get_latest_events(events: DataFrame, *partition_cols: str) -> DataFrame:
    """Return the latest version of each cleaned event; see :func:`get_latest_snapshots`."""
    precedence = get_version_precedence(EVENTS, events, EVENT_KEY)
    return deduplicate_by_precedence(events, [*partition_cols, *EVENT_KEY], precedence)
