"""Keys, event types, states and table schemas shared by all jobs."""

# IDs are not unique across installations and tenants, so every key starts with the instance.
ACCOUNT_KEY = ["instance", "account_id"]
AGENT_KEY = ["instance", "user_id"]
CONTACT_KEY = [*ACCOUNT_KEY, "contact_id"]
CONVERSATION_KEY = [*ACCOUNT_KEY, "conversation_id"]
CONVERSATION_INBOX_KEY = [*CONVERSATION_KEY, "inbox_id"]
EVENT_KEY = [*ACCOUNT_KEY, "event_id"]

# Lifecycle event types emitted by the help desk.
CREATED = "conversation_created"
ASSIGNED = "conversation_assignment_changed"
RESOLVED = "conversation_resolved"
OPENED = "conversation_opened"
EVENT_TYPES = [CREATED, ASSIGNED, RESOLVED, OPENED]


class State:
    """The state of a conversation between two consecutive events."""

    TERMINAL = "terminal"
    RESOLVED = "resolved"
    QUEUE = "queue"
    AI = "ai_service"
    HUMAN = "human_service"
    UNKNOWN = "unknown_assignee_service"


SERVICE_STATES = [State.AI, State.HUMAN, State.UNKNOWN]
ACTIVE_STATES = [State.QUEUE, *SERVICE_STATES]

# The leading descriptive columns of every per-conversation table.
CONTEXT_COLUMNS = [
    "instance",
    "account_id",
    "account_name",
    "timezone",
    "inbox_id",
    "inbox_name",
    "team_name",
    "conversation_id",
    "display_id",
    "current_status",
    "resolution_level",
]

# Schemas of the four help desk exports. Timestamps arrive as strings.
RAW_ACCOUNTS = """
    instance bigint, account_id bigint, account_name string, timezone string,
    business_open_hour int, business_close_hour int
"""
RAW_AGENTS = """
    id bigint, account_id bigint, instance bigint, user_id bigint, agent_name string,
    agent_role string, created_at string, updated_at string, active_at string,
    auto_offline boolean, is_ai_agent boolean
"""
RAW_CONVERSATIONS = """
    id bigint, instance bigint, account_id bigint, inbox_id bigint, inbox_name string,
    team_name string, assignee_id bigint, display_id bigint, contact_id bigint,
    contact_inbox_id bigint, status string, cached_label_list string, resolution_level string,
    uuid string, created_at string, updated_at string, contact_last_seen_at string,
    agent_last_seen_at string, assignee_last_seen_at string, first_reply_created_at string,
    first_human_reply_created_at string
"""
RAW_EVENTS = """
    id bigint, event_type string, account_id bigint, inbox_id bigint, user_id bigint,
    conversation_id bigint, created_at string, updated_at string, instance bigint
"""

STAGED_CONVERSATIONS = """
    conversation_id bigint, instance bigint, account_id bigint, inbox_id bigint, inbox_name string,
    team_name string, current_assignee_id bigint, display_id bigint, contact_id bigint,
    contact_inbox_id bigint, status string, cached_label_list string, resolution_level string,
    conversation_uuid string, created_at_utc timestamp_ntz, updated_at_utc timestamp_ntz,
    contact_last_seen_at_utc timestamp_ntz, agent_last_seen_at_utc timestamp_ntz,
    assignee_last_seen_at_utc timestamp_ntz, first_reply_created_at_utc timestamp_ntz,
    first_human_reply_created_at_utc timestamp_ntz
"""
STAGED_EVENTS = """
    event_id bigint, event_type string, account_id bigint, inbox_id bigint, user_id bigint,
    conversation_id bigint, created_at_utc timestamp_ntz, updated_at_utc timestamp_ntz,
    instance bigint
"""
SERVICE_TIME_METRICS = """
    instance bigint, account_id bigint, account_name string, timezone string, inbox_id bigint,
    inbox_name string, team_name string, conversation_id bigint, display_id bigint,
    current_status string, resolution_level string, created_at_utc timestamp_ntz,
    first_resolved_at_utc timestamp_ntz, last_resolved_at_utc timestamp_ntz,
    first_reply_created_at_utc timestamp_ntz, first_human_reply_created_at_utc timestamp_ntz,
    has_events boolean, has_created_event boolean, has_resolution_event boolean,
    is_resolved boolean, was_reopened boolean, reopened_count bigint, resolved_event_count bigint,
    resolution_time_minutes double, first_resolution_time_minutes double, queue_minutes double,
    service_minutes double, ai_service_minutes double, human_service_minutes double,
    unknown_service_minutes double, first_reply_time_minutes double,
    first_human_reply_time_minutes double, has_data_quality_issue boolean
"""
HUMAN_ESCALATION_METRICS = """
    instance bigint, account_id bigint, account_name string, timezone string, inbox_id bigint,
    inbox_name string, team_name string, conversation_id bigint, display_id bigint,
    current_status string, resolution_level string, created_at_utc timestamp_ntz,
    first_human_assignee_id bigint, first_human_assignee_name string,
    first_human_assigned_at_utc timestamp_ntz, first_human_reply_created_at_utc timestamp_ntz,
    human_wait_until_first_reply_minutes double, minutes_until_human_assignment double,
    resolution_time_minutes double, queue_minutes double, human_service_minutes double,
    ai_service_minutes double, was_reopened boolean, has_data_quality_issue boolean,
    has_first_human_reply boolean, has_human_reply_before_assignment boolean
"""


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string, in order."""
    return [column.split()[0] for column in schema.split(",")]
