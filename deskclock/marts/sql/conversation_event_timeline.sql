SELECT
    event_id, instance, account_id, inbox_id, conversation_id, event_type, user_id,
    created_at_utc AS event_at_utc,
    row_number() OVER journey AS event_sequence,
    lead(created_at_utc) OVER journey AS next_event_at_utc,
    lead(event_type) OVER journey AS next_event_type
FROM stg_conversation_events
WINDOW journey AS (
    PARTITION BY instance, account_id, conversation_id
    ORDER BY created_at_utc, event_id, event_type, user_id, inbox_id
)
