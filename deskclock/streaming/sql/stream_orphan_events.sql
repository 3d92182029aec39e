SELECT
    instance, account_id, conversation_id,
    count(*) AS orphan_events,
    min(created_at_utc) AS first_event_at_utc,
    max(created_at_utc) AS last_event_at_utc
FROM orphaned_events
GROUP BY instance, account_id, conversation_id
