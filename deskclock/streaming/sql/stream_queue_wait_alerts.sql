SELECT
    instance, account_id, conversation_id, event_id,
    event_at_utc AS queued_at_utc,
    next_event_at_utc AS ended_at_utc,
    date_diff('second', event_at_utc, coalesce(next_event_at_utc, max(event_at_utc) OVER ())) / 60
        AS wait_minutes
FROM conversation_event_timeline
WHERE conversation_id IS NOT NULL
QUALIFY user_id IS NULL AND event_type IS DISTINCT FROM 'conversation_resolved'
    AND wait_minutes > 30
