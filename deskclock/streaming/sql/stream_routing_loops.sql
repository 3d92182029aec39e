SELECT
    instance, account_id, conversation_id,
    date_trunc('hour', created_at_utc) AS hour_utc,
    count(DISTINCT minute(created_at_utc))::INTEGER AS busy_minutes,
    min(created_at_utc) AS first_change_at_utc,
    max(created_at_utc) AS last_change_at_utc
FROM stg_conversation_events
WHERE event_type = 'conversation_assignment_changed'
    AND conversation_id IS NOT NULL
    AND created_at_utc IS NOT NULL
GROUP BY ALL
HAVING busy_minutes >= 10
