SELECT
    instance, account_id, account_name, timezone, inbox_id, inbox_name, team_name,
    conversation_id, display_id, status AS current_status, resolution_level,
    conversation_created_at_utc, event_created_at_utc, created_at_utc,
    first_resolved_at_utc, last_resolved_at_utc,
    coalesce(reopened_count, 0) AS reopened_count,
    coalesce(resolved_event_count, 0) AS resolved_event_count,
    coalesce(active_journey_minutes, 0) AS active_journey_minutes,
    coalesce(queue_minutes, 0) AS queue_minutes,
    coalesce(service_minutes, 0) AS service_minutes,
    coalesce(ai_service_minutes, 0) AS ai_service_minutes,
    coalesce(human_service_minutes, 0) AS human_service_minutes,
    coalesce(unknown_service_minutes, 0) AS unknown_service_minutes,
    date_diff('second', created_at_utc, first_resolved_at_utc) / 60
        AS minutes_until_first_resolution,
    date_diff('second', created_at_utc, last_resolved_at_utc) / 60 AS minutes_until_last_resolution,
    first_reply_created_at_utc, first_human_reply_created_at_utc,
    date_diff('second', conversation_created_at_utc, first_reply_created_at_utc) / 60
        AS minutes_until_first_reply,
    date_diff('second', conversation_created_at_utc, first_human_reply_created_at_utc) / 60
        AS minutes_until_first_human_reply,
    reopened_count IS NOT NULL AS has_events,
    event_created_at_utc IS NOT NULL AS has_created_event,
    first_resolved_at_utc IS NOT NULL AS has_resolution_event
FROM (
    SELECT *, coalesce(event_created_at_utc, conversation_created_at_utc) AS created_at_utc
    FROM (SELECT * RENAME (created_at_utc AS conversation_created_at_utc) FROM stg_conversations)
    LEFT JOIN stg_accounts USING (instance, account_id)
    LEFT JOIN (
        SELECT * RENAME (created_at_utc AS event_created_at_utc)
        FROM conversation_journey_event_summary
    ) USING (instance, account_id, inbox_id, conversation_id)
)
