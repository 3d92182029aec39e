SELECT
    instance, account_id, date_trunc('hour', created_at_utc) AS hour_utc,
    count(*) AS events,
    count(*) FILTER (event_type = 'conversation_created') AS created_events,
    count(*) FILTER (event_type = 'conversation_assignment_changed') AS assignment_events,
    count(*) FILTER (event_type = 'conversation_resolved') AS resolved_events,
    count(*) FILTER (event_type = 'conversation_opened') AS opened_events,
    events - created_events - assignment_events - resolved_events - opened_events AS other_events
FROM stg_conversation_events
GROUP BY instance, account_id, hour_utc
