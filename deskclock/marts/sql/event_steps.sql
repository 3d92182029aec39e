-- Every event once, with the state that its user stands for and the interval that it starts.
SELECT
    * EXCLUDE (kind),
    coalesce(kind, if(user_id IS NULL, 'queue', 'unknown_assignee_service')) AS holder_state,
    date_diff('second', event_at_utc, next_event_at_utc) AS seconds,
    if(
        seconds IS NULL,
        'terminal',
        if(event_type = 'conversation_resolved', 'resolved', holder_state)
    ) AS state
FROM conversation_event_timeline
LEFT JOIN (
    SELECT *, if(is_ai_agent, 'ai_service', 'human_service') AS kind FROM dim_agents_by_user
) USING (instance, user_id)
