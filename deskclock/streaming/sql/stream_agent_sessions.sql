WITH activity AS (
    SELECT
        *,
        created_at_utc > INTERVAL 30 MINUTE
            + lag(created_at_utc) OVER (PARTITION BY instance, user_id ORDER BY created_at_utc)
            AS follows_gap
    FROM stg_conversation_events
    JOIN dim_agents_by_user USING (instance, user_id)
    WHERE created_at_utc IS NOT NULL AND is_ai_agent IS NOT TRUE
)
SELECT
    instance, user_id,
    min(created_at_utc) AS session_start_utc,
    max(created_at_utc) AS session_end_utc,
    count(*) AS events,
    count(*) FILTER (event_type = 'conversation_resolved') AS resolved_events
FROM (
    SELECT
        *,
        count(*) FILTER (follows_gap) OVER (PARTITION BY instance, user_id ORDER BY created_at_utc)
            AS session_no
    FROM activity
)
GROUP BY instance, user_id, session_no
