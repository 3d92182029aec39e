WITH cycles AS (
    SELECT
        instance, account_id, conversation_id, cycle_no,
        min(event_at_utc) AS started_at_utc,
        min(event_at_utc) FILTER (event_type = 'conversation_resolved') AS resolved_at_utc,
        sum(if(state = 'queue', seconds, 0)) / 60 AS queue_minutes,
        sum(if(state = 'ai_service', seconds, 0)) / 60 AS ai_service_minutes,
        sum(if(state = 'human_service', seconds, 0)) / 60 AS human_service_minutes
    FROM (
        SELECT
            *,
            count(*) FILTER (event_type = 'conversation_opened') OVER (
                PARTITION BY instance, account_id, conversation_id ORDER BY event_sequence
            ) AS cycle_no
        FROM journey_steps
        WHERE event_at_utc IS NOT NULL
    )
    GROUP BY instance, account_id, conversation_id, cycle_no
)
SELECT
    instance, account_id, conversation_id, cycle_no, started_at_utc, resolved_at_utc,
    date_diff('second', started_at_utc, resolved_at_utc) / 60 AS minutes_to_resolution,
    date_diff('second', lag(resolved_at_utc) OVER journey, started_at_utc) / 60
        AS minutes_since_resolution,
    queue_minutes, ai_service_minutes, human_service_minutes
FROM cycles
WINDOW journey AS (PARTITION BY instance, account_id, conversation_id ORDER BY cycle_no)
