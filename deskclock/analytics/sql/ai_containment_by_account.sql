WITH journeys AS (
    SELECT
        instance, account_id,
        arg_min(state, event_sequence) FILTER (
            state IN ('ai_service', 'human_service', 'unknown_assignee_service')
        ) = 'ai_service' AS by_ai,
        by_ai AND bool_or(state = 'human_service') AS handed,
        by_ai AND bool_or(event_type = 'conversation_resolved')
            AND NOT bool_or(state IN ('human_service', 'unknown_assignee_service')) AS kept,
        bool_or(event_type = 'conversation_opened') AS reopened,
        sum(seconds) FILTER (state = 'ai_service' AND event_sequence < first_human) AS ai_seconds
    FROM (
        SELECT
            *,
            min(event_sequence) FILTER (state = 'human_service')
                OVER (PARTITION BY instance, account_id, conversation_id) AS first_human
        FROM journey_steps
    )
    GROUP BY instance, account_id, conversation_id
)
SELECT
    instance, account_id,
    count(*) AS conversations,
    count(*) FILTER (by_ai) AS ai_first,
    count(*) FILTER (handed) AS handed_to_human,
    count(*) FILTER (kept) AS contained,
    count(*) FILTER (kept AND reopened) AS contained_reopened,
    contained / nullif(ai_first, 0) AS containment_rate,
    sum(ai_seconds) FILTER (handed) / (60 * handed_to_human) AS avg_ai_minutes_before_human
FROM journeys
GROUP BY instance, account_id
