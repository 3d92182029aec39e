WITH turns AS (
    SELECT
        *,
        lead(event_type) OVER (
            PARTITION BY instance, account_id, conversation_id ORDER BY event_sequence
        ) AS next_turn
    FROM journey_steps
    WHERE event_at_utc IS NOT NULL
        AND event_type IN ('conversation_resolved', 'conversation_opened')
),
tallies AS (
    SELECT
        served.instance, served.user_id, served.agent_name, served.holder_state,
        count(*) AS resolutions,
        count(*) FILTER (next_turn = 'conversation_opened') AS reopened
    FROM turns
    ASOF JOIN (
        SELECT * FROM journey_steps
        WHERE state IN ('ai_service', 'human_service', 'unknown_assignee_service')
    ) AS served
        USING (instance, account_id, conversation_id, event_sequence)
    WHERE turns.event_type = 'conversation_resolved'
    GROUP BY ALL
)
SELECT
    * EXCLUDE (rate, pull),
    rate AS reopen_rate,
    (rate + pull / 2 - sqrt(pull * (rate * (1 - rate) + pull / 4))) / (1 + pull)
        AS reopen_rate_floor
FROM (SELECT *, reopened / resolutions AS rate, pow(1.96, 2) / resolutions AS pull FROM tallies)
