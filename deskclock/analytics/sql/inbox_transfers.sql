WITH moves AS (
    SELECT
        *,
        lag(inbox_id) OVER journey AS from_inbox_id,
        date_diff('second', min(event_at_utc) OVER journey, event_at_utc) AS age
    FROM journey_steps
    WHERE event_at_utc IS NOT NULL AND inbox_id IS NOT NULL
    WINDOW journey AS (PARTITION BY instance, account_id, conversation_id ORDER BY event_sequence)
    QUALIFY from_inbox_id <> inbox_id
)
SELECT
    instance, account_id, from_inbox_id, inbox_id AS to_inbox_id,
    count(*) AS transfers,
    count(DISTINCT conversation_id) AS conversations,
    sum(age) / (60 * count(*)) AS avg_age_minutes
FROM moves
GROUP BY ALL
