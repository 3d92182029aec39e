WITH gaps AS (
    SELECT *, date_diff('second', lag(created_at_utc) OVER contact, created_at_utc) AS gap
    FROM latest_snapshots
    WHERE contact_id IS NOT NULL AND created_at_utc IS NOT NULL
    WINDOW contact AS (
        PARTITION BY instance, account_id, contact_id ORDER BY created_at_utc, conversation_id
    )
)
SELECT
    instance, account_id,
    count(*) AS conversations,
    count(DISTINCT contact_id) AS contacts,
    count(*) FILTER (gap <= 604800) AS repeat_conversations,
    repeat_conversations / conversations AS repeat_rate,
    median(gap::DOUBLE) FILTER (gap <= 604800) / 60 AS median_repeat_gap_minutes
FROM gaps
GROUP BY instance, account_id
