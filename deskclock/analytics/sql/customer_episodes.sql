WITH spans AS (
    SELECT
        instance, account_id, contact_id, conversation_id,
        snapshots.created_at_utc AS began,
        max(logged.created_at_utc) FILTER (event_type = 'conversation_resolved') AS resolved_at,
        bool_or(event_type = 'conversation_opened') AS was_reopened
    FROM latest_snapshots AS snapshots
    LEFT JOIN stg_conversation_events AS logged USING (instance, account_id, conversation_id)
    WHERE contact_id IS NOT NULL AND snapshots.created_at_utc IS NOT NULL
    GROUP BY ALL
),
gaps AS (
    SELECT
        *,
        date_diff('second', max(greatest(began, resolved_at)) OVER (
            PARTITION BY instance, account_id, contact_id ORDER BY began, conversation_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), began) AS gap
    FROM spans
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (gap IS NULL OR gap > 3 * 86400) OVER (
            PARTITION BY instance, account_id, contact_id ORDER BY began, conversation_id
        ) AS episode_no
    FROM gaps
)
SELECT
    instance, account_id, contact_id, episode_no,
    min(began) AS started_at_utc,
    max(greatest(began, resolved_at)) AS ended_at_utc,
    date_diff('second', started_at_utc, ended_at_utc) / 60 AS episode_minutes,
    count(*) AS conversations,
    count(resolved_at) AS resolved_conversations,
    count(*) FILTER (was_reopened) AS reopened_conversations
FROM numbered
GROUP BY instance, account_id, contact_id, episode_no
