SELECT
    instance, account_id,
    count(*) AS episodes,
    count(*) FILTER (is_resolved) AS resolved_episodes,
    count(*) FILTER (is_settled) AS resolved_at_first_contact,
    resolved_at_first_contact / nullif(resolved_episodes, 0) AS first_contact_rate,
    sum(seconds) FILTER (is_settled) / (60 * resolved_at_first_contact)
        AS avg_minutes_at_first_contact,
    sum(seconds) FILTER (is_resolved AND NOT is_settled)
        / (60 * (resolved_episodes - resolved_at_first_contact)) AS avg_minutes_otherwise
FROM (
    SELECT
        *,
        date_diff('second', started_at_utc, ended_at_utc) AS seconds,
        resolved_conversations > 0 AS is_resolved,
        is_resolved AND conversations = 1 AND reopened_conversations = 0 AS is_settled
    FROM customer_episodes
)
GROUP BY instance, account_id
