SELECT
    instance, account_id, hour_utc,
    count(*) FILTER (state = 'queue') AS in_queue,
    count(*) FILTER (state = 'ai_service') AS with_ai,
    count(*) FILTER (state = 'human_service') AS with_human,
    count(*) FILTER (state = 'unknown_assignee_service') AS with_unknown,
    max(date_diff('second', event_at_utc, hour_utc)) FILTER (state = 'queue') / 60
        AS longest_queue_minutes
FROM (
    SELECT
        *,
        unnest(
            generate_series(date_trunc('hour', event_at_utc), next_event_at_utc, INTERVAL 1 HOUR)
        )
            AS hour_utc
    FROM journey_steps
    WHERE state NOT IN ('terminal', 'resolved')
)
WHERE event_at_utc <= hour_utc AND hour_utc < next_event_at_utc
GROUP BY instance, account_id, hour_utc
