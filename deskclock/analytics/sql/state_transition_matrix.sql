SELECT
    instance, account_id, state AS from_state, to_state,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY instance, account_id, state) AS probability,
    sum(seconds) / (60 * count(*)) AS avg_minutes_before
FROM journey_steps
JOIN (
    SELECT
        instance, account_id, conversation_id,
        event_sequence - 1 AS event_sequence,
        stage AS to_state
    FROM journey_steps
) USING (instance, account_id, conversation_id, event_sequence)
WHERE state <> 'terminal'
GROUP BY instance, account_id, state, to_state
