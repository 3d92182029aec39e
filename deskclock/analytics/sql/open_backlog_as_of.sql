SELECT
    instance, account_id, conversation_id, user_id,
    holder_state AS open_state,
    event_at_utc AS state_since_utc,
    date_diff('second', event_at_utc, TIMESTAMP '2025-04-01') / 60 AS minutes_in_state,
    date_diff('second', min(event_at_utc) OVER journey, TIMESTAMP '2025-04-01') / 60 AS age_minutes
FROM journey_steps
WHERE event_at_utc <= TIMESTAMP '2025-04-01'
WINDOW journey AS (PARTITION BY instance, account_id, conversation_id)
QUALIFY event_sequence = max(event_sequence) OVER journey AND stage <> 'resolved'
