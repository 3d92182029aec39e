SELECT
    instance, account_id, conversation_id,
    if(stage = 'resolved', stage, holder_state) AS current_state,
    user_id, event_id AS last_event_id, event_at_utc AS last_event_at_utc,
    min(event_at_utc) OVER journey AS first_event_at_utc,
    count(*) OVER journey AS event_count,
    count(*) FILTER (event_type = 'conversation_opened') OVER journey AS reopened_count
FROM journey_steps
WHERE event_at_utc IS NOT NULL
WINDOW journey AS (PARTITION BY instance, account_id, conversation_id)
QUALIFY event_sequence = event_count
