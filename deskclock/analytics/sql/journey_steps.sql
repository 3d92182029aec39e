-- The steps of conversations. A final resolution has the state terminal but the stage resolved.
SELECT
    *,
    if(state = 'terminal' AND event_type = 'conversation_resolved', 'resolved', state) AS stage
FROM event_steps
WHERE conversation_id IS NOT NULL
