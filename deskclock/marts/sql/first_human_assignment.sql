SELECT DISTINCT ON (instance, account_id, conversation_id)
    instance, account_id, inbox_id, conversation_id,
    user_id AS first_human_assignee_id,
    agent_name AS first_human_assignee_name,
    event_at_utc AS first_human_assigned_at_utc
FROM event_steps
WHERE state = 'human_service'
ORDER BY event_at_utc, event_id, event_sequence
