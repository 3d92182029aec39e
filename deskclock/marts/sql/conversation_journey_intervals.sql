SELECT
    instance, account_id, account_name, timezone, step.inbox_id, inbox_name, team_name,
    conversation_id, display_id, status AS current_status, resolution_level,
    event_id, event_sequence, event_type,
    event_at_utc AS interval_start_at_utc, next_event_at_utc AS interval_end_at_utc,
    seconds / 60 AS interval_minutes,
    user_id AS assigned_user_id,
    agent_name AS assigned_agent_name,
    agent_role AS assigned_agent_role,
    is_ai_agent, state AS interval_state
FROM event_steps AS step
LEFT JOIN stg_conversations USING (instance, account_id, conversation_id)
LEFT JOIN stg_accounts USING (instance, account_id)
