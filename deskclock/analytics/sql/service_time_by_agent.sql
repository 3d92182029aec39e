SELECT
    instance, user_id, agent_name, state AS service_state,
    count(*) AS intervals,
    count(DISTINCT (account_id, conversation_id)) AS conversations,
    sum(seconds) / 60 AS service_minutes,
    sum(seconds) / (60 * conversations) AS avg_minutes_per_conversation
FROM journey_steps
WHERE state IN ('ai_service', 'human_service', 'unknown_assignee_service')
GROUP BY instance, user_id, agent_name, state
