SELECT
    instance, user_id,
    min(agent_name) AS agent_name,
    min(agent_role) AS agent_role,
    max(is_ai_agent) AS is_ai_agent
FROM stg_agents
GROUP BY instance, user_id
