SELECT *
FROM (
    SELECT
        instance, agent_user_id, agent_name, escalated_conversations,
        escalated_conversations_with_human_reply,
        round(100 * avg_human_wait_until_first_reply_minutes) / 100 + 0.0
            AS avg_human_wait_until_first_reply_minutes,
        round(100 * median_human_wait_until_first_reply_minutes) / 100 + 0.0
            AS median_human_wait_until_first_reply_minutes,
        round(100 * avg_minutes_until_human_assignment) / 100 + 0.0
            AS avg_minutes_until_human_assignment,
        conversations_with_quality_issue
    FROM human_escalation_by_agent
)
ORDER BY avg_human_wait_until_first_reply_minutes DESC, instance, agent_user_id
