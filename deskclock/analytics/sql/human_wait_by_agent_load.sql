SELECT
    instance, agent_load,
    count(*) AS escalated_conversations,
    count(wait) AS answered_conversations,
    sum(wait) / (60 * count(wait)) AS avg_wait_minutes,
    median(wait) / 60 AS median_wait_minutes
FROM (
    SELECT
        instance,
        round(60 * human_wait_until_first_reply_minutes) AS wait,
        (
            SELECT count(DISTINCT (held.account_id, held.conversation_id))
            FROM journey_steps AS held
            WHERE held.state = 'human_service'
                AND held.instance = escalated.instance
                AND held.user_id = first_human_assignee_id
                AND held.event_at_utc <= first_human_assigned_at_utc
                AND held.next_event_at_utc > first_human_assigned_at_utc
                AND (
                    held.account_id <> escalated.account_id
                    OR held.conversation_id <> escalated.conversation_id
                )
        ) AS agent_load
    FROM human_escalation_metrics AS escalated
)
GROUP BY instance, agent_load
