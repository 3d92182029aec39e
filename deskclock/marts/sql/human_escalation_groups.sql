-- All measures per agent and per team. Means divide whole seconds once, so that they are exact.
SELECT
    if(grouping(instance) = 0, 'agent', 'team') AS grain,
    instance, first_human_assignee_id AS agent_user_id, first_human_assignee_name AS agent_name,
    account_id, account_name, team_name,
    count(*) AS escalated_conversations,
    count(wait) AS escalated_conversations_with_human_reply,
    sum(wait) / (60 * count(wait)) AS avg_human_wait_until_first_reply_minutes,
    median(wait) / 60 AS median_human_wait_until_first_reply_minutes,
    sum(lead_time) / (60 * count(lead_time)) AS avg_minutes_until_human_assignment,
    sum(handling) / (60 * count(handling)) AS avg_human_service_minutes,
    sum(resolution) / (60 * count(resolution)) AS avg_resolution_time_minutes,
    count(*) FILTER (wait < 0) AS conversations_with_reply_before_assignment,
    count(*) FILTER (has_data_quality_issue) AS conversations_with_quality_issue
FROM (
    SELECT
        *,
        round(human_wait_until_first_reply_minutes * 60) AS wait,
        round(minutes_until_human_assignment * 60) AS lead_time,
        round(human_service_minutes * 60) AS handling,
        round(resolution_time_minutes * 60) AS resolution
    FROM human_escalation_metrics
)
GROUP BY GROUPING SETS (
    (instance, first_human_assignee_id, first_human_assignee_name),
    (account_id, account_name, team_name)
)
