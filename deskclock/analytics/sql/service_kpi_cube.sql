SELECT
    grouping(account_id, team_name, inbox_name, resolution_level)::INT AS rolled_up,
    instance, account_id, team_name, inbox_name, resolution_level,
    count(*) AS conversations,
    count(*) FILTER (is_resolved) AS resolved_conversations,
    count(*) FILTER (was_reopened) AS reopened_conversations,
    sum(round(60 * resolution_time_minutes)) / (60 * count(resolution_time_minutes))
        AS avg_resolution_time_minutes,
    sum(round(60 * queue_minutes)) / (60 * count(queue_minutes)) AS avg_queue_minutes,
    sum(round(60 * ai_service_minutes)) / (60 * count(ai_service_minutes))
        AS avg_ai_service_minutes,
    sum(round(60 * human_service_minutes)) / (60 * count(human_service_minutes))
        AS avg_human_service_minutes,
    sum(round(60 * first_reply_time_minutes)) / (60 * count(first_reply_time_minutes))
        AS avg_first_reply_time_minutes
FROM service_time_metrics
GROUP BY CUBE ((instance, account_id), team_name, inbox_name, resolution_level)
HAVING count(*) > 0
