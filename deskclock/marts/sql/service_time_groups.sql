-- All measures at all grains. Means divide whole seconds once, so that they are exact.
SELECT
    CASE grouping(account_id, inbox_id, team_name, resolution_level)
        WHEN 3 THEN 'inbox' WHEN 5 THEN 'team' WHEN 7 THEN 'account' WHEN 14 THEN 'level' ELSE 'all'
    END AS grain,
    account_id, account_name, inbox_id, inbox_name, team_name, resolution_level,
    count(*) AS conversations,
    count(*) FILTER (is_resolved) AS resolved_conversations,
    count(*) FILTER (was_reopened) AS reopened_conversations,
    sum(round(60 * resolution_time_minutes)) / (60 * count(resolution_time_minutes))
        AS avg_resolution_time_minutes,
    median(round(60 * resolution_time_minutes)) / 60 AS median_resolution_time_minutes,
    sum(round(60 * queue_minutes)) / (60 * count(queue_minutes)) AS avg_queue_minutes,
    sum(round(60 * service_minutes)) / (60 * count(service_minutes)) AS avg_service_minutes,
    sum(round(60 * ai_service_minutes)) / (60 * count(ai_service_minutes))
        AS avg_ai_service_minutes,
    sum(round(60 * human_service_minutes)) / (60 * count(human_service_minutes))
        AS avg_human_service_minutes,
    sum(round(60 * first_reply_time_minutes)) / (60 * count(first_reply_time_minutes))
        AS avg_first_reply_time_minutes,
    sum(round(60 * first_human_reply_time_minutes)) / (60 * count(first_human_reply_time_minutes))
        AS avg_first_human_reply_time_minutes,
    count(*) FILTER (has_data_quality_issue) AS conversations_with_quality_issue
FROM service_time_metrics
GROUP BY GROUPING SETS (
    (account_id, account_name, inbox_id, inbox_name),
    (account_id, account_name, team_name),
    (account_id, account_name),
    (resolution_level),
    ()
)
