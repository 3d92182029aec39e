SELECT
    *,
    row_number() OVER (ORDER BY avg_resolution_time_minutes DESC, account_name, account_id) AS place
FROM (
    SELECT
        account_id, account_name, conversations, resolved_conversations,
        round(100 * avg_resolution_time_minutes) / 100 + 0.0 AS avg_resolution_time_minutes,
        round(100 * avg_queue_minutes) / 100 + 0.0 AS avg_queue_minutes,
        round(100 * avg_ai_service_minutes) / 100 + 0.0 AS avg_ai_service_minutes,
        round(100 * avg_human_service_minutes) / 100 + 0.0 AS avg_human_service_minutes,
        conversations_with_quality_issue
    FROM service_time_by_account
)
