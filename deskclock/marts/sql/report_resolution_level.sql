SELECT
    resolution_level, conversations, resolved_conversations, reopened_conversations,
    round(100 * avg_resolution_time_minutes) / 100 + 0.0 AS avg_resolution_time_minutes,
    round(100 * median_resolution_time_minutes) / 100 + 0.0 AS median_resolution_time_minutes,
    round(100 * avg_queue_minutes) / 100 + 0.0 AS avg_queue_minutes,
    round(100 * avg_ai_service_minutes) / 100 + 0.0 AS avg_ai_service_minutes,
    round(100 * avg_human_service_minutes) / 100 + 0.0 AS avg_human_service_minutes,
    round(100 * avg_first_reply_time_minutes) / 100 + 0.0 AS avg_first_reply_time_minutes,
    round(100 * avg_first_human_reply_time_minutes) / 100 + 0.0
        AS avg_first_human_reply_time_minutes
FROM service_time_by_resolution_level
ORDER BY resolution_level
