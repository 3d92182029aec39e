SELECT
    instance, account_id, account_name, timezone, inbox_id, inbox_name, team_name,
    conversation_id, display_id, current_status, resolution_level, created_at_utc,
    first_human_assignee_id, first_human_assignee_name, first_human_assigned_at_utc,
    first_human_reply_created_at_utc,
    wait_seconds / 60 AS human_wait_until_first_reply_minutes,
    lead_seconds / 60 AS minutes_until_human_assignment,
    resolution_time_minutes, queue_minutes, human_service_minutes, ai_service_minutes,
    was_reopened, has_data_quality_issue,
    wait_seconds IS NOT NULL AS has_first_human_reply,
    wait_seconds < 0 AS has_human_reply_before_assignment
FROM (
    SELECT
        *,
        date_diff('second', created_at_utc, first_human_assigned_at_utc) AS lead_seconds,
        date_diff('second', first_human_assigned_at_utc, first_human_reply_created_at_utc)
            AS wait_seconds
    FROM service_time_metrics
    JOIN first_human_assignment USING (instance, account_id, inbox_id, conversation_id)
)
