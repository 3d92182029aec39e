SELECT
    * EXCLUDE (account_id),
    row_number() OVER (
        ORDER BY avg_human_wait_until_first_reply_minutes DESC, account_name, team_name, account_id
    ) AS place
FROM (
    SELECT
        account_id, account_name, team_name, escalated_conversations,
        round(100 * avg_human_wait_until_first_reply_minutes) / 100 + 0.0
            AS avg_human_wait_until_first_reply_minutes,
        round(100 * median_human_wait_until_first_reply_minutes) / 100 + 0.0
            AS median_human_wait_until_first_reply_minutes,
        round(100 * avg_minutes_until_human_assignment) / 100 + 0.0
            AS avg_minutes_until_human_assignment,
        round(100 * avg_resolution_time_minutes) / 100 + 0.0 AS avg_resolution_time_minutes
    FROM human_escalation_by_team
)
