SELECT 'human_escalation_metrics' AS dataset, check_name, check_value
FROM (
    SELECT
        count(*) AS "rows",
        count(*) - count(first_human_reply_created_at_utc) AS missing_first_human_reply,
        count(*) FILTER (human_wait_until_first_reply_minutes < 0)
            AS negative_human_wait_until_first_reply,
        count(*) FILTER (has_human_reply_before_assignment) AS reply_before_assignment,
        count(*) FILTER (has_data_quality_issue) AS conversations_with_quality_issue
    FROM human_escalation_metrics
) UNPIVOT (check_value FOR check_name IN (COLUMNS(*)))
