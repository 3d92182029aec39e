SELECT 'service_time_metrics' AS dataset, check_name, check_value
FROM (
    SELECT
        count(*) AS "rows",
        count(*) FILTER (resolution_time_minutes IS NULL AND is_resolved)
            AS resolved_without_resolution_time,
        count(*) FILTER (resolution_time_minutes < 0) AS negative_resolution_time,
        count(*) FILTER (first_reply_time_minutes < 0) AS negative_first_reply_time,
        count(*) FILTER (has_data_quality_issue) AS conversations_with_quality_issue
    FROM service_time_metrics
) UNPIVOT (check_value FOR check_name IN (COLUMNS(*)))
