SELECT
    instance, account_id,
    count(*) AS conversations,
    count(*) FILTER (has_data_quality_issue) AS flagged_conversations,
    4 * flagged_conversations <= conversations AS is_published,
    if(is_published, conversations, 0) AS published_metric_rows,
    if(is_published, coalesce(any_value(escalations), 0), 0) AS published_escalation_rows
FROM service_time_metrics
LEFT JOIN (
    SELECT instance, account_id, count(*) AS escalations FROM human_escalation_metrics GROUP BY ALL
) USING (instance, account_id)
GROUP BY instance, account_id
