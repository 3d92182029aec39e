WITH pieces AS (
    SELECT DISTINCT
        instance, account_id, conversation_id,
        lower(regexp_replace(unnest(split(cached_label_list, ',')), '^\p{Zs}+|\p{Zs}+$', '', 'g'))
            AS label
    FROM latest_snapshots
)
SELECT
    instance, account_id, label,
    count(*) AS conversations,
    count(*) FILTER (was_reopened) AS reopened_conversations,
    sum(round(60 * human_service_minutes)) / 60 AS human_service_minutes,
    sum(round(60 * resolution_time_minutes)) / (60 * count(resolution_time_minutes))
        AS avg_resolution_time_minutes
FROM service_time_metrics
LEFT JOIN (SELECT * FROM pieces WHERE label <> '') USING (instance, account_id, conversation_id)
GROUP BY instance, account_id, label
