WITH occurrences (instance, check_date, metric) AS (
    SELECT instance, created_at_utc::DATE, 'events' FROM stg_conversation_events
    UNION ALL
    SELECT instance, created_at_utc::DATE, 'orphan_events' FROM orphaned_events
    UNION ALL
    SELECT instance, created_at_utc::DATE, 'missing_resolution_time'
    FROM service_time_metrics
    WHERE is_resolved AND resolution_time_minutes IS NULL
),
days AS (
    SELECT instance, unnest((
        SELECT generate_series(min(created_at_utc)::DATE, max(created_at_utc)::DATE, INTERVAL 1 DAY)
        FROM stg_conversation_events
    ))::DATE AS check_date
    FROM (SELECT DISTINCT instance FROM stg_conversation_events)
),
counted AS (
    SELECT instance, check_date, metric, count(occurrences.metric) AS metric_value
    FROM (
        SELECT *, unnest(['events', 'orphan_events', 'missing_resolution_time']) AS metric
        FROM days
    )
    LEFT JOIN occurrences USING (instance, check_date, metric)
    GROUP BY ALL
)
SELECT
    *,
    lag(metric_value, 7) OVER (PARTITION BY instance, metric ORDER BY check_date)
        AS week_before_value,
    week_before_value IS NOT NULL AND if(
        metric = 'events',
        metric_value < week_before_value / 2,
        metric_value >= 5 AND metric_value > 2 * week_before_value
    ) AS is_alert
FROM counted
