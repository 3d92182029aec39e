WITH observed AS (
    SELECT
        resolution_level,
        floor(coalesce(
            first_resolution_time_minutes,
            if(is_resolved, NULL, date_diff('second', created_at_utc, TIMESTAMP '2025-05-01') / 60)
        ))::BIGINT AS duration_minutes,
        count(first_resolution_time_minutes) AS resolved,
        count(*) - resolved AS censored
    FROM service_time_metrics
    WHERE duration_minutes >= 0
    GROUP BY resolution_level, duration_minutes
)
SELECT
    *,
    list_reduce(
        list(1 - resolved / at_risk) OVER (PARTITION BY resolution_level ORDER BY duration_minutes),
        lambda share, factor: share * factor
    ) AS unresolved_share
FROM (
    SELECT
        resolution_level, duration_minutes,
        sum(resolved + censored)
            OVER (PARTITION BY resolution_level ORDER BY duration_minutes DESC)::BIGINT AS at_risk,
        resolved, censored
    FROM observed
)
