WITH sorted AS (
    SELECT
        instance, account_id, metric,
        count(*) AS n,
        list_sort(list(round(60 * minutes))) AS seconds
    FROM service_time_metrics UNPIVOT (minutes FOR metric IN (
        resolution_time_minutes, first_reply_time_minutes, queue_minutes, human_service_minutes
    ))
    GROUP BY instance, account_id, metric
),
interpolated AS (
    SELECT *, [
        (seconds[h // 100 + 1] * (100 - h % 100) + seconds[least(h // 100 + 2, n)] * (h % 100))
            / 6000
        FOR h IN [50 * (n - 1), 90 * (n - 1), 99 * (n - 1)]
    ] AS p
    FROM sorted
)
SELECT
    instance, account_id, metric, n AS value_count,
    p[1] AS p50, p[2] AS p90, p[3] AS p99, seconds[n] / 60 AS max_value
FROM interpolated
