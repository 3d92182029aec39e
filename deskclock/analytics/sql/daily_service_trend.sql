WITH days AS (
    SELECT
        instance, account_id,
        unnest(generate_series(min(arrived)::DATE, max(arrived)::DATE, INTERVAL 1 DAY))::DATE
            AS local_date
    FROM local_arrivals
    GROUP BY instance, account_id
),
reach AS (
    SELECT *, arrived::DATE + age AS local_date, round(60 * resolution_time_minutes) AS seconds
    FROM (SELECT *, unnest(range(7))::INT AS age FROM local_arrivals)
)
SELECT
    instance, account_id, local_date,
    count(*) FILTER (age = 0) AS conversations,
    count(*) FILTER (age = 0 AND is_resolved) AS resolved_conversations,
    sum(seconds) FILTER (age = 0) / (60 * count(seconds) FILTER (age = 0))
        AS avg_resolution_time_minutes,
    count(age) AS conversations_7d,
    sum(seconds) / (60 * count(seconds)) AS avg_resolution_time_minutes_7d
FROM days
LEFT JOIN reach USING (instance, account_id, local_date)
GROUP BY instance, account_id, local_date
