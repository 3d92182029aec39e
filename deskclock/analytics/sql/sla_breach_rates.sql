WITH measured AS (
    SELECT
        *,
        date_diff('second', created_at_utc, TIMESTAMP '2025-05-01') / 60 AS waited,
        unnest(['first_reply', 'resolution']) AS target,
        unnest([15, 1440]) AS allowed,
        unnest([first_reply_time_minutes, resolution_time_minutes]) AS taken
    FROM service_time_metrics
)
SELECT
    instance, account_id, team_name, target,
    count(*) FILTER (taken <= allowed) AS met,
    count(*) FILTER (coalesce(taken, if(is_resolved, NULL, waited)) > allowed) AS breached,
    count(*) FILTER (taken IS NULL AND is_resolved IS NOT TRUE AND waited <= allowed) AS pending,
    count(*) FILTER (taken IS NULL AND (is_resolved OR waited IS NULL)) AS unmeasured,
    breached / nullif(met + breached, 0) AS breach_rate
FROM measured
GROUP BY instance, account_id, team_name, target
