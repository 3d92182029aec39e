-- The conversations that have a creation time, with that time on their account's clock.
SELECT metrics.*, timezone(coalesce(zones.name, 'UTC'), timezone('UTC', created_at_utc)) AS arrived
FROM service_time_metrics AS metrics
LEFT JOIN pg_timezone_names() AS zones ON zones.name = metrics.timezone
WHERE created_at_utc IS NOT NULL
