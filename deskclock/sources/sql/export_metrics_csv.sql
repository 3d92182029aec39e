SELECT * REPLACE (
    nullif(account_name, '') AS account_name,
    nullif(timezone, '') AS timezone,
    nullif(inbox_name, '') AS inbox_name,
    nullif(team_name, '') AS team_name,
    nullif(current_status, '') AS current_status
)
FROM service_time_metrics
