SELECT
    instance, account_id, team_name,
    row_number() OVER (team ORDER BY resolution_time_minutes DESC, conversation_id)::INT
        AS slow_rank,
    conversation_id, resolution_time_minutes,
    median(round(60 * resolution_time_minutes)) OVER team / 60 AS team_median_minutes,
    if(team_median_minutes > 0, resolution_time_minutes / team_median_minutes, NULL) AS times_median
FROM (
    SELECT DISTINCT instance, account_id, team_name, conversation_id, resolution_time_minutes
    FROM service_time_metrics
    WHERE resolution_time_minutes IS NOT NULL
)
WINDOW team AS (PARTITION BY instance, account_id, team_name)
QUALIFY slow_rank <= 5
