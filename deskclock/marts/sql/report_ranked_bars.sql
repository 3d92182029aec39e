SELECT
    *,
    greatest(
        2, trunc(bar_value / coalesce(nullif(max(bar_value) OVER (PARTITION BY chart), 0), 1) * 100)
    )::BIGINT AS bar_width
FROM (
    SELECT 'accounts', place::INT, account_name, avg_resolution_time_minutes
    FROM ranked_accounts
    WHERE place <= 10
    UNION ALL
    SELECT 'teams', place::INT, team_name, avg_human_wait_until_first_reply_minutes
    FROM ranked_teams
    WHERE place <= 15
) AS bars (chart, bar_no, label, bar_value)
WHERE bar_value IS NOT NULL
