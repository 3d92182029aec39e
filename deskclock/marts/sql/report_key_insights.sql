SELECT
    1 AS insight_order,
    'N2 needs much more human service than N1' AS insight_title,
    format(
        'N2 averages {} min of human service vs {} min in N1.',
        any_value(avg_human_service_minutes::VARCHAR) FILTER (resolution_level = 'n2'),
        any_value(avg_human_service_minutes::VARCHAR) FILTER (resolution_level = 'n1')
    ) AS insight_text
FROM report_resolution_level
UNION ALL
SELECT
    2,
    'Account with the longest mean resolution time',
    format('{} averages {} min.', account_name, avg_resolution_time_minutes::VARCHAR)
FROM ranked_accounts
WHERE place = 1
UNION ALL
SELECT
    3,
    'Longest wait after human escalation',
    format(
        '{} / {} averages {} min to the first human reply.',
        account_name, team_name, avg_human_wait_until_first_reply_minutes::VARCHAR
    )
FROM ranked_teams
WHERE place = 1
ORDER BY insight_order
