WITH teams AS (
    SELECT
        instance, account_id, date_trunc('month', created_at_utc)::DATE AS month,
        [team_name] AS team,
        count(*) AS n,
        sum(round(resolution_time_minutes * 60)) AS seconds
    FROM service_time_metrics
    WHERE resolution_time_minutes IS NOT NULL
    GROUP BY ALL
),
paired AS (
    SELECT
        instance, account_id, month, team[1] AS team_name,
        coalesce(past.n, 0) AS conversations_before,
        coalesce(teams.n, 0) AS conversations,
        past.seconds / (60 * past.n) AS avg_minutes_before,
        teams.seconds / (60 * teams.n) AS avg_minutes,
        conversations_before / sum(past.n) OVER account AS share_before,
        conversations / sum(teams.n) OVER account AS share_now,
        sum(past.seconds) OVER account / (60 * sum(past.n) OVER account) AS account_before,
        sum(teams.seconds) OVER account / (60 * sum(teams.n) OVER account) AS account_now
    FROM teams
    FULL JOIN (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM teams) AS past
        USING (instance, account_id, month, team)
    WINDOW account AS (PARTITION BY instance, account_id, month)
)
SELECT
    * EXCLUDE (share_before, share_now, account_before, account_now),
    coalesce(avg_minutes - avg_minutes_before, 0) * (share_now + share_before) / 2
        AS speed_effect_minutes,
    (share_now - share_before) * (
        coalesce((avg_minutes + avg_minutes_before) / 2, avg_minutes, avg_minutes_before)
            - (account_now + account_before) / 2
    ) AS mix_effect_minutes,
    account_now - account_before AS account_change_minutes
FROM paired
WHERE account_change_minutes IS NOT NULL
