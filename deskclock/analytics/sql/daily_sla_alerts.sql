WITH days AS (
    SELECT
        instance, account_id, created_at_utc::DATE AS created_date,
        count(*) AS measured,
        count(*) FILTER (first_reply_time_minutes > 15) AS breached
    FROM service_time_metrics
    WHERE created_at_utc IS NOT NULL AND first_reply_time_minutes IS NOT NULL
    GROUP BY ALL
),
rates AS (
    SELECT
        *,
        breached / measured AS breach_rate,
        (
            SELECT if(sum(measured) >= 30, sum(breached) / sum(measured), NULL)
            FROM days AS earlier
            WHERE (earlier.instance, earlier.account_id) = (days.instance, days.account_id)
                AND days.created_date - earlier.created_date BETWEEN 1 AND 28
        ) AS usual_rate
    FROM days
)
SELECT
    *,
    usual_rate + 3 * sqrt(usual_rate * (1 - usual_rate) / measured) + 1 / measured AS upper_limit,
    (breach_rate > upper_limit) IS TRUE AS is_alert
FROM rates
