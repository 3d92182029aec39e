WITH visits AS (
    SELECT
        *,
        date_trunc('month', min(created_at_utc) OVER (
            PARTITION BY instance, account_id, contact_id
        ))::DATE AS cohort_month
    FROM latest_snapshots
    WHERE contact_id IS NOT NULL AND created_at_utc IS NOT NULL
)
SELECT
    instance, account_id, cohort_month,
    date_diff('month', cohort_month, created_at_utc)::INTEGER AS months_later,
    count(DISTINCT contact_id) AS contacts,
    contacts / first_value(contacts) OVER (
        PARTITION BY instance, account_id, cohort_month ORDER BY months_later
    ) AS returning_share
FROM visits
GROUP BY instance, account_id, cohort_month, months_later
