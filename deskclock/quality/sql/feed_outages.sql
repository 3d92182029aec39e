WITH silences AS (
    SELECT
        instance, account_id,
        active_hour + INTERVAL 1 HOUR AS silent_from_utc,
        lead(active_hour) OVER (PARTITION BY instance, account_id ORDER BY active_hour)
            AS resumed_at_utc
    FROM (
        SELECT DISTINCT instance, account_id, date_trunc('hour', created_at_utc) AS active_hour
        FROM stg_conversation_events
    )
    QUALIFY silent_from_utc < resumed_at_utc
)
SELECT
    silences.*,
    date_diff('hour', silent_from_utc, resumed_at_utc) AS silent_hours,
    count(DISTINCT (conversation_id, date_trunc('hour', created_at_utc))) AS activity_week_before
FROM silences
JOIN stg_conversation_events USING (instance, account_id)
WHERE created_at_utc + INTERVAL 7 DAY >= silent_from_utc
    AND created_at_utc + INTERVAL 7 DAY < resumed_at_utc
GROUP BY ALL
HAVING activity_week_before >= 15
