WITH delays AS (
    SELECT
        instance,
        date_diff('second', created_at_utc, updated_at_utc) AS delay,
        EXISTS (
            SELECT 1
            FROM stg_conversation_events AS other
            WHERE other.instance = event.instance
                AND other.account_id = event.account_id
                AND other.conversation_id = event.conversation_id
                AND other.updated_at_utc < event.updated_at_utc
                AND other.created_at_utc > event.created_at_utc
        ) AS is_overtaken
    FROM stg_conversation_events AS event
)
SELECT
    instance,
    CASE
        WHEN delay IS NULL THEN 'unknown'
        WHEN delay < 0 THEN 'negative'
        WHEN delay < 60 THEN 'under_1_minute'
        WHEN delay < 3600 THEN 'under_1_hour'
        WHEN delay < 86400 THEN 'under_1_day'
        WHEN delay < 604800 THEN 'under_7_days'
        ELSE '7_days_or_more'
    END AS delay_band,
    count(*) AS events,
    count(*) / sum(count(*)) OVER (PARTITION BY instance) AS share,
    max(delay) AS max_delay_seconds,
    count(*) FILTER (is_overtaken) AS out_of_order_events
FROM delays
GROUP BY instance, delay_band
