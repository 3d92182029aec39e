-- The reported minutes are taken from the metrics themselves; what is counted again is the balance.
WITH judged AS (
    SELECT
        *,
        (
            SELECT bool_or((snapshots.inbox_id = steps.inbox_id) IS TRUE)
            FROM stg_conversations AS snapshots
            WHERE snapshots.instance = steps.instance
                AND snapshots.account_id = steps.account_id
                AND snapshots.conversation_id = steps.conversation_id
        ) AS is_in_own_inbox,
        if(state IN ('terminal', 'resolved'), 0, seconds) AS active
    FROM event_steps AS steps
),
logged AS (
    SELECT
        instance, account_id,
        sum(active) AS total,
        sum(if(is_in_own_inbox IS NULL, active, 0)) AS unmatched,
        sum(if(NOT is_in_own_inbox, active, 0)) AS elsewhere
    FROM judged
    GROUP BY ALL
),
reported AS (
    SELECT instance, account_id, sum(round((queue_minutes + service_minutes) * 60)) AS shown
    FROM service_time_metrics
    GROUP BY ALL
)
SELECT
    instance, account_id,
    total / 60 AS logged_minutes,
    unmatched / 60 AS minutes_without_snapshot,
    elsewhere / 60 AS minutes_in_other_inbox,
    (coalesce(shown, 0) - total + unmatched + elsewhere) / 60 AS minutes_counted_again,
    coalesce(shown, 0) / 60 AS reported_minutes
FROM logged
LEFT JOIN reported USING (instance, account_id)
