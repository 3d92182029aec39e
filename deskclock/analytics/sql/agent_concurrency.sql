WITH pieces AS (
    SELECT
        instance, user_id, account_id, conversation_id,
        DATE '1970-01-01' + day::INT AS work_date,
        greatest(began, day * 86400) AS opens,
        least(began + seconds, (day + 1) * 86400) AS closes
    FROM (
        SELECT
            *,
            floor(epoch(event_at_utc))::BIGINT AS began,
            unnest(generate_series(
                floor(began / 86400)::BIGINT, floor((began + seconds - 1) / 86400)::BIGINT
            )) AS day
        FROM journey_steps
        WHERE state = 'human_service' AND seconds > 0
    )
),
overlapped AS (
    SELECT
        *,
        max(closes) OVER (
            PARTITION BY instance, user_id, work_date
            ORDER BY opens ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS covered_until,
        (
            SELECT count(*)
            FROM pieces AS other
            WHERE other.instance = piece.instance AND other.user_id = piece.user_id
                AND other.work_date = piece.work_date
                AND other.opens <= piece.opens AND piece.opens < other.closes
        ) AS open_at_start
    FROM pieces AS piece
)
SELECT
    instance, user_id, work_date,
    count(DISTINCT (account_id, conversation_id)) AS conversations,
    sum(closes - opens) / 60 AS assigned_minutes,
    sum(greatest(closes - greatest(opens, covered_until), 0)) / 60 AS busy_minutes,
    max(open_at_start) AS peak_concurrent
FROM overlapped
GROUP BY instance, user_id, work_date
