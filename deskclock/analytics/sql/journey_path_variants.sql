WITH journeys AS (
    SELECT list(stage ORDER BY event_sequence) AS stages, coalesce(sum(seconds), 0) AS total
    FROM journey_steps
    GROUP BY instance, account_id, conversation_id
),
routes AS (
    SELECT [stage FOR stage, i IN stages IF i = 1 OR stage <> stages[i - 1]] AS route, total
    FROM journeys
)
SELECT
    array_to_string(route, '>') AS path,
    len(route) AS path_length,
    count(*) AS conversations,
    count(*) / sum(count(*)) OVER () AS share,
    sum(total) / (60 * count(*)) AS avg_total_minutes
FROM routes
GROUP BY route
