SELECT
    created_at_utc::DATE AS event_date,
    count(*) AS row_count,
    count(DISTINCT (instance, account_id, conversation_id)) FILTER (conversation_id IS NOT NULL)
        AS conversations,
    min(created_at_utc) AS first_event_at_utc,
    max(created_at_utc) AS last_event_at_utc
FROM (
  SELECT
    instance, account_id, conversation_id,
    try_cast(regexp_extract(
        created_at,
        '^ *(\d{4}(?:-\d\d-|/\d\d/)\d\d(?: *$|[ T](?:[01]\d|2[0-3]):\d\d(?::\d\d(?:\.\d+)?)?))'
            || '(?:Z|[+-]\d\d(?::?\d\d)?)? *$',
        1
    ) AS TIMESTAMP) AS created_at_utc
  FROM conversation_events
)
GROUP BY event_date
