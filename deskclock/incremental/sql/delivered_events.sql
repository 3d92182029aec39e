-- Every event ever delivered, cleaned, with its batch.
SELECT
    id AS event_id,
    lower(regexp_replace(event_type, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS event_type,
    account_id, inbox_id, user_id, conversation_id,
    try_cast(regexp_extract(
        COLUMNS(['created_at', 'updated_at']),
        '^ *(\d{4}(?:-\d\d-|/\d\d/)\d\d(?: *$|[ T](?:[01]\d|2[0-3]):\d\d(?::\d\d(?:\.\d+)?)?))'
            || '(?:Z|[+-]\d\d(?::?\d\d)?)? *$',
        1
    ) AS TIMESTAMP) AS "\0_utc",
    instance, batch_no
FROM (SELECT *, 0 AS batch_no FROM conversation_events UNION ALL SELECT * FROM event_updates)
