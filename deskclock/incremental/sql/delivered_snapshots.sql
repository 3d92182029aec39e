-- Every snapshot ever delivered, cleaned, with its batch.
SELECT
    id AS conversation_id, instance, account_id, inbox_id, inbox_name, team_name,
    assignee_id AS current_assignee_id, display_id, contact_id, contact_inbox_id,
    lower(status) AS status,
    nullif(cached_label_list, '') AS cached_label_list,
    nullif(lower(resolution_level), '') AS resolution_level,
    uuid AS conversation_uuid,
    try_cast(regexp_extract(
        COLUMNS([
            'created_at', 'updated_at', 'contact_last_seen_at', 'agent_last_seen_at',
            'assignee_last_seen_at', 'first_reply_created_at', 'first_human_reply_created_at'
        ]),
        '^ *(\d{4}(?:-\d\d-|/\d\d/)\d\d(?: *$|[ T](?:[01]\d|2[0-3]):\d\d(?::\d\d(?:\.\d+)?)?))'
            || '(?:Z|[+-]\d\d(?::?\d\d)?)? *$',
        1
    ) AS TIMESTAMP) AS "\0_utc",
    batch_no
FROM (
    SELECT * REPLACE (
        regexp_replace(inbox_name, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS inbox_name,
        regexp_replace(team_name, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS team_name,
        regexp_replace(status, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS status,
        regexp_replace(cached_label_list, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS cached_label_list,
        regexp_replace(resolution_level, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS resolution_level,
        regexp_replace(uuid, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS uuid
    )
    FROM (
        SELECT *, 0 AS batch_no FROM support_conversations
        UNION ALL
        SELECT * FROM conversation_updates
    )
)
