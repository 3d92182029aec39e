SELECT DISTINCT
    id AS agent_record_id, account_id, instance, user_id,
    regexp_replace(agent_name, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS agent_name,
    lower(regexp_replace(agent_role, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS agent_role,
    try_cast(regexp_extract(
        COLUMNS(['created_at', 'updated_at', 'active_at']),
        '^ *(\d{4}(?:-\d\d-|/\d\d/)\d\d(?: *$|[ T](?:[01]\d|2[0-3]):\d\d(?::\d\d(?:\.\d+)?)?))'
            || '(?:Z|[+-]\d\d(?::?\d\d)?)? *$',
        1
    ) AS TIMESTAMP) AS "\0_utc",
    auto_offline, is_ai_agent
FROM agents
