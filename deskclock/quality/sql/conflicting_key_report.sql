WITH staged (dataset, instance, account_id, entity_id, content) AS (
    SELECT 'accounts', instance, account_id, account_id, to_json(r) FROM stg_accounts AS r
    UNION ALL
    SELECT 'agents', instance, NULL, user_id, to_json(r) FROM stg_agents AS r
    UNION ALL
    SELECT 'conversations', instance, account_id, conversation_id, to_json(r)
    FROM stg_conversations AS r
    UNION ALL
    SELECT 'conversation_events', instance, account_id, event_id, to_json(r)
    FROM stg_conversation_events AS r
),
repeated AS (
    SELECT * EXCLUDE (content), list(content) AS contents
    FROM staged GROUP BY ALL HAVING count(*) > 1
)
SELECT
    * EXCLUDE (contents),
    len(contents) AS versions,
    list_sort([
        name FOR name IN json_keys(contents[1])
        IF list_unique([coalesce((content -> name)::VARCHAR, 'null') FOR content IN contents]) > 1
    ]) AS differing_columns
FROM repeated
