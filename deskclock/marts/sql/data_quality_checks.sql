SELECT dataset, unnest(map_keys(counts)) AS check_name, unnest(map_values(counts)) AS check_value
FROM (
    SELECT 'accounts', MAP {'rows': count(*)} FROM stg_accounts
    UNION ALL
    SELECT 'agents', MAP {'rows': count(*)} FROM stg_agents
    UNION ALL
    SELECT 'conversations', MAP {
        'rows': count(*),
        'raw_exact_duplicates_removed': (SELECT count(*) FROM support_conversations) - count(*),
        'missing_created_at': count(*) - count(created_at_utc),
        'duplicate_conversation_key':
            count(*) - count(DISTINCT (instance, account_id, conversation_id))
    }
    FROM stg_conversations
    UNION ALL
    SELECT 'conversation_events', MAP {
        'rows': count(*),
        'raw_exact_duplicates_removed': (SELECT count(*) FROM conversation_events) - count(*),
        'missing_created_at': count(*) - count(created_at_utc),
        'duplicate_event_key': count(*) - count(DISTINCT (instance, account_id, event_id)),
        'events_without_matching_conversation': (SELECT count(*) FROM orphaned_events),
        'unknown_event_type': count(*) FILTER (
            event_type NOT IN (
                'conversation_created', 'conversation_assignment_changed',
                'conversation_resolved', 'conversation_opened'
            )
        )
    }
    FROM stg_conversation_events
) AS datasets (dataset, counts)
