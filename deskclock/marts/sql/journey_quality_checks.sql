SELECT dataset, unnest(map_keys(counts)) AS check_name, unnest(map_values(counts)) AS check_value
FROM (
    SELECT 'conversation_event_timeline', MAP {'rows': count(*)} FROM conversation_event_timeline
    UNION ALL
    SELECT 'conversation_journey_intervals', MAP {
        'negative_intervals': count(*) FILTER (interval_minutes < 0),
        'terminal_intervals': count(*) - count(interval_end_at_utc),
        'unknown_assignee_service_intervals':
            count(*) FILTER (interval_state = 'unknown_assignee_service')
    }
    FROM conversation_journey_intervals
    UNION ALL
    SELECT 'conversation_journey_summary', MAP {
        'rows': count(*),
        'conversations_without_events': count(*) FILTER (NOT has_events),
        'conversations_without_created_event': count(*) - count(event_created_at_utc),
        'conversations_without_resolution_event': count(*) - count(first_resolved_at_utc),
        'conversations_without_created_at_fallback': count(*) - count(created_at_utc)
    }
    FROM conversation_journey_summary
) AS datasets (dataset, counts)
