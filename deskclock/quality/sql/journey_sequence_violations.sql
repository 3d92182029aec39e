SELECT
    instance, account_id, conversation_id, event.event_sequence, event.event_id, event.event_at_utc,
    CASE event.event_type
        WHEN 'conversation_created' THEN if(event.event_sequence > 1, 'created_not_first', NULL)
        WHEN 'conversation_opened' THEN if(closes, NULL, 'opened_while_open')
        WHEN 'conversation_resolved' THEN if(closes, 'resolved_while_closed', NULL)
        WHEN 'conversation_assignment_changed' THEN if(closes, 'assigned_while_closed', NULL)
    END AS violation
FROM conversation_event_timeline AS event
ASOF LEFT JOIN (
    SELECT
        instance, account_id, conversation_id,
        event_sequence + 1 AS event_sequence,
        event_type = 'conversation_resolved' AS closes
    FROM conversation_event_timeline
    WHERE event_type IN ('conversation_resolved', 'conversation_opened')
) USING (instance, account_id, conversation_id, event_sequence)
WHERE conversation_id IS NOT NULL AND event.event_at_utc IS NOT NULL AND violation IS NOT NULL
