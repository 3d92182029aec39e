WITH logged AS (
    SELECT
        instance, account_id, conversation_id,
        count(*) AS events,
        list(inbox_id) AS inboxes,
        arg_max(event_type, event_sequence) FILTER (
            event_at_utc IS NOT NULL
                AND event_type IN ('conversation_resolved', 'conversation_opened')
        ) AS last_lifecycle,
        arg_max([user_id], event_sequence) FILTER (
            event_at_utc IS NOT NULL AND event_type = 'conversation_assignment_changed'
        ) AS last_assignee
    FROM conversation_event_timeline
    WHERE conversation_id IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT
        instance, account_id, conversation_id,
        coalesce(events, 0) AS event_count,
        events IS NULL AS no_events,
        snapshot.instance IS NULL AS no_snapshot,
        NOT (no_events OR no_snapshot) AS has_both,
        has_both AND (status IS DISTINCT FROM 'resolved')
            <> (last_lifecycle IS DISTINCT FROM 'conversation_resolved') AS status_mismatch,
        has_both AND last_assignee IS NOT NULL
            AND last_assignee[1] IS DISTINCT FROM current_assignee_id AS assignee_mismatch,
        has_both AND len([i FOR i IN inboxes IF i IS DISTINCT FROM inbox_id]) > 0 AS inbox_mismatch
    FROM latest_snapshots AS snapshot
    FULL JOIN logged USING (instance, account_id, conversation_id)
)
SELECT instance, account_id, conversation_id, finding, event_count
FROM compared UNPIVOT (
    applies FOR finding
    IN (no_events, no_snapshot, status_mismatch, assignee_mismatch, inbox_mismatch)
)
WHERE applies
