WITH passes AS (
    SELECT
        *,
        lag(user_id) OVER journey AS from_user_id,
        lag(state) OVER journey AS from_state,
        lag(event_sequence) OVER journey AS from_sequence
    FROM journey_steps
    WHERE state IN ('ai_service', 'human_service', 'unknown_assignee_service')
    WINDOW journey AS (PARTITION BY instance, account_id, conversation_id ORDER BY event_sequence)
    QUALIFY from_user_id <> user_id
)
SELECT
    instance, from_user_id, user_id AS to_user_id, from_state, state AS to_state,
    count(*) AS handoffs,
    count(DISTINCT (account_id, conversation_id)) AS conversations,
    sum((
        SELECT coalesce(sum(queued.seconds), 0)
        FROM journey_steps AS queued
        WHERE queued.state = 'queue'
            AND queued.instance = passes.instance
            AND queued.account_id = passes.account_id
            AND queued.conversation_id = passes.conversation_id
            AND queued.event_sequence BETWEEN passes.from_sequence AND passes.event_sequence
    )) / (60 * count(*)) AS avg_queue_wait_minutes
FROM passes
GROUP BY instance, from_user_id, user_id, from_state, state
