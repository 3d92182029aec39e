WITH winners AS (
    SELECT *, [status, team_name, current_assignee_id::VARCHAR, resolution_level] AS tracked
    FROM delivered_snapshots
    WHERE updated_at_utc IS NOT NULL
    QUALIFY 1 = row_number() OVER (
      PARTITION BY instance, account_id, conversation_id, updated_at_utc
      ORDER BY batch_no DESC,
        inbox_id DESC, inbox_name DESC, team_name DESC, current_assignee_id DESC, display_id DESC,
        contact_id DESC, contact_inbox_id DESC, status DESC, cached_label_list DESC,
        resolution_level DESC, conversation_uuid DESC, created_at_utc DESC,
        contact_last_seen_at_utc DESC, agent_last_seen_at_utc DESC, assignee_last_seen_at_utc DESC,
        first_reply_created_at_utc DESC, first_human_reply_created_at_utc DESC
    )
),
starts AS (
    SELECT *
    FROM winners
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked)
            OVER (PARTITION BY instance, account_id, conversation_id ORDER BY updated_at_utc)
)
SELECT
    instance, account_id, conversation_id,
    row_number() OVER history AS version_no,
    status, team_name, current_assignee_id, resolution_level,
    updated_at_utc AS valid_from_utc,
    lead(updated_at_utc) OVER history AS valid_to_utc,
    valid_to_utc IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY instance, account_id, conversation_id ORDER BY updated_at_utc)
