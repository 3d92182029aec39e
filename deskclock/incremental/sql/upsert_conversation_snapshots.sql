SELECT *
FROM delivered_snapshots
QUALIFY 1 = row_number() OVER (
    PARTITION BY instance, account_id, conversation_id
    ORDER BY updated_at_utc DESC, batch_no DESC,
        inbox_id DESC, inbox_name DESC, team_name DESC, current_assignee_id DESC, display_id DESC,
        contact_id DESC, contact_inbox_id DESC, status DESC, cached_label_list DESC,
        resolution_level DESC, conversation_uuid DESC, created_at_utc DESC,
        contact_last_seen_at_utc DESC, agent_last_seen_at_utc DESC, assignee_last_seen_at_utc DESC,
        first_reply_created_at_utc DESC, first_human_reply_created_at_utc DESC
)
