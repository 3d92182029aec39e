SELECT *, created_at_utc::DATE AS event_date
FROM delivered_events
QUALIFY 1 = row_number() OVER (
    PARTITION BY instance, account_id, event_id
    ORDER BY
        updated_at_utc DESC, batch_no DESC,
        event_type DESC, inbox_id DESC, user_id DESC, conversation_id DESC, created_at_utc DESC
)
