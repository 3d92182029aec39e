SELECT * FROM stg_conversation_events
