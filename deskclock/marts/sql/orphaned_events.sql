SELECT *
FROM stg_conversation_events
ANTI JOIN stg_conversations USING (instance, account_id, conversation_id)
