SELECT * EXCLUDE (
    grain, instance, agent_user_id, agent_name, conversations_with_reply_before_assignment
)
FROM human_escalation_groups
WHERE grain = 'team'
