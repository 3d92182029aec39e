SELECT * FROM report_human_wait_by_agent
ORDER BY avg_human_wait_until_first_reply_minutes DESC, instance, agent_user_id
