SELECT * EXCLUDE (grain, account_id, account_name, team_name)
FROM human_escalation_groups
WHERE grain = 'agent'
