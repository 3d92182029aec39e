SELECT * EXCLUDE (grain, account_id, account_name, inbox_id, inbox_name, team_name)
FROM service_time_groups
WHERE grain = 'level'
