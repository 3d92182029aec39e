SELECT * EXCLUDE (grain, inbox_id, inbox_name, team_name, resolution_level)
FROM service_time_groups
WHERE grain = 'account'
