SELECT * EXCLUDE (
    grain, team_name, resolution_level,
    reopened_conversations, median_resolution_time_minutes, avg_first_human_reply_time_minutes
)
FROM service_time_groups
WHERE grain = 'inbox'
