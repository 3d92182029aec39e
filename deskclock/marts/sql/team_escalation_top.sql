SELECT * EXCLUDE (place, median_human_wait_until_first_reply_minutes)
FROM ranked_teams
WHERE place <= 20
ORDER BY place
