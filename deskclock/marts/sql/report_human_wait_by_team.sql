SELECT * EXCLUDE (place) FROM ranked_teams ORDER BY place
