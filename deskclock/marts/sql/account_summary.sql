SELECT * EXCLUDE (account_id, place) FROM ranked_accounts ORDER BY account_name, account_id
