SELECT DISTINCT
    instance,
    account_id,
    regexp_replace(account_name, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS account_name,
    regexp_replace(timezone, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS timezone,
    business_open_hour,
    business_close_hour
FROM accounts
