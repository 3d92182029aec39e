SELECT
    instance, account_id, conversation_id, resolution_level,
    row_number() OVER (
        stratum ORDER BY sha256(instance || ':' || account_id || ':' || conversation_id)
    )::INT AS sample_no,
    count(*) OVER stratum AS stratum_size,
    stratum_size / least(stratum_size, 20) AS weight
FROM latest_snapshots
WINDOW stratum AS (PARTITION BY instance, account_id, resolution_level)
QUALIFY sample_no <= 20
