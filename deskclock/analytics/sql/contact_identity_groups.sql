WITH RECURSIVE identities AS (
    SELECT DISTINCT instance, account_id, contact_id, contact_inbox_id
    FROM support_conversations
    WHERE contact_id IS NOT NULL
),
reachable (instance, account_id, origin, contact_id) AS (
    SELECT instance, account_id, contact_id, contact_id FROM identities
    UNION
    SELECT instance, account_id, origin, neighbour.contact_id
    FROM reachable
    JOIN identities USING (instance, account_id, contact_id)
    JOIN identities AS neighbour USING (instance, account_id, contact_inbox_id)
)
SELECT
    instance, account_id, origin AS contact_id,
    min(reachable.contact_id) AS group_contact_id,
    count(DISTINCT reachable.contact_id) AS group_size,
    count(DISTINCT id) AS group_conversations
FROM reachable
JOIN support_conversations USING (instance, account_id, contact_id)
GROUP BY instance, account_id, origin
