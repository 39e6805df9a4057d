WITH RECURSIVE links AS {links}, reach(user_id, other) AS (
    SELECT DISTINCT user_id, user_id FROM links
    UNION
    SELECT b.user_id, reach.other
    FROM reach
    JOIN links a USING (user_id)
    JOIN links b USING (ip_address)
    WHERE reach.other < b.user_id
), members AS (
    SELECT user_id, min(other) AS ring_id FROM reach GROUP BY user_id
), rings AS (
    SELECT ring_id,
        count(DISTINCT user_id) AS ring_users,
        count(DISTINCT ip_address) AS ring_addresses
    FROM members JOIN links USING (user_id)
    GROUP BY ring_id
)
SELECT user_id, ring_id, ring_users, ring_addresses FROM members JOIN rings USING (ring_id)
