WITH first_uses AS (
    SELECT log_id, user_id, ip_address, event_time
    FROM {scored_events}
    WHERE auth_status = 'SUCCESS' AND event_time IS NOT NULL AND user_id <> '' AND ip_address <> ''
    QUALIFY row_number() OVER (PARTITION BY user_id, ip_address ORDER BY event_time, log_id) = 1
)
SELECT *,
    row_number() OVER (PARTITION BY user_id ORDER BY event_time, log_id) - 1 AS known_addresses,
    row_number() OVER (PARTITION BY ip_address ORDER BY event_time, log_id) - 1 AS earlier_users
FROM first_uses
QUALIFY known_addresses > 0
