WITH attempts AS (
    SELECT *, date_trunc('hour', event_time) AS hour_start
    FROM {scored_events}
    WHERE event_time IS NOT NULL AND ip_address <> '' AND user_id <> ''
), sprays AS (
    SELECT ip_address, hour_start AS spray_hour
    FROM attempts
    WHERE auth_status = 'FAILED'
    GROUP BY ALL
    HAVING count(DISTINCT user_id) >= 5
)
SELECT user_id, ip_address, event_time AS entered_at, log_id, spray_hour
FROM attempts JOIN sprays USING (ip_address)
WHERE auth_status = 'SUCCESS' AND hour_start BETWEEN spray_hour AND spray_hour + INTERVAL 24 HOURS
QUALIFY row_number() OVER (
    PARTITION BY user_id, ip_address ORDER BY event_time, log_id, spray_hour DESC
) = 1
