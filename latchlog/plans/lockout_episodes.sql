WITH turns AS (
    SELECT *, locked_out AND NOT lag(locked_out, 1, false) OVER history AS begins,
        CASE WHEN NOT lead(locked_out) OVER history THEN lead(event_time) OVER history END AS freed
    FROM {scored_events}
    WHERE auth_status IN ('LOCKED', 'SUCCESS') AND event_time IS NOT NULL AND user_id <> ''
    WINDOW history AS (PARTITION BY user_id ORDER BY event_time, log_id)
), locks AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY event_time, log_id) AS episode
    FROM turns
    WHERE locked_out
)
SELECT user_id, episode::BIGINT AS episode_no,
    max(log_id) FILTER (begins) AS first_log_id,
    min(event_time) AS locked_at,
    max(freed) AS unlocked_at,
    count(*) AS locked_events,
    count(DISTINCT nullif(ip_address, '')) AS address_count
FROM locks
GROUP BY ALL
