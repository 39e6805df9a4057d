WITH successes AS (
    SELECT log_id, user_id, land AS country,
        lag(log_id) OVER history AS previous_log_id,
        lag(land) OVER history AS previous_country,
        epoch_us(event_time) - epoch_us(lag(event_time) OVER history) AS gap_us
    FROM {scored_events}
    WHERE auth_status = 'SUCCESS' AND event_time IS NOT NULL AND user_id <> '' AND land <> ''
    WINDOW history AS (PARTITION BY user_id ORDER BY event_time, log_id)
)
SELECT * EXCLUDE (gap_us), gap_us // 1000 AS gap_ms
FROM successes
WHERE country <> previous_country AND gap_us <= 3600000000
