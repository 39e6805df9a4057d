SELECT log_id, user_id,
    lag(event_time) OVER history AS last_active,
    event_time AS returned_at,
    nullif(land, '') <> lag(nullif(land, '')) OVER history AS country_changed
FROM {scored_events}
WHERE auth_status = 'SUCCESS' AND event_time IS NOT NULL AND user_id <> ''
WINDOW history AS (PARTITION BY user_id ORDER BY event_time, log_id)
QUALIFY returned_at >= last_active + INTERVAL 14 DAYS
