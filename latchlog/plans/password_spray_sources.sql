SELECT ip_address, date_trunc('hour', event_time) AS hour_start,
    count(DISTINCT user_id) FILTER (auth_status = 'FAILED') AS failed_users,
    count(*) FILTER (auth_status = 'FAILED') AS failed_events,
    count(DISTINCT user_id) FILTER (auth_status = 'SUCCESS') AS entered_users,
    min(event_time) FILTER (auth_status = 'FAILED') AS first_failure,
    max(event_time) FILTER (auth_status = 'FAILED') AS last_failure
FROM {scored_events}
WHERE event_time IS NOT NULL AND ip_address <> '' AND user_id <> ''
GROUP BY ALL
HAVING failed_users >= 5
